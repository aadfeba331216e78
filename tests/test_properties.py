"""Operators against brute-force Python versions on generated inputs."""

from __future__ import annotations

import math
import re
import statistics
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from corvid.functions.text import count_tokens
from corvid.operators.grouping import summarize_with_median, top_rows_per_group
from corvid.operators.stats import linear_fit, pearson

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Text drawn from ASCII letters, ASCII white space and punctuation, and a few
# non-ASCII letters and spaces.
ALPHABET = "aAbZé \t\n\r\x0b\x0c.,'_-!  İ"
ASCII_SPACE = " \t\n\r\x0b\x0c"
ASCII_PUNCT = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _python_tokens(texts, mode):
    sep = re.escape(ASCII_SPACE) if mode == "whitespace" else re.escape(ASCII_SPACE + ASCII_PUNCT)
    out = Counter()
    for t in texts:
        if t is None:
            continue
        for tok in re.split(f"[{sep}]+", t):
            if tok:
                out[tok if mode == "whitespace" else tok.lower()] += 1
    return out


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30)), min_size=1, max_size=8))
def test_tokenizers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for mode in ("whitespace", "words"):
        got = {r["word"]: r["n"] for r in count_tokens(df, "text", mode).collect()}
        assert got == dict(_python_tokens(texts, mode))


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-500, 500))),
        min_size=1,
        max_size=40,
    )
)
def test_median_matches_python(spark, rows):
    df = spark.createDataFrame([(k, None if v is None else Decimal(v) / 100) for k, v in rows], "k string, v decimal(7,2)")
    got = {r["k"]: (r["n"], r["avg"], r["median"]) for r in summarize_with_median(df, "k", "v").collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(Decimal(v) / 100)
    assert set(got) == set(groups)
    for k, values in groups.items():
        n, avg, median = got[k]
        assert n == len(values)
        assert math.isclose(avg, float(sum(values) / len(values)), rel_tol=1e-12, abs_tol=1e-12)
        assert median == float(statistics.median(values))


@SETTINGS
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=0, max_size=25))
def test_correlation_and_fit_match_python(spark, pairs):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in pairs], "x double, y double")
    corr = pearson(df, "x", "y").collect()[0]
    fit = linear_fit(df, "x", "y").collect()[0]
    n = len(pairs)
    assert corr["n"] == n and fit["n"] == n
    xs = [p[0] for p in pairs]
    ys = [p[1] for p in pairs]
    if n < 2 or len(set(xs)) == 1:
        assert fit["slope"] is None and fit["intercept"] is None
    else:
        slope, intercept = statistics.linear_regression(xs, ys)
        assert math.isclose(fit["slope"], slope, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(fit["intercept"], intercept, rel_tol=1e-9, abs_tol=1e-9)
    if n < 2 or len(set(xs)) == 1 or len(set(ys)) == 1:
        assert corr["r"] is None
    else:
        assert math.isclose(corr["r"], statistics.correlation(xs, ys), rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["h1", "h2", None]), st.sampled_from(["A", "B", "C"]), st.one_of(st.none(), st.integers(0, 3))), max_size=30))
def test_top_rows_match_python(spark, rows):
    df = spark.createDataFrame(rows, "hour string, title string, views int")
    got = sorted(tuple(r) for r in top_rows_per_group(df, "hour", "views").select("hour", "title", "views").collect())
    best = {}
    for h, _, v in rows:
        if h is not None and v is not None:
            best[h] = max(best.get(h, v), v)
    want = sorted((h, t, v) for h, t, v in rows if h is not None and v is not None and v == best[h])
    assert got == want


# Made-up log lines for the test, built from valid and deliberately broken parts.
_PY_LOG = re.compile(
    r'([^ \t\n\r\x0b\x0c]+) - - \[([^ \t\n\r\x0b\x0c]+) [+-][0-9]+\] "[A-Z]+ ([^ \t\n\r\x0b\x0c]+) HTTP/[0-9]\.[0-9]" [0-9]+ ([0-9]+)'
)
_LINE = st.builds(
    lambda host, day, mon, method, path, proto, status, size, tail: (
        f'{host} - - [{day}/{mon}/2024:12:30:00 -0400] "{method} {path}{proto}" {status} {size}{tail}'
    ),
    st.sampled_from(["h1", "h-2.example", "a\tb", ""]),
    st.sampled_from(["01", "31", "7"]),
    st.sampled_from(["Jul", "jul", "JUN", "Jlu"]),
    st.sampled_from(["GET", "get", "POST"]),
    st.sampled_from(["/a", "/b c", "/ü"]),
    st.sampled_from([" HTTP/1.0", " HTTP/1.1", "", " HTTP/10"]),
    st.sampled_from(["200", "404"]),
    st.sampled_from(["12", "-", "0"]),
    st.sampled_from(["", " ", "\n", "x"]),
)


@SETTINGS
@given(st.lists(_LINE, min_size=1, max_size=12))
def test_log_parser_matches_python(spark, lines):
    import datetime as dt

    from corvid.functions.logs import parse_access_log

    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = sorted((r["host"], r["path"], r["bytes"], r["datetime"]) for r in parse_access_log(df).collect())
    want = []
    for x in lines:
        m = _PY_LOG.fullmatch(x)
        if not m:
            continue
        try:
            when = dt.datetime.strptime(m.group(2), "%d/%b/%Y:%H:%M:%S")
            if not re.fullmatch(r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}", m.group(2)):
                when = dt.datetime(1970, 1, 1)
        except ValueError:
            when = dt.datetime(1970, 1, 1)
        want.append((m.group(1), m.group(3), int(m.group(4)), when))
    assert got == sorted(want)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.sampled_from(["TMAX", "TMIN", "PRCP"]), st.integers(-3, 3)), max_size=25))
def test_pairing_matches_every_reading_pair(spark, rows):
    from corvid.operators.grouping import pair_measures

    df = spark.createDataFrame(rows, "key string, kind string, v int")
    got = sorted(tuple(r) for r in pair_measures(df, ["key"], "kind", "v", "TMAX", "TMIN", "hi", "lo").collect())
    want = sorted(
        (k, a, b)
        for k, ka, a in rows
        if ka == "TMAX"
        for k2, kb, b in rows
        if kb == "TMIN" and k2 == k
    )
    assert got == want
