"""Personal data in texts: exact formats, and look-alikes judged by boosted trees.

Four formats are found by pattern and arithmetic (``FORMATS``) and always count.
Two wide generators propose further spans, overlapping ones included: anything
around an at sign, written out or not, and anything with many digits.
Gradient-boosted trees learn, from format and context, to tell the proposals that
an exact format confirms from the rest.  They learn from three quarters of all proposals;
a threshold is calibrated on the others, and those above it that no exact format covers
are added.  Proposals that look the same to the trees are one row with a weight.

All of it is built-in expressions and Spark ML; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.components import stored

#: Exact formats in the order in which spans are listed.  Possessive quantifiers
#: match the same text as greedy ones here, without backtracking.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Generators of further spans.
PROPOSALS = {
    "address": r"[^\s@]{1,64}(?:@| ?[(\[]at[)\]] ?)[^\s@]{1,255}",
    "number": r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){7,24}+",
}
#: Share of right ones wanted among the proposals above the threshold.
PRECISION = 0.98

_SPANS = "array<struct<start:int,end:int,hit:string>>"
_CONTEXT = 24
#: Characters of a page of text, from which the context of hits is read.
_PAGE = 4096
#: Hits that are put in one list at a time.
_BLOCK = 128


def _matches(text: Column, pattern: str, sign: str) -> Column:
    """Leftmost non-overlapping matches with code-point offsets.  The stretches
    between matches give the offsets; texts without ``sign`` are not searched."""
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    )

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["hit"].alias("hit"))
        return F.when(piece["hit"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))
        )

    def block(state: Column, part: Column) -> Column:
        first = F.struct(state["at"].alias("at"), F.array().cast(_SPANS).alias("spans"))
        done = F.aggregate(part, first, step)
        return F.struct(done["at"].alias("at"), F.concat(state["lists"], F.array(done["spans"])).alias("lists"))

    # Adding to a list copies it, so hits are gathered in short lists first.  The pieces stand in
    # an array of their own so that they are made once, not once per block.
    parts = F.transform(
        F.array(pieces),
        lambda all: F.transform(F.sequence(F.lit(0), F.floor((F.size(all) - 1) / _BLOCK).cast("int")), lambda n: F.slice(all, n * _BLOCK + 1, _BLOCK)),
    )[0]
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("lists"))
    found = F.aggregate(parts, start, block, lambda state: F.flatten(state["lists"]))
    return F.when(text.rlike(sign), found).otherwise(F.array().cast(_SPANS))


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(hit, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda part: (F.length(part) <= 3) & (F.lpad(part, 3, "0") <= "255"))
    if kind == "card":
        digits = _digits(hit)
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(_digits(hit)).between(9, 15)
    return F.lit(True)


def exact_spans(text: Column) -> Column:
    """All spans of the exact formats as (rank, kind, start, end), in listing order."""
    signs = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}

    def spans(rank: int, kind: str) -> Column:
        valid = F.filter(_matches(text, FORMATS[kind], signs[kind]), lambda span: _valid(kind, span["hit"]))
        return F.transform(valid, lambda span: F.struct(*_place(rank, kind, span)))

    return F.concat(*[spans(rank, kind) for rank, kind in enumerate(FORMATS)])


def _place(rank: int, kind: str, span: Column) -> list[Column]:
    return [F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end")]


def _proposed(text: Column) -> Column:
    signs = {"address": r"@|[(\[]at[)\]]", "number": "[0-9]"}

    # Counting characters from the start of a long text for each span would take too long, so
    # what stands around it is read from the page it lies on.  Pages overlap by one context.
    pages = F.transform(
        F.sequence(F.lit(0), F.floor(F.length(text) / _PAGE).cast("int")), lambda n: F.substring(text, n * _PAGE + 1, F.lit(_PAGE + _CONTEXT))
    )

    def read(pages: Column, start: Column, length: Column) -> Column:
        page = F.floor(start / _PAGE).cast("int")
        return F.substring(F.get(pages, page), start - page * _PAGE + 1, length)

    def context(span: Column, pages: Column) -> list[Column]:
        before = read(pages, F.greatest(span["start"] - _CONTEXT, F.lit(0)), F.least(span["start"], F.lit(_CONTEXT)))
        return [span["hit"].alias("hit"), before.alias("before"), read(pages, span["end"], F.lit(2)).alias("after")]

    def spans(rank: int, kind: str) -> Column:
        found = _matches(text, PROPOSALS[kind], signs[kind])
        return F.transform(F.array(pages), lambda pages: F.transform(found, lambda span: F.struct(*_place(rank, kind, span), *context(span, pages))))[0]

    return F.concat(*[spans(rank, kind) for rank, kind in enumerate(PROPOSALS, len(FORMATS))])


def _with_features(proposals: DataFrame) -> DataFrame:
    """The proposals with what the trees see of them, in columns ``f_...``."""
    hit, before = F.col("hit"), F.lower("before")
    shape = {
        "is_address": F.col("kind") == "address",
        "length": F.length(hit),
        "digits": F.length(_digits(hit)),
        "letters": F.length(F.regexp_replace(hit, "[^A-Za-z]", "")),
        "dots": F.length(F.regexp_replace(hit, r"[^.]", "")),
        "gaps": F.length(F.regexp_replace(hit, "[^ ()-]", "")),
        "plus": hit.startswith("+"),
        "at": hit.contains("@"),
        "domain": hit.rlike(r"@[A-Za-z0-9-]+\.[A-Za-z]{2,}"),
        "longest_part": F.array_max(F.transform(F.split(hit, "[^0-9]+"), F.length)),
        "quoted": before.rlike("[\"'=]$"),
        "inside_word": before.rlike(r"[\w.-]$"),
        "goes_on": F.col("after").rlike(r"^[\w%]"),
        "announced": before.rlike(r"mail|phone|tel|call|card|account|address|contact|ip\b"),
    }
    return proposals.select("*", *[value.cast("double").alias(f"f_{name}") for name, value in shape.items()])


def proposal_shapes(proposals: DataFrame) -> DataFrame:
    """``f_..., label, held_out, weight``: how many of all labelled ``proposals`` look the same,
    a random quarter of them apart."""
    rows = _with_features(proposals).withColumn("held_out", F.pmod(F.xxhash64("row", "start"), F.lit(4)) == 0)
    shapes = [name for name in rows.columns if name.startswith("f_")]
    return rows.groupBy(*shapes, "label", "held_out").agg(F.count("*").cast("double").alias("weight"))


def _overlaps(start: Column, end: Column, spans: Column) -> Column:
    return F.exists(spans, lambda span: (span["start"] < end) & (span["end"] > start))


def _accepted(proposals: DataFrame) -> DataFrame | None:
    """Proposals that no exact format covers and the trees take for personal data."""
    shapes = stored(proposal_shapes(proposals), "proposal-shapes")
    names = [name for name in shapes.columns if name.startswith("f_")]
    assembler = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")
    learn, check = (assembler.transform(shapes.where(part)) for part in ("not held_out", "held_out"))
    if learn.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7, labelCol="label", weightCol="weight").fit(learn.select("features", "label", "weight"))
    chance = vector_to_array("probability")[1]
    right = F.sum(F.col("label") * F.col("weight"))
    bins = trees.transform(check).groupBy(F.floor(chance * 50).alias("bin")).agg(F.sum("weight").alias("n"), right.alias("right")).collect()
    threshold, n, right = None, 0, 0.0
    for row in sorted(bins, key=lambda row: -row["bin"]):
        n, right = n + row["n"], right + row["right"]
        if row["bin"] < 25 or right < PRECISION * n:
            break
        threshold = row["bin"] / 50
    if threshold is None:
        return None
    rest = assembler.transform(_with_features(proposals.where("label = 0")))
    return trees.transform(rest).where(chance >= threshold)


def _with_spans(docs: DataFrame, text_column: str, *columns: Column | str) -> DataFrame:
    """``doc`` (a struct of ``columns``) with the spans ``base`` and ``added`` of each row."""
    given = docs.select(F.struct(*columns).alias("doc"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    text = F.col("text")
    # Ids may be null or come again; the stored number tells the rows apart.
    numbers = F.monotonically_increasing_id().alias("row")
    found = stored(given.select(numbers, "doc", exact_spans(text).alias("base"), _proposed(text).alias("proposed")), "personal-data")
    proposals = found.where(F.size("proposed") > 0).select("row", "base", F.explode("proposed").alias("span")).select("row", "base", "span.*")
    labelled = proposals.withColumn("label", _overlaps(F.col("start"), F.col("end"), F.col("base")).cast("double"))
    accepted = _accepted(labelled)
    none = F.array().cast("array<struct<rank:int,kind:string,start:int,end:int>>")
    if accepted is None:
        return found.select("doc", "base", none.alias("added"))
    lists = accepted.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "kind", "start", "end"))).alias("added"))
    return found.join(lists, "row", "left").select("doc", "base", F.coalesce("added", none).alias("added"))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data per input row: ``base`` (exact formats) and ``added``
    (proposals that were accepted), each an array of (rank, kind, start, end) in code
    points with the end exclusive, in order of kind and start.

    Null and empty texts have no spans.  If the proposals offer nothing to learn
    from, nothing is added.  Ids may be null or come again.
    """
    found = _with_spans(docs, text_column, F.col(id_column).cast("long").alias("id"))
    return found.select(F.col("doc.id").alias(id_column), "base", "added")


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The input with each span of personal data replaced by its kind in brackets.

    Of overlapping spans the one that starts first, then the longer, names the
    replacement.  Null texts stay null; all other columns stay as they are.
    """
    spans = F.sort_array(F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))
    text = F.col("doc")[text_column]

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.concat(state["out"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        inside = span["start"] < state["at"]
        return F.struct(F.greatest(state["at"], -span["back"]).alias("at"), F.when(inside, state["out"]).otherwise(out).alias("out"))

    clean = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))),
    )
    found = F.size("base") + F.size("added") > 0
    cleaned = F.when(found, clean).otherwise(text).alias(text_column)
    return _with_spans(docs, text_column, *docs.columns).select(*[cleaned if name == text_column else F.col("doc")[name].alias(name) for name in docs.columns])


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and listings of the personal data in ``documents``."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, FORMATS), F.sha2(_listing(F.col("base")), 256).alias("base_sha256"), _listing(F.concat("base", "added")).alias("spans"))
