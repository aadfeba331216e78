"""Archives written and read back.  Pages, addresses and records are made up for the test."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import random

import pytest

from corvid.llm.web_archives import archived_pages, from_chunks, in_chunks, read_archives, write_archives

QUOTED = "a page about archives\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
ODD = [None, "", "", "same", "same", "same", QUOTED, QUOTED * 40, "\r\n\r\n", "é🙂" * 30_000, "x" * 300_000, "0\r\n\r\n", "WARC/1.1"]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def expected(rows, least=0):
    newest = {}
    for page, text in rows:
        newest[text or ""] = max(newest.get(text or "", -1), -1 if page is None else page)
    for page, text in rows:
        size, response = len((text or "").encode()), newest[text or ""]
        revisit = size >= least and response not in (-1, page)
        yield page, size, digest(text), "revisit" if revisit else "response", response if revisit else None


@pytest.mark.parametrize("segment,least", [(1 << 15, 0), (100, 3)])
def test_round_trip(spark, tmp_dir, segment, least):
    rng = random.Random(segment)
    texts = ODD + ["".join(rng.choices("ab\r\né", k=rng.randrange(400))) for _ in range(60)]
    rows = [*enumerate(texts), (None, "without an id"), (None, "same"), (3, "same")]
    pages = spark.createDataFrame([(page, f"http://host.example/{page}\n", text, "x") for page, text in rows], "page_id long, url string, html string, digest string")
    write_archives(pages.repartition(3), f"{tmp_dir}/archives", least_bytes=least, segment=segment)
    records = read_archives(spark, f"{tmp_dir}/archives")
    assert sorted(map(repr, map(tuple, archived_pages(records).collect()))) == sorted(map(repr, expected(rows, least)))
    read = records.collect()
    assert all(row.complete for row in read)
    assert {row.payload.decode() for row in read if row.record_type == "response"} == {text or "" for _, text in rows}
    assert all(row.payload_digest == "sha1:" + digest(row.payload.decode()) for row in read if row.record_type == "response")
    assert "http://host.example/8%0A" in {row.url for row in read}


def test_damaged_archives(spark, tmp_dir):
    """A missing segment, a wrong total length and a cut-off record are marked."""
    pages = spark.createDataFrame([(n, None, str(n) * 900) for n in range(4)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{tmp_dir}/archives", segment=400)
    (file,) = glob.glob(f"{tmp_dir}/archives/part-*")
    head, *records = gzip.decompress(open(file, "rb").read()).split(b"WARC/1.1\r\n")
    assert head == b"" and len(records) == 12
    records = [r for r in records if b":2>" not in r.split(b"\r\n")[1] or b"page:1:" not in r]
    records = [r.replace(b"Total-Length: 9", b"Total-Length: 8") if b"page:2:" in r else r for r in records]
    with open(f"{tmp_dir}/damaged.warc.gz", "wb") as out:  # one gzip member per record
        for record in records:
            cut_off = b"page:3:" in record and b"Segment-Number: 3" in record
            out.write(gzip.compress(b"WARC/1.1\r\n" + (record[:-200] if cut_off else record)))
    read = {row.record_id.split(":")[2]: row for row in read_archives(spark, f"{tmp_dir}/damaged.warc.gz").collect()}
    assert {page for page, row in read.items() if row.complete} == {"0"}
    assert read["0"].payload == b"0" * 900 and set(read) == {"0", "1", "2", "3"}


def test_chunks():
    for payload in (b"", b"a", b"0\r\n\r\n" * 9):
        assert from_chunks(in_chunks(payload, 4)) == (payload, True)
    assert from_chunks(b"3;note=x\r\nabc\r\n0\r\n\r\n") == (b"abc", True)
    assert from_chunks(b"5\r\nabc") == (b"abc", False)
    assert from_chunks(b"zz\r\nabc") == (b"", False)


def test_no_pages(spark, tmp_dir):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_dir}/archives")
    assert archived_pages(read_archives(spark, f"{tmp_dir}/archives")).collect() == []
