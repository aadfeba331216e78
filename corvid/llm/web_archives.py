"""WARC archives of web pages: writing them, and reading payloads back whole.

Pages are written as HTTP responses in chunked transfer framing.  A page whose payload equals
another one's is written as a revisit that refers to it.  Responses of more than
``SEGMENT`` bytes go on in continuation records, so no record is large.

Reading takes any gzip archive, also with several members.  Records of one response are
grouped by the identifier of the first, put in order by segment number and checked against
the declared total length; then the HTTP head and the framing are taken off.  A record that
quotes the beginning of another one is told from it by its length.

Null pages count as empty, and rows that repeat both id and payload are all written as
responses.  Without pages there are no records.  Damaged records are kept and marked.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.components import stored
from corvid.session import work_path

#: Bytes of a response in one record, and in one chunk of the transfer framing.
SEGMENT = 1 << 15
CHUNK = 1 << 13

_END = b"\r\n\r\n"
#: What stands between two records, up to the minor version of the format.
_BETWEEN = _END + b"WARC/1."
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in the base-32 form that archives use: ten hexadecimal digits at a
    time give eight characters."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(data), start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def in_chunks(payload: bytes, size: int = CHUNK) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = []
    for start in range(0, len(payload), size):
        chunk = payload[start : start + size]
        parts += [b"%x\r\n" % len(chunk), chunk, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def from_chunks(body: bytes) -> tuple[bytes, bool]:
    """The payload of a body in chunked transfer framing, and whether it is complete."""
    parts, at = [], 0
    while True:
        line_end = body.find(b"\r\n", at)
        try:
            size = int(body[at:line_end].split(b";")[0], 16) if line_end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0:
            return b"".join(parts), False
        chunk = body[line_end + 2 : line_end + 2 + size]
        if not size or len(chunk) < size:
            return b"".join([*parts, chunk]), not size
        parts.append(chunk)
        at = line_end + 2 + size + 2


def _record(kind: str, headers: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{name}: {value}" for name, value in headers.items() if value is not None)]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + _END + block


def _write(date: str, segment: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                records = []
                for name, url, refers_to, digest, payload in zip(*(c.slice(first, 100).to_pylist() for c in batch.columns)):
                    headers = {"WARC-Record-ID": f"<{name}>", "WARC-Target-URI": url, "WARC-Date": date}
                    content = {"Content-Type": "application/http; msgtype=response"}
                    told = {"WARC-Payload-Digest": f"sha1:{digest}"}
                    if refers_to is not None:
                        told |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                        records.append(_record("revisit", headers | told | content, _HTTP_HEAD + _END))
                        continue
                    block = _HTTP_HEAD + _END + in_chunks(payload)
                    parts = [block[start : start + segment] for start in range(0, len(block), segment)]
                    number = {"WARC-Segment-Number": 1} if len(parts) > 1 else {}
                    records.append(_record("response", headers | told | number | content, parts[0]))
                    for n, part in enumerate(parts[1:], 2):
                        own = {"WARC-Record-ID": f"<{name}:{n}>", "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": n}
                        total = {"WARC-Segment-Total-Length": len(block)} if n == len(parts) else {}
                        records.append(_record("continuation", headers | own | total, part))
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    return run


def write_archives(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", least_bytes: int = 0, segment: int = SEGMENT
) -> None:
    """Write ``pages`` as gzip archives into the new folder ``path``, one per partition.

    Of equal payloads of ``least_bytes`` or more, the page with the largest id is written
    in full and the others refer to it.  A record is named ``urn:page:<id>:<digest>``.
    Line breaks in addresses are written as ``%0D`` and ``%0A``.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    url = F.replace(F.replace(F.col(url_column), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select(F.col(id_column).cast("string").alias("id"), F.col(id_column).alias("key"), url.alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload")))
    # Only payloads that several pages have need to be looked up.
    repeated = rows.where(F.length("payload") >= least_bytes).groupBy("digest").agg(F.max("key").alias("newest"), F.count("*").alias("n")).where("n > 1")

    def named(key: str) -> Column:
        return F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col(key).cast("string"), F.lit("")), "digest")

    refers_to = F.when(~F.col("key").eqNullSafe(F.col("newest")) & F.col("newest").isNotNull(), named("newest"))
    known = rows.join(repeated, "digest", "left").select(named("id").alias("name"), "url", refers_to.alias("refers_to"), "digest", "payload")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    # Every record ends with an empty line, which the text writer adds.
    records = known.mapInArrow(_write(date, segment), "record binary").select(F.col("record").cast("string").alias("value"))
    records.write.option("lineSep", _END.decode()).option("compression", "gzip").text(path)


_FIELDS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "url": "warc-target-uri", "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest", "origin": "warc-segment-origin-id",
}
_RECORD_DDL = "record_id string, record_type string, url string, refers_to string, payload_digest string, origin string, segment long, total long, missing long, block binary"


def _parse(record: bytes) -> dict | None:
    """The fields of a record that follow its version; None without an end of its head."""
    head, end, block = record.partition(_END)
    if not end:
        return None
    lines = [line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]]
    headers = {name.strip().lower(): value.strip() for name, _, value in lines}
    numbers = [headers.get(name, "") for name in ("content-length", "warc-segment-number", "warc-segment-total-length")]
    length, segment, total = (int(number) if number.isdecimal() else None for number in numbers)
    length = length or 0
    texts = {field: headers.get(name) for field, name in _FIELDS.items()}
    for field in ("record_id", "refers_to", "origin"):
        texts[field] = texts[field] and texts[field].strip("<>")
    return texts | {"segment": segment, "total": total, "missing": max(0, length - len(block)), "block": block[:length]}


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the pieces between separators.  A piece that is too short for its record
    goes on with the next one of its file."""
    schema = pa.schema([(name, pa.string()) for name in _FIELDS] + [(name, pa.int64()) for name in ("segment", "total", "missing")] + [("block", pa.binary())])
    file, held, record = None, b"", None
    for batch in batches:
        for first in range(0, batch.num_rows, 100):
            done = []
            for piece, name in zip(*(column.slice(first, 100).to_pylist() for column in batch.columns)):
                if name == file and held and (record is None or record["missing"]):
                    held += _BETWEEN + piece
                else:
                    if record:
                        done.append(record)
                    file, held = name, piece
                record = _parse(held)
            yield pa.RecordBatch.from_pylist(done, schema)
    yield pa.RecordBatch.from_pylist([record] if record else [], schema)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the parts of each response and take off the HTTP head and the framing."""
    for batch in batches:
        for first in range(0, batch.num_rows, 100):
            part = batch.slice(first, 100)
            payloads, complete = [], []
            for blocks, whole in zip(part.column("blocks").to_pylist(), part.column("complete").to_pylist()):
                head, _, body = b"".join(blocks).partition(_END)
                if b"transfer-encoding: chunked" in head.lower():
                    # A revisit has the head only.
                    body, framed = from_chunks(body) if body else (body, True)
                    whole = whole and framed
                payloads.append(body)
                complete.append(whole)
            part = part.drop_columns(["blocks", "complete"])
            yield part.append_column("payload", pa.array(payloads, pa.binary())).append_column("complete", pa.array(complete))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit in the archives under ``path``: ``record_id``,
    ``record_type``, ``url``, ``refers_to``, ``payload_digest`` (as declared), ``payload``, and
    ``complete``: whether all its bytes and segments are there."""
    pieces = spark.read.option("lineSep", _BETWEEN.decode()).text(path)
    records = pieces.select(F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file")).mapInArrow(_split, _RECORD_DDL)
    records = stored(records.where("record_type in ('response', 'revisit', 'continuation')"), "archive-records")
    about = ["record_id", "record_type", "url", "refers_to", "payload_digest"]
    whole = records.where("segment is null").select(*about, F.array("block").alias("blocks"), (F.col("missing") == 0).alias("complete"))

    segments = records.where("segment is not null").withColumn("origin", F.coalesce("origin", "record_id"))
    parts = F.array_sort(F.collect_set(F.struct("segment", "missing", "block")))
    first = [F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name) for name in about[1:]]
    joined = segments.groupBy("origin").agg(*first, F.max("total").alias("total"), parts.alias("parts"))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + F.length(part["block"]))
    in_order = F.transform("parts", lambda part: part["segment"]) == F.sequence(F.lit(1).cast("long"), F.size("parts").cast("long"))
    complete = F.coalesce(in_order & (length == F.col("total")), F.lit(False))
    joined = joined.select(F.col("origin").alias("record_id"), *about[1:], F.col("parts.block").alias("blocks"), complete.alias("complete"))
    columns = ", ".join(f"{name} string" for name in about)
    return whole.unionAll(joined).mapInArrow(_payloads, f"{columns}, payload binary, complete boolean")


def archived_pages(records: DataFrame) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per
    record that :func:`write_archives` wrote.  Size and digest are measured on the payload;
    a revisit has those of the response it refers to."""
    measured = records.select(
        "record_id", "record_type", "refers_to", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    measured = stored(measured, "archived-payloads")
    responses = measured.where("record_type = 'response'")
    revisits = measured.where("record_type = 'revisit'").select("record_id", "record_type", F.col("refers_to").alias("response"))
    seen = responses.groupBy(F.col("record_id").alias("response")).agg(F.max("payload_bytes").alias("payload_bytes"), F.max("payload_digest").alias("payload_digest"))
    found = revisits.join(seen, "response", "left").select("record_id", "payload_bytes", "payload_digest", "record_type", "response")

    def page(name: str) -> Column:
        return F.split(name, ":")[2].try_cast("long")

    rows = responses.select("record_id", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("string").alias("response")).unionAll(found)
    return rows.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("response").alias("refers_to"))


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all ``pages`` as archives in the shared folder and read them back."""
    path = work_path(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return archived_pages(read_archives(spark, path))
