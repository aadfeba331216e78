"""Readers and writers for raw text, delimited and JSON-lines files.

Every reader takes a declared schema: no job infers the schema of a file.
Writers refuse an existing folder unless told to overwrite (``mode``), so a
job replaces an earlier output only where that is what it is for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.sources.tables import PAGECOUNT_SCHEMA


def read_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """One row (``value``) per line of plain or compressed text files.

    A gzip file is a single task; ``partitions`` spreads uneven input over
    that many tasks with a round-robin shuffle before heavy per-line work.
    """
    df = spark.read.text(path)
    if partitions:
        df = df.repartition(partitions)
    return df


_UNREADABLE = "_unreadable_line"


def read_json_lines(
    spark: SparkSession, path: str, schema: T.StructType, on_malformed: str = "DROPMALFORMED"
) -> DataFrame:
    """Typed JSON-lines scan; ``on_malformed`` is Spark's parse mode
    (``PERMISSIVE``, ``DROPMALFORMED`` or ``FAILFAST``).

    With ``DROPMALFORMED`` numbers may also be written as text (``"score": "5"``),
    and a line goes if any declared field does not fit, whichever columns are
    selected later.
    """
    if on_malformed != "DROPMALFORMED":
        return spark.read.schema(schema).option("mode", on_malformed).json(path)
    plain = {field.name for field in schema if isinstance(field.dataType, (T.NumericType, T.BooleanType))}
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name in plain else f.dataType) for f in schema])
    lines = spark.read.schema(as_text.add(_UNREADABLE, T.StringType())).option("columnNameOfCorruptRecord", _UNREADABLE).json(path)
    fits = F.col(_UNREADABLE).isNull()
    for field in schema:
        if field.name in plain:
            fits &= F.col(field.name).isNull() | F.col(field.name).try_cast(field.dataType).isNotNull()
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in plain else F.col(f.name) for f in schema]
    return lines.where(fits).select(*typed)


def parse_json_lines(lines: DataFrame, ddl: str) -> DataFrame:
    """The declared fields of each line's JSON object, by name, and ``value``: null, or
    the line itself where it is not one complete object or a field does not fit
    its type.  Numbers may be written as text; missing fields are null.
    """
    fields = T.StructType.fromDDL(ddl)
    mark = F.xxhash64("value").cast("string")
    as_text = T.ArrayType(T.StructType([T.StructField(f.name, T.StringType()) for f in fields]))
    # The parser stops after the first value.  A second one with the line's own hash
    # is only found if the line holds exactly one object before it.
    name = fields[0].name
    both = F.from_json(F.concat(F.lit("["), "value", F.lit(f', {{"{name}": "'), mark, F.lit('"}]')), as_text)
    parsed = lines.select("value", mark.alias("_mark"), both.alias("_both"))
    texts = {f.name: F.get("_both", F.lit(0))[f.name] for f in fields}
    fits = (F.size("_both") == 2) & F.get("_both", F.lit(0)).isNotNull() & (F.get("_both", F.lit(1))[name] == F.col("_mark"))
    for field in fields:
        fits &= texts[field.name].isNull() | texts[field.name].try_cast(field.dataType).isNotNull()
    fits = F.coalesce(fits, F.lit(False))
    typed = [F.when(fits, texts[f.name].try_cast(f.dataType)).alias(f.name) for f in fields]
    return parsed.select(*typed, F.when(~fits, F.col("value")).alias("value"))


#: How :func:`write_csv` writes NULL, to tell it from an empty text.
NULL_TEXT = r"\N"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    quote: str | None = '"',
    drop_malformed: bool = True,
    null_text: str = NULL_TEXT,
    multi_line: bool = False,
) -> DataFrame:
    """Headerless delimited scan with a declared schema.

    ``quote=None`` turns quoting off, so a field that starts with a quote
    character is kept byte for byte.  With ``drop_malformed`` a line whose
    field count or field types do not fit the schema is skipped, whichever
    columns are selected later.  A field equal to ``null_text`` is NULL, and so is an
    empty one, unless it is quoted.  Quoted values that hold line breaks need
    ``multi_line``, which makes each file one task.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("sep", sep)
        .option("nullValue", null_text)
        .option("columnPruning", "false")
        .option("multiLine", str(multi_line).lower())
        .option("escape", '"')
        .option("mode", "DROPMALFORMED" if drop_malformed else "PERMISSIVE")
    )
    reader = reader.option("quote", "" if quote is None else quote)
    return reader.csv(path)


# File name stamp of an hourly page-count file: pagecounts-yyyyMMdd-HHmmss.
PAGECOUNT_FILE_STAMP = r"pagecounts-([0-9]{8})-([0-9]{2})[0-9]{4}"


def hour_from_file_name(file_name: Column) -> Column:
    """``yyyyMMdd-HH`` from a page-count file name, NULL without a stamp."""
    day = F.regexp_extract(file_name, PAGECOUNT_FILE_STAMP, 1)
    hour = F.regexp_extract(file_name, PAGECOUNT_FILE_STAMP, 2)
    return F.when(day != "", F.concat(day, F.lit("-"), hour))


# The hour-in-the-line layout: yyyyMMdd-HHmmss as the first field.
LINE_HOUR_SCHEMA = T.StructType([T.StructField("stamp", T.StringType())] + PAGECOUNT_SCHEMA.fields)


def read_pagecounts(spark: SparkSession, path: str, layout: str = "file_name") -> DataFrame:
    """Hourly page-count files, space separated, as ``file_name, language,
    title, views, bytes``.

    ``layout="file_name"``: the hour comes from the file name
    ``pagecounts-yyyyMMdd-HHmmss``, read from the ``_metadata`` column, which
    (unlike ``input_file_name()``) keeps filter pushdown intact.
    ``layout="line"``: each line starts with its own ``yyyyMMdd-HHmmss``
    stamp, which is turned into the same ``pagecounts-...`` name so that
    both layouts feed the same jobs.  Quoting is off so titles keep their
    quotes; lines with a wrong field count are skipped.
    """
    if layout == "line":
        df = read_delimited(spark, path, LINE_HOUR_SCHEMA, sep=" ", quote=None, null_text="")
        name = F.concat(F.lit("pagecounts-"), F.col("stamp"))
    else:
        df = read_delimited(spark, path, PAGECOUNT_SCHEMA, sep=" ", quote=None, null_text="")
        name = F.col("_metadata.file_name")
    return df.select(name.alias("file_name"), "language", "title", "views", "bytes")


def pagecount_days(spark: SparkSession, path: str) -> DataFrame:
    """``day`` of every page-count file under ``path``, also of those without a readable line.
    The files are listed, not read."""
    stamp = F.regexp_extract(F.element_at(F.split("path", "/"), -1), PAGECOUNT_FILE_STAMP, 1)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(stamp.alias("_stamp"))
    return files.select(F.try_to_timestamp("_stamp", F.lit("yyyyMMdd")).cast("date").alias("day")).where("day IS NOT NULL").distinct()


def read_filtered(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    where: Column,
    columns: list[str],
    sep: str = ",",
) -> DataFrame:
    """Delimited scan that filters and projects at the source.

    The predicate is handed to the CSV reader (``PushedFilters``) so that
    rejected lines are never converted into rows.
    """
    return read_delimited(spark, path, schema, sep=sep).where(where).select(*columns)


def write_lines(
    df: DataFrame, path: str, sep: str = " ", mode: str = "errorifexists", style: str = "joined"
) -> None:
    """Write each row as one text line.

    ``style="joined"``: fields as text joined by ``sep`` (NULLs are skipped).
    ``style="json_array"``: one JSON array per line, e.g. ``["word",3]``;
    fields pass through VARIANT so numbers stay numbers and NULL is ``null``.
    """
    if style == "json_array":
        line = F.to_json(F.array(*[F.col(c).cast("variant") for c in df.columns]))
    else:
        line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_json(
    df: DataFrame, path: str, compression: str | None = None, mode: str = "errorifexists"
) -> None:
    """JSON lines, optionally compressed (``gzip``)."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", null_text: str = NULL_TEXT) -> None:
    """Headerless CSV that :func:`read_delimited` reads back as it was (with ``multi_line`` if
    values hold line breaks); NULL is written as ``null_text``."""
    writer = df.write.mode(mode).option("header", "false").option("nullValue", null_text).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)


def write_routed(
    df: DataFrame, path: str, route: str, fmt: str = "json", mode: str = "errorifexists"
) -> None:
    """Send rows to sub-folders ``route=<value>`` in one pass over the input."""
    df.write.mode(mode).partitionBy(route).format(fmt).save(path)
