"""Typed access to a folder of Parquet tables, one ``<name>.parquet`` each.

Every reader selects only the columns a job needs, so the Parquet scan's
``ReadSchema`` stays narrow, and declares the types the jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the raw inputs, as the jobs receive them.
COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("ups", T.LongType()),
        T.StructField("downs", T.LongType()),
        T.StructField("controversiality", T.LongType()),
        T.StructField("gilded", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_utc", T.StringType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("archived", T.BooleanType()),
        T.StructField("score_hidden", T.BooleanType()),
        T.StructField("distinguished", T.StringType()),
        T.StructField("edited", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
    ]
)

PAGECOUNT_SCHEMA = T.StructType(
    [
        T.StructField("language", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("observation", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("mflag", T.StringType()),
        T.StructField("qflag", T.StringType()),
        T.StructField("sflag", T.StringType()),
        T.StructField("obstime", T.StringType()),
    ]
)

TMAX_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("elevation", T.FloatType()),
        T.StructField("tmax", T.FloatType()),
    ]
)

COLOUR_SCHEMA = T.StructType(
    [
        T.StructField("r", T.IntegerType()),
        T.StructField("g", T.IntegerType()),
        T.StructField("b", T.IntegerType()),
        T.StructField("word", T.StringType()),
        T.StructField("confidence", T.StringType()),
    ]
)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("custid", T.StringType()),
        T.StructField("custname", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("postalcode", T.StringType()),
    ]
)

PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("pmid", T.StringType()),
        T.StructField("custid", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("expdate", T.StringType()),
        T.StructField("mtype", T.StringType()),
    ]
)

AMENITY_SCHEMA = T.StructType(
    [
        T.StructField("amenid", T.StringType()),
        T.StructField("lat", T.FloatType()),
        T.StructField("lon", T.FloatType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("amenity", T.StringType()),
        T.StructField("amname", T.StringType()),
        T.StructField("tags", T.StringType()),
    ]
)

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("purchid", T.StringType()),
        T.StructField("custid", T.StringType()),
        T.StructField("pmid", T.StringType()),
        T.StructField("amenid", T.StringType()),
        T.StructField("pdate", T.DateType()),
        T.StructField("amount", T.DecimalType(7, 2)),
    ]
)

POINT_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("value", T.BinaryType()),
    ]
)

ACCESS_LOG_SCHEMA = T.StructType(
    [T.StructField("log_file", T.StringType()), T.StructField("line", T.StringType())]
)

LINKS_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

PAGECOUNT_TABLE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType())] + PAGECOUNT_SCHEMA.fields
)

DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "comments": COMMENT_SCHEMA,
    "pagecounts": PAGECOUNT_TABLE_SCHEMA,
    "weather_obs": WEATHER_SCHEMA,
    "tmax_daily": TMAX_SCHEMA,
    "access_log": ACCESS_LOG_SCHEMA,
    "links": LINKS_SCHEMA,
    "customers": CUSTOMER_SCHEMA,
    "paymentmethods": PAYMENT_SCHEMA,
    "amenities": AMENITY_SCHEMA,
    "purchases": PURCHASE_SCHEMA,
    "colour_words": COLOUR_SCHEMA,
    "point_messages": POINT_MESSAGE_SCHEMA,
    "documents": DOCUMENT_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None
) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Known tables are read with their declared schema (only the declared
    columns are scanned); ``columns`` narrows the projection further so that
    the scan reads only what the job uses.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(tables_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream with its declared schema.

    A table stored as a folder of part files is streamed as that folder
    (each new file is a new input); a single-file table is picked out of
    its parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
