"""Names of the folders in a folder, in whatever file system Spark reads it from."""

from __future__ import annotations

from pyspark.sql import SparkSession


def folder_names(spark: SparkSession, path: str, complete: bool = False) -> list[str]:
    """What lies directly in ``path``, by name; nothing if it does not exist.  With ``complete``
    only folders that a finished job wrote."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = [status.getPath() for status in files.listStatus(folder)]
    return [item.getName() for item in found if not complete or files.exists(hadoop.Path(item, "_SUCCESS"))]
