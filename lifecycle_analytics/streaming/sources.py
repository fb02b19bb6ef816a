"""Streaming reads of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifecycle_analytics.schemas import TABLES
from lifecycle_analytics.sources.sinks import filesystem


def stream_table(spark: SparkSession, source: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``source`` as a stream of its files, in file order.

    A table stored as a folder of part files streams that folder with its
    subfolders; a table
    stored as a single file is matched by a pattern naming exactly that
    file, with the source folder as base path.
    """
    path = f"{source.rstrip('/')}/{name}.parquet"
    fs, jvm = filesystem(spark, path)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.isDirectory(jvm.org.apache.hadoop.fs.Path(path)):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("basePath", source.rstrip("/")).parquet(path[:-1] + "[t]")
