"""Intermediate tables of one run, in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lifecycle_analytics.session import work_dir
from lifecycle_analytics.sources.sinks import filesystem


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` for tables that cut lineage.

    A written table survives the loss of any executor and is computed once,
    however often later steps read it.  ``remove`` deletes a table of this
    workspace when no later step reads it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def remove(self, *names: str) -> None:
        for name in names:
            fs, jvm = filesystem(self.spark, self.path(name))
            fs.delete(jvm.org.apache.hadoop.fs.Path(self.path(name)), True)
