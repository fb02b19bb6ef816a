"""Publishing result tables so that a rerun replaces the output.

A published table lives under one folder:

    <path>/data/v00000003-<id>/   the Parquet files of version 3
    <path>/_commits/00000003.json the commit that makes version 3 current

A write goes to a fresh data folder and becomes visible only when its commit
file is created (create-if-absent, so two writers never claim one version).
Readers take the highest complete commit.  Nothing is ever deleted or overwritten, so
a job that dies midway leaves the previous version readable and a rerun
simply commits a newer one.  Old versions are left for the storage's own
retention rules.

A partitioned table (:func:`publish_partitions`) instead commits a map from
each partition folder name (``<column>=<value>``) to the folder holding its
current rows.  A version rewrites only the partitions it replaces and keeps
pointing at the older folders of the others, so an incremental merge costs
the partitions it touches, not the whole table.  Retention of such a table
must keep every folder its latest commit names.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMITS = "_commits"


def filesystem(spark: SparkSession, path: str):
    """(Hadoop file system of ``path``, JVM view) for listing and small files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _commit_numbers(spark: SparkSession, path: str) -> list[int]:
    fs, jvm = filesystem(spark, path)
    folder = jvm.org.apache.hadoop.fs.Path(f"{path}/{COMMITS}")
    if not fs.exists(folder):
        return []
    numbers = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.endswith(".json") and name[:-5].isdigit():
            numbers.append(int(name[:-5]))
    return sorted(numbers)


def _read_text(spark: SparkSession, path: str) -> str:
    fs, jvm = filesystem(spark, path)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(path))
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file holding ``text``; False if it already exists."""
    fs, jvm = filesystem(spark, path)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if fs.exists(hpath):
        return False
    try:
        out = fs.create(hpath, False)
    except Py4JJavaError:
        if fs.exists(hpath):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def all_commits(spark: SparkSession, path: str) -> Iterator[dict]:
    """The complete commits of a published table, newest first."""
    for number in reversed(_commit_numbers(spark, path)):
        try:
            yield json.loads(_read_text(spark, f"{path}/{COMMITS}/{number:08d}.json"))
        except json.JSONDecodeError:
            continue


def latest_commit(spark: SparkSession, path: str) -> dict | None:
    """The current commit of a published table, or None if there is none.

    A commit file that a dying job left empty or half written is passed over,
    so the version before it stays current.
    """
    return next(all_commits(spark, path), None)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None,
            meta: dict | None = None, fmt: str = "parquet") -> dict:
    """Write ``df`` as the new current version of the table at ``path``.

    ``fmt`` is ``parquet`` (the default) or ``csv`` (with a header line),
    for reports read by other tools.  Rows are gathered by partition before a
    partitioned write, so a partition gets few files; a large one is still
    written by several tasks.
    """
    spark = df.sparkSession
    numbers = _commit_numbers(spark, path)
    version = (numbers[-1] + 1) if numbers else 1
    data = f"{path}/data/v{version:08d}-{uuid.uuid4().hex[:12]}"
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    writer = rows.write.format(fmt).mode("errorifexists")
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(data)
    return _commit(spark, path, version, {"data": data, "schema": df.schema.json(),
                                          "format": fmt,
                                          "partition_by": list(partition_by or []),
                                          "meta": meta or {}})


def _commit(spark: SparkSession, path: str, version: int, commit: dict,
            retry: bool = True) -> dict:
    """Create the commit file of ``version``, or with ``retry`` of the next free version.

    Without ``retry`` a version taken meanwhile by another writer is an
    error, for commits built on top of the version before.
    """
    while True:
        commit = {**commit, "version": version}
        if _create_text(spark, f"{path}/{COMMITS}/{version:08d}.json", json.dumps(commit)):
            return commit
        if not retry:
            raise RuntimeError(f"version {version} of {path} was committed by another writer")
        version = _commit_numbers(spark, path)[-1] + 1


# Folder value Spark writes for a null partition key.
HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def partition_name(column: str, value) -> str:
    """Folder name of a partition: ``column=value``, Hive's default name for null."""
    return f"{column}={HIVE_NULL if value is None else value}"


def publish_partitions(df: DataFrame, path: str, column: str, replaced: list[str],
                       meta: dict | None = None) -> dict:
    """Commit a version whose partitions named in ``replaced`` hold the rows of ``df``.

    ``df`` carries the partition ``column`` (an integer or string key) and
    holds the whole new content of the partitions it has rows for; those
    and the ``replaced`` names (from :func:`partition_name`) are taken out
    of the previous version, every other partition is carried over as it
    is.  The partition column is not stored in the rows.
    """
    spark = df.sparkSession
    numbers = _commit_numbers(spark, path)
    version = (numbers[-1] + 1) if numbers else 1
    previous = latest_commit(spark, path) if numbers else None
    parts = dict(previous.get("partitions", {})) if previous else {}
    data = f"{path}/data/v{version:08d}-{uuid.uuid4().hex[:12]}"
    df.hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(data)
    fs, jvm = filesystem(spark, data)
    written = {s.getPath().getName(): str(s.getPath())
               for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(data))
               if s.isDirectory() and s.getPath().getName().startswith(f"{column}=")}
    for name in replaced:
        parts.pop(name, None)
    parts.update(written)
    schema = T.StructType([f for f in df.schema.fields if f.name != column])
    return _commit(spark, path, version, {"data": data, "schema": schema.json(),
                                          "format": "parquet", "partition_by": [column],
                                          "partitions": parts, "meta": meta or {}},
                   retry=False)


def read_published(spark: SparkSession, path: str, partitions: list[str] | None = None
                   ) -> DataFrame:
    """Read the current version of a published table.

    For a partitioned table, ``partitions`` limits the read to those
    partition names; the others are never listed.
    """
    commit = latest_commit(spark, path)
    if commit is None:
        raise FileNotFoundError(f"nothing published at {path}")
    schema = T.StructType.fromJson(json.loads(commit["schema"]))
    if "partitions" in commit:
        parts = commit["partitions"]
        names = parts if partitions is None else [n for n in partitions if n in parts]
        folders = [parts[n] for n in sorted(names)]
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*folders).select(*schema.fieldNames())
    reader = spark.read.schema(schema).option("basePath", commit["data"])
    if commit.get("format", "parquet") == "csv":
        reader = reader.option("header", "true")
    return (reader.format(commit.get("format", "parquet")).load(commit["data"])
            .select(*schema.fieldNames()))
