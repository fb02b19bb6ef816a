"""An append-only sink for what each micro-batch of a stream adds or changes.

Each micro-batch publishes its rows as its own small table under
``<root>/updates/<batch id>``, tagged with the batch id; a batch whose table
is already committed is skipped, so a replayed batch after a restart writes
nothing twice.  The current value of a key is the sum of its batches' partial
sums, or its row from the latest batch that changed it.  Every ``compact_every`` batches the current values are
published as a snapshot recording the last batch it covers, so readers
merge the snapshot with the few batches after it instead of every batch
ever written.  A micro-batch therefore writes only what it changed.

A table keyed by a day may keep its snapshot partitioned by month of that
day; a read of the keys from a given day on then lists only the snapshot's
months from that day's month on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifecycle_analytics.functions.dates import month_key, month_key_of
from lifecycle_analytics.sources.sinks import latest_commit, partition_name, publish
from lifecycle_analytics.sources.sinks import publish_partitions, read_published

COMPACT_EVERY = 50
# Partition column of a month-partitioned snapshot.
SNAPSHOT_MONTH = "snapshot_month"


def _batch_ids(spark: SparkSession, root: str, after: int = -1) -> list[int]:
    """Committed batch ids above ``after``.

    Batches follow one another without a gap, so only those that no snapshot
    covers are looked at.
    """
    ids = []
    while latest_commit(spark, f"{root}/updates/{after + 1:012d}"):
        after += 1
        ids.append(after)
    return ids


def latest_rows(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the largest ``order`` of each key (``order`` kept)."""
    others = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.col(order))
    return rows.groupBy(*keys).agg(best.alias("row")).select(*keys, "row.*")


def current(spark: SparkSession, root: str, keys: list[str], schema: T.StructType,
            since: dt.date | None = None, day: str = "date", total: str | None = None,
            months: list[str] | None = None) -> DataFrame:
    """Current value of every key: the snapshot merged with later batches.

    With ``total``, batches hold partial sums of that column, which are added
    up; otherwise the latest row of a key counts.  With ``since``, only keys
    whose ``day`` column is on or after that day are read.  A snapshot by
    month is then listed from that month on, or only in ``months`` (names of
    its partitions).
    """
    tagged = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    snapshot = latest_commit(spark, f"{root}/snapshot")
    last = snapshot["meta"]["last_batch"] if snapshot else -1
    if snapshot and "partitions" in snapshot and months is None and since is not None:
        first = month_key_of(since)
        months = [n for n in snapshot["partitions"] if int(n.rsplit("=", 1)[1]) >= first]
    parts = [read_published(spark, f"{root}/snapshot", months)] if snapshot else []
    for batch in _batch_ids(spark, root, last):
        parts.append(read_published(spark, f"{root}/updates/{batch:012d}"))
    if since is not None:
        parts = [p.where(F.col(day) >= F.lit(since)) for p in parts]
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0].select(*tagged.fieldNames())
    for part in parts[1:]:
        rows = rows.unionByName(part.select(*tagged.fieldNames()))
    if total:
        added = F.sum(total).cast(schema[total].dataType).alias(total)
        return rows.groupBy(*keys).agg(added).select(*schema.fieldNames())
    return latest_rows(rows, keys, "batch_id").select(*schema.fieldNames())


def append_updates(updates: DataFrame, batch_id: int, root: str, keys: list[str],
                   compact_every: int = COMPACT_EVERY, month_of: str | None = None,
                   total: str | None = None) -> bool:
    """Publish a micro-batch's rows; False when the batch is already written.

    With ``total``, the rows hold the batch's partial sums of that column.
    With ``month_of``, the name of a date key column, snapshots are
    partitioned by month of that column, and a new one rewrites only the
    months that batches since the last one changed.
    """
    spark = updates.sparkSession
    path = f"{root}/updates/{batch_id:012d}"
    if latest_commit(spark, path) is not None:
        return False
    publish(updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path)
    if compact_every and (batch_id + 1) % compact_every == 0:
        _compact(spark, updates.schema, batch_id, root, keys, month_of, total)
    return True


def _compact(spark: SparkSession, schema: T.StructType, batch_id: int, root: str, keys: list[str],
             month_of: str | None, total: str | None) -> None:
    """Publish the current values as a snapshot that covers all batches up to ``batch_id``."""
    meta, tag = {"last_batch": batch_id}, F.lit(batch_id).cast("bigint")
    if not month_of:
        snap = current(spark, root, keys, schema, total=total).withColumn("batch_id", tag)
        publish(snap, f"{root}/snapshot", meta=meta)
        return
    month = month_key(F.col(month_of))
    snapshot = latest_commit(spark, f"{root}/snapshot")
    changed = set()
    for batch in _batch_ids(spark, root, snapshot["meta"]["last_batch"] if snapshot else -1):
        rows = read_published(spark, f"{root}/updates/{batch:012d}")
        changed |= {r[0] for r in rows.select(month).distinct().collect()}
    names = [partition_name(SNAPSHOT_MONTH, m) for m in changed]
    snap = current(spark, root, keys, schema, total=total, months=names)
    publish_partitions(snap.withColumn("batch_id", tag).withColumn(SNAPSHOT_MONTH, month),
                       f"{root}/snapshot", SNAPSHOT_MONTH, names, meta=meta)
