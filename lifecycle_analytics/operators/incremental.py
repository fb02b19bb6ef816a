"""Merging new batches into keyed tables.

Daily totals are additive, so a batch of conversation rows is reduced to its
own daily totals and added key by key; invoices are keyed by invoice id, so
a batch replaces the rows of the ids it carries.  Both merges are full outer
or anti joins on the key, so they partition by key and never compare rows
across keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecycle_analytics.operators.activation import daily_totals


def add_daily_totals(current: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """Daily totals of ``current`` plus those of the new conversation rows.

    A key's total stays null only while every row seen for it has a null
    total, so the result equals the daily totals of all rows merged so far,
    however the batches are cut.
    """
    delta = daily_totals(batch_rows)
    if current is None:
        return delta
    old, new = F.col("old"), F.col("new")
    total = F.when(old.isNull(), new).when(new.isNull(), old).otherwise(old + new)
    return (current.withColumnRenamed("daily_total", "old")
            .join(delta.withColumnRenamed("daily_total", "new"), ["account_id", "date"], "full")
            .select("account_id", "date", total.alias("daily_total")))


def latest_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the largest ``order`` of each ``key`` (``order`` dropped)."""
    cols = [c for c in rows.columns if c not in (key, order)]
    best = F.max_by(F.struct(*cols), F.col(order))
    return rows.groupBy(key).agg(best.alias("row")).select(key, "row.*")


def upsert(current: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``current`` whose key the batch lacks, plus all batch rows."""
    if current is None:
        return batch
    return current.join(batch.select(key), key, "left_anti").unionByName(batch)
