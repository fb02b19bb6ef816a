"""Incremental maintenance jobs: merging batches into published tables.

Each batch's merged table is published as a new version whose commit
records the batch's position (the ingestion high-water mark, or the
delivered files applied so far).  A run resumes after the last committed batch, so a run stopped
midway and restarted applies every batch exactly once, and a repeated run
changes nothing.  Each merge reads the previous version as published,
which cuts the lineage between batches.

The daily-totals table is partitioned by calendar month of the day, and a
batch reads and rewrites only the months its rows fall in: late rows touch
a few old months, never the whole history.  The invoice table is
partitioned by month of the sent date; a delivery rewrites its own months
and those holding older copies of its ids.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecycle_analytics.functions.dates import month_key
from lifecycle_analytics.functions.joins import broadcast_if_small
from lifecycle_analytics.operators.incremental import add_daily_totals, latest_per_key, upsert
from lifecycle_analytics.plans.loads import output_root
from lifecycle_analytics.schemas import BILLING_INVOICES
from lifecycle_analytics.sources.sinks import all_commits, filesystem, latest_commit, partition_name
from lifecycle_analytics.sources.sinks import publish_partitions, read_published
from lifecycle_analytics.sources.tables import check_schema, read_table, table_path


def ingested(rows: DataFrame, after: int | None, upto: int | None = None) -> DataFrame:
    """Rows ingested after one mark and up to another, in microseconds of UTC since 1970."""
    if after is not None:
        rows = rows.where(F.col("ingested_at") > F.timestamp_micros(F.lit(after)))
    return rows if upto is None else rows.where(F.col("ingested_at") <= F.timestamp_micros(F.lit(upto)))


def ingestion_marks(rows: DataFrame, after: int | None, unit: str) -> list[int]:
    """The latest ``ingested_at`` present in each period (of ``unit``) after ``after``.

    Marks are microseconds of UTC, so a run under another time zone goes on at
    the same row.  Only one row per period reaches the driver: the list of batch
    bounds.
    """
    latest = (ingested(rows, after).groupBy(F.date_trunc(unit, "ingested_at").alias("start"))
              .agg(F.unix_micros(F.max("ingested_at")).alias("mark")).orderBy("start").collect())
    return [r.mark for r in latest if r.mark is not None]


DAY_MONTH = "day_month"


def merge_daily_totals(spark: SparkSession, target: str, batch: DataFrame,
                       meta: dict) -> None:
    """Add the daily totals of ``batch`` to the month partitions of ``target`` it touches.

    Only the batch's distinct months reach the driver, a list bounded by
    the calendar span of the batch.
    """
    months = [r[0] for r in batch.select(month_key(F.col("date"))).distinct().collect()]
    names = [partition_name(DAY_MONTH, m) for m in months]
    current = read_published(spark, target, names) if latest_commit(spark, target) else None
    merged = add_daily_totals(current, batch).withColumn(DAY_MONTH, month_key(F.col("date")))
    publish_partitions(merged, target, DAY_MONTH, names, meta=meta)


def incremental_daily_totals(spark: SparkSession, source: str, output: str | None = None,
                             unit: str = "quarter", max_batches: int | None = None) -> DataFrame:
    """Daily totals kept current by merging conversation rows in ingestion order.

    Rows are taken in batches of one ingestion ``unit`` (month, quarter or
    year): each commit merges the rows ingested after the previous commit's
    high-water mark and records the latest ingestion time among them, so rows
    that arrive later in the same period are merged by the next run.  Late
    rows update old days.
    ``max_batches`` stops after that many commits, as a run cut short would.
    """
    target = f"{output_root(spark, 'incremental_daily_totals', output)}/daily_totals"
    rows = read_table(spark, source, "conversation_counts")
    commit = latest_commit(spark, target)
    mark = commit["meta"]["high_water_micros"] if commit else None
    for upto in ingestion_marks(rows, mark, unit)[:max_batches]:
        merge_daily_totals(spark, target, ingested(rows, mark, upto), {"high_water_micros": upto})
        mark = upto
    if latest_commit(spark, target) is None:
        merge_daily_totals(spark, target, rows.limit(0), {"high_water_micros": None})
    return read_published(spark, target)


SENT_MONTH = "sent_month"


def merge_invoices(spark: SparkSession, target: str, batch: DataFrame, meta: dict) -> None:
    """Replace the rows of the ids in ``batch`` (one row per id) in the invoice table.

    The table is partitioned by month of the sent date.  The months to
    rewrite are the batch's own and those where the table holds rows of
    the batch's ids (an id whose sent date changed moves month); finding
    them scans only the id and date columns.  Only these distinct months
    reach the driver.  The batch is kept (memory, then disk) while it is
    used several times, and recomputed from its files if a block is lost.
    """
    def months(df: DataFrame) -> set:
        return {r[0] for r in df.select(month_key(F.col("sent_date"))).distinct().collect()}

    batch = batch.persist()
    touched = months(batch)
    exists = latest_commit(spark, target) is not None
    if exists:
        ids = broadcast_if_small(batch.select("invoice_id"))
        touched |= months(read_published(spark, target).select("invoice_id", "sent_date")
                          .join(ids, "invoice_id", "left_semi"))
    names = [partition_name(SENT_MONTH, m) for m in touched]
    current = read_published(spark, target, names) if exists else None
    merged = upsert(current, batch, "invoice_id").withColumn(
        SENT_MONTH, month_key(F.col("sent_date")))
    publish_partitions(merged, target, SENT_MONTH, names, meta=meta)
    batch.unpersist()


def delivered_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The data files of a table, subfolders included, in path order.

    Maps each file's identity (path, length and modification time, so a file
    replaced in place is a new delivery) to its path.
    """
    fs, jvm = filesystem(spark, path)
    found, folders = {}, [jvm.org.apache.hadoop.fs.Path(path)]
    while folders:
        for status in fs.listStatus(folders.pop()):
            if status.getPath().getName().startswith(("_", ".")):
                continue
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                name = str(status.getPath())
                found[f"{name}|{status.getLen()}|{status.getModificationTime()}"] = name
    return dict(sorted(found.items()))


def upsert_invoices(spark: SparkSession, source: str, output: str | None = None,
                    max_batches: int | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """Invoices merged delivery by delivery into a table keyed by invoice id.

    Each data file of the invoice table, in subfolders too, is one delivery,
    applied in path order; a delivery replaces the rows of the ids it carries,
    and within a file the last row of an id wins.  Pending files are merged
    ``files_per_batch`` at a time (all at once by default): for each id the
    row of the latest file wins, which equals applying the files one by
    one, at the cost of one merge per batch instead of one per file.  Each
    commit records the files it applied, so a restarted or repeated run
    skips them and leaves the table unchanged.  ``max_batches`` stops after
    that many batches, as a run cut short would.
    """
    target = f"{output_root(spark, 'upsert_invoices', output)}/invoices"
    path = table_path(source, "billing_invoices")
    reader = spark.read.option("recursiveFileLookup", "true")
    check_schema(reader.parquet(path).schema, BILLING_INVOICES, "billing_invoices")
    applied = {f for commit in all_commits(spark, target) for f in commit["meta"]["files"]}
    files_by_id = delivered_files(spark, path)
    pending = [f for f in files_by_id if f not in applied]
    size = files_per_batch or max(len(pending), 1)
    for done, first in enumerate(range(0, len(pending), size)):
        if max_batches is not None and done >= max_batches:
            break
        files = pending[first:first + size]
        order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
        rows = (reader.schema(BILLING_INVOICES).parquet(*(files_by_id[f] for f in files))
                .withColumn("position", order))
        merge_invoices(spark, target, latest_per_key(rows, "invoice_id", "position"), {"files": files})
    if latest_commit(spark, target) is None:
        empty = spark.createDataFrame([], BILLING_INVOICES)
        merge_invoices(spark, target, empty, {"files": []})
    return read_published(spark, target)
