"""Streaming jobs: each micro-batch is summed on its own and appended.

Sums can be added up in any order, so a stream needs no state beyond its
checkpoint and no watermark: however late or wrongly dated a row is, it
counts, and it holds up no other.  Every micro-batch appends its partial sums
to the sink in :mod:`lifecycle_analytics.streaming.sink`, which skips a batch
id it has already written (so a restart that replays the last batch neither
loses nor double counts anything) and compacts periodically.  The source
offsets live in the job's checkpoint folder.  Each job returns the current
value of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifecycle_analytics.functions.dates import Period, cohort_label
from lifecycle_analytics.operators import activation as act
from lifecycle_analytics.operators import cohorts as co
from lifecycle_analytics.plans.loads import output_root
from lifecycle_analytics.schemas import MONEY
from lifecycle_analytics.sources.sinks import latest_commit, publish
from lifecycle_analytics.sources.tables import read_table
from lifecycle_analytics.streaming.sink import COMPACT_EVERY, append_updates, current
from lifecycle_analytics.streaming.sources import stream_table


def _run(rows: DataFrame, sink, checkpoint: str) -> None:
    """Hand all new rows to ``sink``, batch by batch."""
    query = (rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


DAILY = T.StructType([T.StructField("account_id", T.LongType()),
                      T.StructField("date", T.DateType()),
                      T.StructField("daily_total", T.LongType())])
ACTIVATIONS = T.StructType([T.StructField("account_id", T.LongType()),
                            T.StructField("activation_date", T.DateType())])
MONTHLY = T.StructType([T.StructField("month", T.DateType()),
                        T.StructField("account_id", T.LongType()),
                        T.StructField("successful_total", T.LongType())])
COHORT_CELLS = T.StructType([T.StructField("cohort_month", T.IntegerType()),
                             T.StructField("invoice_month", T.IntegerType()),
                             T.StructField("revenue", MONEY)])


def streaming_daily_totals(spark: SparkSession, source: str, output: str | None = None,
                           max_files_per_trigger: int | None = None,
                           compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Daily totals per account, maintained from the conversation-count stream.

    The updated totals of the keys that a micro-batch changes are published as
    its ``changes`` table.
    """
    root = output_root(spark, "streaming_daily_totals", output)
    keys, table = ["account_id", "date"], f"{root}/daily_totals"

    def sink(batch: DataFrame, batch_id: int) -> None:
        sums = act.daily_totals(batch).persist()
        append_updates(sums, batch_id, table, keys, compact_every, "date", "daily_total")
        since = sums.agg(F.min("date")).first()[0]
        if since is not None:
            totals = current(batch.sparkSession, table, keys, DAILY, since=since, total="daily_total")
            publish(totals.join(sums.select(*keys), keys, "left_semi"), f"{root}/changes/batch-{batch_id:08d}")
        sums.unpersist()

    _run(stream_table(spark, source, "conversation_counts", max_files_per_trigger), sink, f"{root}/checkpoint")
    return current(spark, table, keys, DAILY, total="daily_total")


def streaming_first_activation(spark: SparkSession, source: str, output: str | None = None,
                               max_files_per_trigger: int | None = None,
                               threshold: int = act.ACTIVATION_THRESHOLD,
                               days: int = act.ACTIVATION_DAYS,
                               compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Each account's activation day, maintained as conversation rows arrive.

    Every micro-batch appends its daily sums, then updates the
    activation of the accounts it touched and appends the result for those
    accounts (a null date when an account no longer reaches the threshold).
    Accounts whose activation appears or moves are also published in that
    batch's ``changes`` table, so a late row that moves a date is announced
    again.

    Only a suffix of each touched account's history is read.  Let ``d`` be
    the earliest day the batch changed for an account: rolling totals of
    days before ``d`` are unchanged, so an activation before ``d`` stands.
    Otherwise the activation is the first day from ``d`` on whose rolling
    total reaches the threshold, which needs the daily totals from
    ``d - days + 1`` on.  This holds for negative totals too.  The daily
    snapshot is partitioned by month, so a micro-batch lists only the months
    from the earliest such day on, a span bounded by how late rows arrive.
    """
    root = output_root(spark, "streaming_first_activation", output)
    daily_root, acts_root = f"{root}/daily_totals", f"{root}/activations"
    keys = ["account_id", "date"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        updates = act.daily_totals(batch).persist()
        append_updates(updates, batch_id, daily_root, keys, compact_every, "date", "daily_total")
        if _missing_batch(spark, acts_root, batch_id):
            _update_activations(spark, updates, batch_id, root, threshold, days, compact_every)
        updates.unpersist()

    _run(stream_table(spark, source, "conversation_counts", max_files_per_trigger), sink, f"{root}/checkpoint")
    return (current(spark, acts_root, ["account_id"], ACTIVATIONS)
            .where(F.col("activation_date").isNotNull()))


def _update_activations(spark: SparkSession, updates: DataFrame, batch_id: int, root: str,
                        threshold: int, days: int, compact_every: int) -> None:
    """Recompute the activations a micro-batch's changed daily totals can move."""
    daily_root, acts_root = f"{root}/daily_totals", f"{root}/activations"
    starts = updates.groupBy("account_id").agg(F.min("date").alias("from_day"))
    before = current(spark, acts_root, ["account_id"], ACTIVATIONS).withColumnRenamed("activation_date", "previous")
    redo = (starts.join(before, "account_id", "left")
            .where(F.col("previous").isNull() | (F.col("previous") >= F.col("from_day")))
            .select("account_id", "previous", F.date_sub("from_day", days - 1).alias("read_from"))
            .persist())
    spans = redo.select("account_id", "read_from")
    since = redo.agg(F.min("read_from")).first()[0]
    if since is None:
        fresh = spark.createDataFrame([], ACTIVATIONS)
    else:
        history = (current(spark, daily_root, ["account_id", "date"], DAILY, since=since,
                           total="daily_total")
                   .join(spans, "account_id")
                   .where(F.col("date") >= F.col("read_from")))
        rolling = (act.rolling_totals(history.select("account_id", "date", "daily_total"), days)
                   .join(spans, "account_id")
                   .where(F.col("date") >= F.date_add("read_from", days - 1))
                   .select("account_id", "date", "rolling_total"))
        fresh = act.first_activation(rolling, threshold)
    # Written twice, as changes and as the current state, so it is kept: one row per account.
    recomputed = redo.select("account_id", "previous").join(fresh, "account_id", "left").persist()
    moved = F.col("activation_date").isNotNull() & ~F.col("activation_date").eqNullSafe(F.col("previous"))
    publish(recomputed.where(moved).select("account_id", "activation_date"), f"{root}/changes/batch-{batch_id:08d}")
    append_updates(recomputed.select("account_id", "activation_date"), batch_id, acts_root, ["account_id"], compact_every)
    recomputed.unpersist()
    redo.unpersist()


def _missing_batch(spark: SparkSession, root: str, batch_id: int) -> bool:
    """True when the append-only table at ``root`` lacks batch ``batch_id``."""
    return latest_commit(spark, f"{root}/updates/{batch_id:012d}") is None


def streaming_monthly_account_successes(spark: SparkSession, source: str,
                                        output: str | None = None,
                                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Successful volume per account and calendar month, from the stream."""
    root = output_root(spark, "streaming_monthly_account_successes", output)
    table, keys = f"{root}/monthly_successes", ["month", "account_id"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        sums = (batch.where((F.col("successful") == F.lit(True)) & F.col("date").isNotNull())
                .groupBy(F.trunc("date", "month").alias("month"), "account_id")
                .agg(F.sum("total").alias("successful_total")))
        append_updates(sums, batch_id, table, keys, month_of="month", total="successful_total")

    _run(stream_table(spark, source, "conversation_counts", max_files_per_trigger), sink, f"{root}/checkpoint")
    return current(spark, table, keys, MONTHLY, total="successful_total")


def streaming_cohort_revenue(spark: SparkSession, source: str, output: str | None = None,
                             max_files_per_trigger: int | None = None,
                             period: Period = Period()) -> DataFrame:
    """Cohort revenue per invoice month, maintained as invoices arrive.

    The cohorts' billing ids are static: each carries its number of bridge
    rows.  A micro-batch's invoices are summed per billing id and month, and
    each sum adds that number of times to its (cohort, invoice month) cell, so the result equals cohort_revenue.
    """
    root = output_root(spark, "streaming_cohort_revenue", output)
    table = f"{root}/cohort_revenue"
    company = read_table(spark, source, "company")
    identifiers = read_table(spark, source, "company_identifiers")
    carriers = (co.cohort_billing_ids(co.close_cohorts(company, period), identifiers)
                .groupBy("cohort_month", "billing_id")
                .agg(F.count(F.lit(1)).alias("bridge_rows")))
    carriers = carriers.persist()
    keys = ["cohort_month", "invoice_month"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        monthly = (batch.where(period.contains(F.col("sent_date")) & F.col("company_id").isNotNull())
                   .groupBy(F.col("company_id").alias("billing_id"), F.month("sent_date").alias("invoice_month"))
                   .agg(F.sum("amount").alias("amount")))
        cells = (monthly.join(carriers, "billing_id").where(F.col("invoice_month") >= F.col("cohort_month"))
                 .groupBy(*keys).agg(F.sum(F.col("amount") * F.col("bridge_rows").cast("decimal(20,0)"))
                                     .cast(MONEY).alias("revenue")))
        append_updates(cells, batch_id, table, keys, total="revenue")

    _run(stream_table(spark, source, "billing_invoices", max_files_per_trigger), sink, f"{root}/checkpoint")
    carriers.unpersist()
    return (current(spark, table, keys, COHORT_CELLS, total="revenue")
            .select(cohort_label(period.year, F.col("cohort_month")).alias("cohort"), *keys, "revenue"))
