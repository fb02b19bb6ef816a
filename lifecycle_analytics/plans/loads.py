"""Typed loads of the source tables with quarantine of unusable rows.

Each load reads a table with its declared schema (a stored column of another
type fails the job before anything is written), splits off the rows that
cannot be used, publishes them with a ``reason`` column, and publishes the
clean table.  Publishing commits a new version, so a rerun replaces the
output without deleting anything.  Each job returns the clean table as
published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecycle_analytics.functions.dates import month_start
from lifecycle_analytics.session import work_dir
from lifecycle_analytics.sources.quarantine import required_rules, split_rows
from lifecycle_analytics.sources.sinks import publish, read_published
from lifecycle_analytics.sources.tables import read_table


def output_root(spark: SparkSession, job: str, output: str | None) -> str:
    """``output``, or a new folder for this call under the session's work folder.

    Only a job that is given its ``output`` replaces or resumes earlier work.
    """
    return output.rstrip("/") if output else f"{work_dir(spark)}/lifecycle/{job}/{uuid.uuid4().hex}"


def split_conversation_counts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with an account and a date, the others with a reason)."""
    return split_rows(raw, required_rules(["account_id", "date"]))


def split_company(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose id is present and unique, the others with a reason).

    Ids are counted with a grouped aggregate and joined back, so a heavily
    repeated id is reduced before the shuffle instead of forming one group.
    """
    counts = (raw.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.count(F.lit(1)).alias("id_rows")))
    tagged = raw.join(counts, "id", "left")
    clean, bad = split_rows(tagged, [("null_id", F.col("id").isNull()),
                                     ("repeated_id", F.col("id_rows") > 1)])
    cols = raw.columns
    return clean.select(*cols), bad.select(*cols, "reason")


def split_company_identifiers(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bridge rows linking a company to an account or billing id, the others)."""
    no_link = F.col("account_identifier").isNull() & F.col("stripe_company_ids").isNull()
    return split_rows(raw, [("null_company_id", F.col("company_id").isNull()),
                            ("no_account_or_billing_id", no_link)])


def split_billing_invoices(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per usable invoice id, one row per unusable invoice id).

    Re-delivered rows of an invoice are identical, so one copy is kept.
    """
    clean, bad = split_rows(raw, required_rules(["invoice_id", "company_id", "sent_date",
                                                 "amount"]))
    return clean.dropDuplicates(["invoice_id"]), bad.dropDuplicates(["invoice_id"])


def _load(spark: SparkSession, source: str, name: str, splitter, output: str | None,
          partition_by=None, extra=None) -> DataFrame:
    root = output_root(spark, f"load_{name}", output)
    raw = read_table(spark, source, name)
    clean, bad = splitter(raw)
    publish(bad, f"{root}/quarantine")
    table = clean if extra is None else clean.withColumn(*extra)
    publish(table, f"{root}/{name}", partition_by=partition_by)
    return read_published(spark, f"{root}/{name}").select(*raw.columns)


def load_conversation_counts(spark: SparkSession, source: str,
                             output: str | None = None) -> DataFrame:
    """Clean conversation counts, partitioned by month of date; repeats are kept."""
    return _load(spark, source, "conversation_counts", split_conversation_counts, output,
                 partition_by=["month"], extra=("month", month_start(F.col("date"))))


def load_company(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Companies with a present, unique id, values unchanged."""
    return _load(spark, source, "company", split_company, output)


def load_company_identifiers(spark: SparkSession, source: str,
                             output: str | None = None) -> DataFrame:
    """Bridge rows with a company and an account or billing id; repeats are kept."""
    return _load(spark, source, "company_identifiers", split_company_identifiers, output)


def load_billing_invoices(spark: SparkSession, source: str,
                          output: str | None = None) -> DataFrame:
    """One clean row per invoice id; re-deliveries dropped."""
    return _load(spark, source, "billing_invoices", split_billing_invoices, output)
