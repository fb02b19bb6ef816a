"""Data-quality checks over the source tables.

These find the rows and keys that silently change report results: closed
companies the reports cannot see, invoices no company receives, billing ids
that double revenue, re-delivered or late conversation rows, and accounts
that belong to nobody.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_analytics.functions.dates import month_start
from lifecycle_analytics.functions.joins import broadcast_if_small
from lifecycle_analytics.operators import activation as act
from lifecycle_analytics.schemas import MONEY

ALLOWED_LATENESS_HOURS = 48
IMPLAUSIBLE_FACTOR = 100


def unmapped_closed_companies(company: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Closed companies without any bridge row carrying an account or billing id."""
    linked = (identifiers.where(F.col("account_identifier").isNotNull()
                                | F.col("stripe_company_ids").isNotNull())
              .select(F.col("company_id").alias("id")))
    return (company.where(F.col("close_date").isNotNull())
            .join(linked, "id", "left_anti")
            .select(F.col("id").alias("company_id"), F.col("name").alias("company_name"),
                    "close_date"))


def distinct_invoices(invoices: DataFrame) -> DataFrame:
    """One row per invoice_id; re-delivered rows are identical, so any copy serves."""
    return invoices.dropDuplicates(["invoice_id"])


def orphan_invoices(invoices: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Invoices whose billing id matches no bridge row exactly.

    ``reason`` is null_billing_id, near_match (equal after trimming spaces
    and lower-casing both sides) or unknown_billing_id.
    """
    exact = (identifiers.where(F.col("stripe_company_ids").isNotNull())
             .select(F.col("stripe_company_ids").alias("company_id")).distinct())
    normal = (identifiers.where(F.col("stripe_company_ids").isNotNull())
              .select(F.lower(F.trim(F.col("stripe_company_ids"))).alias("normal")).distinct()
              .withColumn("near", F.lit(True)))
    orphans = distinct_invoices(invoices).join(exact, "company_id", "left_anti")
    reason = (F.when(F.col("company_id").isNull(), F.lit("null_billing_id"))
              .when(F.col("near"), F.lit("near_match"))
              .otherwise(F.lit("unknown_billing_id")))
    return (orphans.withColumn("normal", F.lower(F.trim(F.col("company_id"))))
            .join(normal, "normal", "left")
            .select("invoice_id", "company_id", "sent_date", "amount", reason.alias("reason")))


def shared_billing_ids(identifiers: DataFrame) -> DataFrame:
    """Billing ids named by bridge rows of at least two distinct companies."""
    return (identifiers.where(F.col("stripe_company_ids").isNotNull())
            .groupBy(F.col("stripe_company_ids").alias("billing_id"))
            .agg(F.count_distinct("company_id").alias("companies"),
                 F.count(F.lit(1)).alias("bridge_rows"),
                 F.min("company_id").alias("min_company_id"))
            .where(F.col("companies") >= 2))


def duplicate_conversation_rows(conversations: DataFrame) -> DataFrame:
    """Groups of rows identical in every column (nulls equal), with ``copies``."""
    cols = conversations.columns
    return (conversations.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def late_conversation_rows(conversations: DataFrame,
                           allowed_hours: int = ALLOWED_LATENESS_HOURS) -> DataFrame:
    """Per conversation day: rows, rows later than allowed, largest delay in days.

    The delay is measured in microseconds from midnight UTC at the start of
    the row's date, independent of the session time zone.
    """
    day = 86400 * 1_000_000
    delay = F.unix_micros(F.col("ingested_at")) - F.unix_date(F.col("date")).cast("bigint") * day
    return (conversations.where(F.col("date").isNotNull())
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > allowed_hours * 3600 * 1_000_000).alias("late_rows"),
                 F.max(delay).alias("max_delay"))
            .select("date", "rows", "late_rows",
                    F.floor(F.col("max_delay") / day).cast("int").alias("max_delay_days")))


def unknown_accounts(conversations: DataFrame, company: DataFrame,
                     identifiers: DataFrame) -> DataFrame:
    """Accounts with conversation rows that are neither a company id nor a
    bridge account.  Rows are reduced to one per account before the
    anti-join, so the join's size follows the number of accounts."""
    known = (company.select(F.col("id").alias("account_id"))
             .union(identifiers.where(F.col("account_identifier").isNotNull())
                    .select(F.col("account_identifier").alias("account_id"))))
    per_account = conversations.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total").alias("volume"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return per_account.join(known, "account_id", "left_anti")


def monthly_invoiced_totals(invoices: DataFrame) -> DataFrame:
    """Per calendar month: distinct invoices, net amount, credits (negatives)."""
    amount = F.col("amount")
    return (distinct_invoices(invoices).where(F.col("sent_date").isNotNull())
            .groupBy(month_start(F.col("sent_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum(amount).cast(MONEY).alias("net_amount"),
                 F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0))
                 .cast(MONEY).alias("credits")))


def median_positive_totals(conversations: DataFrame) -> DataFrame:
    """account_id and median: the lower median of the positive totals of each account's rows.

    Rows are counted per account and value first, so an account costs one row
    per distinct value, however many rows it has.
    """
    values = (conversations.where(F.col("total") > 0).groupBy("account_id", "total")
              .agg(F.count(F.lit(1)).alias("n")))
    by_account = Window.partitionBy("account_id")
    upto = by_account.orderBy("total").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (values.select("account_id", "total", F.sum("n").over(upto).alias("upto"),
                          F.sum("n").over(by_account).alias("all"))
            .where(2 * F.col("upto") >= F.col("all"))
            .groupBy("account_id").agg(F.min("total").alias("median")))


def distorted_activations(company: DataFrame, conversations: DataFrame,
                          factor: int = IMPLAUSIBLE_FACTOR,
                          threshold: int = act.ACTIVATION_THRESHOLD) -> DataFrame:
    """Partner companies whose activation date changes without implausible counts.

    A total is implausible from ``factor`` times the median positive total of
    its account on.  ``plausible_date`` is the activation date without such
    rows, null if the company then never activates.  Both dates come from one
    pass over the rows.
    """
    partners = act.partner_companies(company)
    own = conversations.join(
        broadcast_if_small(partners.select(F.col("company_id").alias("account_id"))),
        "account_id", "left_semi").select("account_id", "date", "total")
    implausible = F.coalesce(F.col("total") >= factor * F.col("median"), F.lit(False))
    days = (own.join(broadcast_if_small(median_positive_totals(own)), "account_id", "left")
            .groupBy("account_id", "date")
            .agg(F.sum("total").alias("all_rows"),
                 F.sum(F.when(~implausible, F.col("total"))).alias("plausible"),
                 F.count_if(implausible).alias("implausible_rows")))
    trailing = (Window.partitionBy("account_id").orderBy(F.unix_date("date"))
                .rangeBetween(-(act.ACTIVATION_DAYS - 1), 0))
    reached = {c: F.when(F.col(c).isNotNull() & (F.sum(c).over(trailing) >= threshold), F.col("date"))
               for c in ("all_rows", "plausible")}
    dates = (days.select("account_id", "implausible_rows", *[d.alias(c) for c, d in reached.items()])
             .groupBy(F.col("account_id").alias("company_id"))
             .agg(F.min("all_rows").alias("activation_date"), F.min("plausible").alias("plausible_date"),
                  F.sum("implausible_rows").alias("implausible_rows")))
    return (partners.join(dates.where(~F.col("activation_date").eqNullSafe(F.col("plausible_date"))), "company_id")
            .select("company_id", "company_name", "activation_date", "plausible_date", "implausible_rows"))
