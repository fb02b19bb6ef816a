"""Monthly success rate of recently closed companies.

A company is recently closed in a report month when it closed that month or
the month before.  It is active in the month when one of its accounts,
found through the company-to-account bridge, has a successful conversation
row dated in it, and successful when its monthly successful volume reaches a
threshold.  Conversation volume is reduced to one row per (month, account)
before it meets the bridge, so the join sees one row per account and month
however busy an account is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecycle_analytics.functions.dates import Period, month_name, month_start
from lifecycle_analytics.functions.joins import broadcast_if_small

MONTHLY_THRESHOLD = 1500
SWEEP_THRESHOLDS = (500, 1000, 1500, 2000, 3000)

# Full days of the next month after which a month's rate is published.
PUBLISHING_DAYS = 3


def recently_closed(company: DataFrame, period: Period = Period()) -> DataFrame:
    """Companies closed in each report month or the month before it.

    One row per (month, company): month is the report month's first day.
    The close-date range is a plain range test, pushed into the scan.
    """
    m = month_start(F.col("close_date"))
    return (company.where(F.col("close_date").between(F.lit(period.lookback_start),
                                                      F.lit(period.end)))
            .select(F.explode(F.array(m, F.add_months(m, 1))).alias("month"),
                    F.col("id").alias("company_id"), F.col("name").alias("company_name"))
            .where(F.col("month").between(F.lit(period.start), F.lit(period.last_month_start))))


def bridge_accounts(identifiers: DataFrame) -> DataFrame:
    """Distinct (company_id, account_id) pairs of the bridge, accounts not null."""
    return (identifiers.where(F.col("account_identifier").isNotNull()
                              & F.col("company_id").isNotNull())
            .select("company_id", F.col("account_identifier").alias("account_id"))
            .distinct())


def company_accounts(closed: DataFrame, identifiers: DataFrame) -> DataFrame:
    """The distinct accounts of each recently closed company, per report month."""
    return (closed.select("month", "company_id")
            .join(bridge_accounts(identifiers), "company_id")
            .select("month", "company_id", "account_id"))


def monthly_account_successes(conversations: DataFrame, period: Period = Period()) -> DataFrame:
    """Successful volume per account and calendar month of the period.

    Rows with ``successful`` false or null never count; the date range and
    the flag are pushed into the scan.
    """
    return (conversations
            .where((F.col("successful") == F.lit(True)) & period.contains(F.col("date")))
            .groupBy(month_start(F.col("date")).alias("month"), "account_id")
            .agg(F.sum("total").alias("successful_total")))


def monthly_company_successes(accounts: DataFrame, totals: DataFrame,
                              combine: str = "sum") -> DataFrame:
    """Attribute account totals to active companies.

    ``combine="sum"`` adds the totals of the company's distinct accounts;
    ``combine="last"`` keeps the total of its active account with the
    highest id, the view in which each account's total overwrites the previous one.
    """
    joined = accounts.join(totals, ["month", "account_id"])
    if combine == "sum":
        total = F.sum("successful_total")
    elif combine == "last":
        total = F.max_by("successful_total", "account_id")
    else:
        raise ValueError(f"combine must be 'sum' or 'last', not {combine!r}")
    return joined.groupBy("month", "company_id").agg(total.alias("successful_total"))


def adjust_monthly_totals(totals: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Add keyed corrections to existing monthly company totals.

    Corrections are summed per (month, company_id) first, a null delta
    counting 0; a row without a correction is unchanged, a null total with
    one becomes the correction, and corrections never add rows.
    """
    per_key = (adjustments.where(F.col("company_id").isNotNull())
               .groupBy("month", "company_id")
               .agg(F.sum(F.coalesce(F.col("delta"), F.lit(0))).alias("delta")))
    adjusted = F.when(F.col("delta").isNull(), F.col("successful_total")).otherwise(
        F.coalesce(F.col("successful_total"), F.lit(0)) + F.col("delta"))
    return (totals.join(broadcast_if_small(per_key), ["month", "company_id"], "left")
            .select("month", "company_id", adjusted.alias("successful_total")))


def _rate(successful: str, active: str):
    return F.when(F.col(active) > 0,
                  F.lit(100.0) * F.col(successful) / F.col(active)).otherwise(F.lit(0.0))


def monthly_success_rate(totals: DataFrame, period: Period = Period(),
                         threshold: int = MONTHLY_THRESHOLD) -> DataFrame:
    """Share of active companies at or above the threshold, per report month.

    Every report month is present; ``success_pct`` is unrounded and 0.0 when
    no company is active.  A null total is active but not successful.
    """
    stats = totals.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_companies"),
        F.count_if(F.col("successful_total") >= threshold).alias("successful_companies"))
    return (period.month_spine(totals.sparkSession).join(stats, "month", "left")
            .select("month", month_name(F.col("month")).alias("month_name"),
                    F.coalesce("active_companies", F.lit(0)).cast("bigint")
                    .alias("active_companies"),
                    F.coalesce("successful_companies", F.lit(0)).cast("bigint")
                    .alias("successful_companies"))
            .withColumn("success_pct", _rate("successful_companies", "active_companies"))
            .orderBy("month"))


def success_threshold_sweep(totals: DataFrame, period: Period = Period(),
                            thresholds: Sequence[int] = SWEEP_THRESHOLDS) -> DataFrame:
    """Monthly success rate under several thresholds, in one aggregation.

    Each threshold is a conditional count over the same monthly rows; the
    small per-month result is then unfolded into one row per threshold.
    """
    stats = totals.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_companies"),
        *[F.count_if(F.col("successful_total") >= t).alias(f"s{i}")
          for i, t in enumerate(thresholds)])
    per_threshold = F.array(*[
        F.struct(F.lit(int(t)).cast("bigint").alias("threshold"),
                 F.coalesce(F.col(f"s{i}"), F.lit(0)).cast("bigint").alias("successful_companies"))
        for i, t in enumerate(thresholds)])
    return (period.month_spine(totals.sparkSession).join(stats, "month", "left")
            .select("month", F.coalesce("active_companies", F.lit(0)).cast("bigint")
                    .alias("active_companies"), F.inline(per_threshold))
            .select("month", "threshold", "active_companies", "successful_companies")
            .withColumn("success_pct", _rate("successful_companies", "active_companies"))
            .orderBy("month", "threshold"))


def success_rate_by_partner(totals: DataFrame, company: DataFrame,
                            threshold: int = MONTHLY_THRESHOLD) -> DataFrame:
    """Monthly success rate per partner code as stored, null partner included."""
    partners = company.select(F.col("id").alias("company_id"), "associated_partner")
    return (totals.join(partners, "company_id")
            .groupBy("month", "associated_partner")
            .agg(F.count(F.lit(1)).alias("active_companies"),
                 F.count_if(F.col("successful_total") >= threshold)
                 .alias("successful_companies"))
            .withColumn("success_pct", _rate("successful_companies", "active_companies")))


def inactive_recent_closes(closed: DataFrame, identifiers: DataFrame,
                           totals: DataFrame) -> DataFrame:
    """Recently closed companies not active in a report month.

    ``has_accounts`` is false for companies without a non-null account.
    """
    with_accounts = (bridge_accounts(identifiers).select("company_id").distinct()
                     .withColumn("has_accounts", F.lit(True)))
    return (closed.join(totals.select("month", "company_id"), ["month", "company_id"],
                        "left_anti")
            .join(with_accounts, "company_id", "left")
            .select("month", "company_id", "company_name",
                    F.coalesce("has_accounts", F.lit(False)).alias("has_accounts")))


def success_rate_restatement(accounts: DataFrame, conversations: DataFrame,
                             period: Period = Period(), threshold: int = MONTHLY_THRESHOLD,
                             days_open: int = PUBLISHING_DAYS) -> DataFrame:
    """Each month's success rate as first published and after all late rows.

    ``accounts`` is :func:`company_accounts`.  A month is published once
    ``days_open`` days of the next one have passed, in UTC; the published_
    figures count the rows ingested before that, the final_ figures all rows.
    Every report month is present; a share is 0.0 when no company is active.
    """
    day = month_start(F.col("date"))
    closes = (F.unix_date(F.add_months(day, 1)) + days_open).cast("bigint") * 86_400_000_000
    in_time = F.unix_micros(F.col("ingested_at")) < closes
    per_account = (conversations
                   .where((F.col("successful") == F.lit(True)) & period.contains(F.col("date")))
                   .groupBy(day.alias("month"), "account_id")
                   .agg(F.sum("total").alias("final"), F.sum(F.when(in_time, F.col("total"))).alias("published"),
                        F.count_if(in_time).alias("rows_in_time")))
    per_company = (accounts.join(per_account, ["month", "account_id"]).groupBy("month", "company_id")
                   .agg(F.sum("final").alias("final"), F.sum("published").alias("published"),
                        F.sum("rows_in_time").alias("rows_in_time")))
    stats = per_company.groupBy("month").agg(
        F.count_if(F.col("rows_in_time") > 0).alias("published_active"),
        F.count_if(F.col("published") >= threshold).alias("published_successful"),
        F.count(F.lit(1)).alias("final_active"),
        F.count_if(F.col("final") >= threshold).alias("final_successful"))
    filled = period.month_spine(accounts.sparkSession).join(stats, "month", "left").fillna(0)
    return (filled.select("month", "published_active", "published_successful",
                          _rate("published_successful", "published_active").alias("published_pct"),
                          "final_active", "final_successful",
                          _rate("final_successful", "final_active").alias("final_pct"))
            .orderBy("month"))
