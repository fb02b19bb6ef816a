"""Views over partner activation and success for the partnerships team.

All of them start from :func:`activation.partner_lifecycle`, one row per
partner company with its activation and success dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_analytics.functions.dates import (
    Period, cohort_label, month_start, week_end_monday, year_range,
)
from lifecycle_analytics.functions.joins import broadcast_if_small
from lifecycle_analytics.operators import activation as act
from lifecycle_analytics.operators.cohorts import (
    close_cohorts, company_billing_ids, company_revenue,
)
from lifecycle_analytics.schemas import MONEY

ACTIVATION_SWEEP = (200, 350, 500, 750, 1000)
TOP_PARTNERS = 10


def partner_funnel(lifecycle: DataFrame) -> DataFrame:
    """Per partner code as stored: companies, activated, succeeded."""
    return lifecycle.groupBy("associated_partner").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count("activation_date").alias("activated"),
        F.count("success_date").alias("succeeded"))


def activation_delay(lifecycle: DataFrame) -> DataFrame:
    """Days from close to activation, for companies with both dates."""
    return (lifecycle.where(F.col("close_date").isNotNull()
                            & F.col("activation_date").isNotNull())
            .select("company_id", "associated_partner", "close_date", "activation_date",
                    F.datediff("activation_date", "close_date").alias("days_to_activation")))


def activation_to_success_days(lifecycle: DataFrame) -> DataFrame:
    """Days from activation to success, for companies that succeeded."""
    return (lifecycle.where(F.col("success_date").isNotNull())
            .select("company_id", "activation_date", "success_date",
                    F.datediff("success_date", "activation_date").alias("days_to_success")))


def monthly_activations(lifecycle: DataFrame) -> DataFrame:
    """Per calendar month: partner companies activating and succeeding in it.

    Both dates are unfolded into (kind, month) pairs and counted in one
    aggregation.
    """
    events = F.array(
        F.struct(F.lit("a").alias("kind"), month_start(F.col("activation_date")).alias("month")),
        F.struct(F.lit("s").alias("kind"), month_start(F.col("success_date")).alias("month")))
    return (lifecycle.select(F.inline(events)).where(F.col("month").isNotNull())
            .groupBy("month")
            .agg(F.count_if(F.col("kind") == "a").alias("activations"),
                 F.count_if(F.col("kind") == "s").alias("successes")))


def weekly_cumulative_activations(lifecycle: DataFrame, year: int = act.REPORT_YEAR) -> DataFrame:
    """Partner activations and successes per week of ``year``, gaps filled and accumulated.

    Columns: week_end (the Monday on or after a date), new_companies and
    cumulative_companies for activations, new_successes and
    cumulative_successes.  One row per week from the first to the last with
    either.
    """
    events = F.array(F.struct(F.lit("a").alias("kind"), F.col("activation_date").alias("day")),
                     F.struct(F.lit("s").alias("kind"), F.col("success_date").alias("day")))
    counts = (lifecycle.select(F.inline(events)).where(year_range(year, F.col("day")))
              .groupBy(week_end_monday(F.col("day")).alias("week"))
              .agg(F.count_if(F.col("kind") == "a").alias("new_companies"),
                   F.count_if(F.col("kind") == "s").alias("new_successes")))
    return (act.fill_weeks(counts)
            .select("week_end", "new_companies",
                    act.weekly_running_sum("new_companies").alias("cumulative_companies"),
                    "new_successes",
                    act.weekly_running_sum("new_successes").alias("cumulative_successes"))
            .orderBy("week_end"))


def top_partners_by_successes(lifecycle: DataFrame, n: int = TOP_PARTNERS) -> DataFrame:
    """The ``n`` partners with the most successful companies.

    Ties are broken by the partner code in code-point order.  The top-k is
    taken with a distributed ordered limit; only its ``n`` rows are ranked.
    """
    counts = (lifecycle.where(F.col("success_date").isNotNull())
              .groupBy("associated_partner").agg(F.count(F.lit(1)).alias("successes")))
    top = counts.orderBy(F.col("successes").desc(), F.col("associated_partner").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("successes").desc(),
                                              F.col("associated_partner").asc()))
    return top.select(rank.cast("int").alias("rank"), "associated_partner", "successes")


def activation_threshold_sweep(company: DataFrame, conversations: DataFrame,
                               thresholds: Sequence[int] = ACTIVATION_SWEEP,
                               success_threshold: int = act.SUCCESS_THRESHOLD,
                               activation_days: int = act.ACTIVATION_DAYS,
                               horizon_days: int = act.HORIZON_DAYS) -> DataFrame:
    """Partner companies activating and succeeding under several thresholds.

    One pass over the partner accounts' daily rows finds every threshold's
    activation day and success day together (the thresholds unfold each day
    row, keeping the account partitioning).
    """
    milestones = act.account_milestones(act.partner_days(company, conversations), thresholds,
                                        activation_days, success_threshold, horizon_days)
    counts = milestones.groupBy("threshold").agg(
        F.count("activation_date").alias("activated"), F.count("success_date").alias("succeeded"))
    spine = company.sparkSession.createDataFrame(
        [(int(t),) for t in thresholds], "threshold bigint")
    return (spine.join(counts, "threshold", "left")
            .select("threshold", F.coalesce("activated", F.lit(0)).alias("activated"),
                    F.coalesce("succeeded", F.lit(0)).alias("succeeded")))


def approx_monthly_active_accounts(conversations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts with successful rows per calendar month.

    HyperLogLog++ sketches are merged across partitions, so the estimate
    costs one small row per month and partition; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return (conversations.where((F.col("successful") == F.lit(True))
                                & F.col("date").isNotNull())
            .groupBy(month_start(F.col("date")).alias("month"))
            .agg(F.approx_count_distinct("account_id", rsd).alias("accounts")))


def approx_activation_delay_quantiles(lifecycle: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to activation per partner.

    Each quantile is an actual value whose rank is within
    ``1 / accuracy`` of the exact rank (Greenwald-Khanna sketches merged
    across partitions).
    """
    delays = activation_delay(lifecycle)
    q = F.percentile_approx("days_to_activation", [0.5, 0.9], accuracy)
    return (delays.groupBy("associated_partner")
            .agg(F.count(F.lit(1)).alias("companies"), q.alias("q"))
            .select("associated_partner", "companies",
                    F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


def success_status(lifecycle: DataFrame) -> DataFrame:
    """company_id and status: succeeded, activated or not_activated."""
    status = (F.when(F.col("success_date").isNotNull(), F.lit("succeeded"))
              .when(F.col("activation_date").isNotNull(), F.lit("activated"))
              .otherwise(F.lit("not_activated")))
    return lifecycle.select("company_id", status.alias("status"))


def revenue_by_success_status(lifecycle: DataFrame, identifiers: DataFrame,
                              invoices: DataFrame, year: int = act.REPORT_YEAR) -> DataFrame:
    """Partner companies and their invoiced revenue in ``year`` per status."""
    revenue = company_revenue(identifiers, invoices, year)
    return (success_status(lifecycle).join(revenue, "company_id", "left")
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("companies"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue")))


def cohort_success_rate(company: DataFrame, conversations: DataFrame,
                        period: Period | None = None) -> DataFrame:
    """Activation and success of each close-month cohort, all companies.

    Companies closed in the period form cohorts by close month; a company's
    conversation rows are those whose account id equals its id, with the
    default activation and success rules.  Returns cohort, cohort_month,
    companies, activated, succeeded and success_pct (100 * succeeded /
    companies).  The daily rows are restricted to cohort companies before
    the windows run.
    """
    period = period or Period()
    cohorts = close_cohorts(company, period)
    ids = cohorts.select(F.col("company_id").alias("account_id"))
    days = act.account_days(conversations).join(broadcast_if_small(ids), "account_id",
                                                 "left_semi")
    milestones = act.account_milestones(days).select(
        F.col("account_id").alias("company_id"), "activation_date", "success_date")
    return (cohorts.join(milestones, "company_id", "left")
            .groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("companies"),
                 F.count("activation_date").alias("activated"),
                 F.count("success_date").alias("succeeded"))
            .select(cohort_label(period.year, F.col("cohort_month")).alias("cohort"),
                    "cohort_month", "companies", "activated", "succeeded",
                    (F.lit(100.0) * F.col("succeeded") / F.col("companies"))
                    .alias("success_pct")))


def revenue_after_success(lifecycle: DataFrame, identifiers: DataFrame,
                          invoices: DataFrame) -> DataFrame:
    """Invoiced revenue of succeeded partner companies by month relative to success.

    ``months_from_success`` is 0 for the success month, negative before it.
    Invoices are summed per billing id and month first, then attributed to
    the companies carrying the billing id (distinct pairs), so each invoice
    row counts once per company.  Returns months_from_success, companies
    (with an invoice that month) and revenue.
    """
    succeeded = (lifecycle.where(F.col("success_date").isNotNull())
                 .select("company_id", month_start(F.col("success_date")).alias("success_month")))
    per_billing = (invoices.where(F.col("sent_date").isNotNull() & F.col("company_id").isNotNull())
                   .groupBy(F.col("company_id").alias("billing_id"),
                            month_start(F.col("sent_date")).alias("month"))
                   .agg(F.sum("amount").alias("revenue")))
    per_company = (company_billing_ids(identifiers).join(succeeded, "company_id")
                   .join(per_billing, "billing_id")
                   .groupBy("company_id", "success_month", "month")
                   .agg(F.sum("revenue").alias("revenue")))
    offset = F.months_between("month", "success_month").cast("int")
    return (per_company.groupBy(offset.alias("months_from_success"))
            .agg(F.count(F.lit(1)).alias("companies"),
                 F.sum("revenue").cast(MONEY).alias("revenue")))


def partner_cohort_success(lifecycle: DataFrame, period: Period | None = None) -> DataFrame:
    """Activation and success of each partner's companies per close-month cohort.

    Partner companies closed in the period are grouped by partner code as
    stored and close month, so partners are compared on companies closed
    at the same time.  Returns associated_partner, cohort, cohort_month,
    companies, activated, succeeded and success_pct.
    """
    period = period or Period()
    closed = lifecycle.where(period.contains(F.col("close_date")))
    return (closed.groupBy("associated_partner", F.month("close_date").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("companies"),
                 F.count("activation_date").alias("activated"),
                 F.count("success_date").alias("succeeded"))
            .select("associated_partner",
                    cohort_label(period.year, F.col("cohort_month")).alias("cohort"),
                    "cohort_month", "companies", "activated", "succeeded",
                    (F.lit(100.0) * F.col("succeeded") / F.col("companies"))
                    .alias("success_pct")))
