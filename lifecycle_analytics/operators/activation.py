"""Activation and success of partner-sourced companies.

A company activates on the first day its conversation volume over a trailing
window of calendar days reaches a threshold, and succeeds on the first day
its successful volume counted from activation reaches a second threshold
within a horizon.  Here a company's conversation rows are those whose
``account_id`` equals the company id.

Plan shape: the conversation table is reduced once to one row per account
and day (partial aggregation happens before the shuffle, so a very busy
account costs one row per day, not one per input row).  Every window then
runs over those daily rows, partitioned by account, so a window partition is
bounded by the calendar whatever the account's volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_analytics.functions.dates import week_end_monday, year_range
from lifecycle_analytics.functions.joins import broadcast_if_small
from lifecycle_analytics.functions.predicates import is_partner

ACTIVATION_THRESHOLD = 350
ACTIVATION_DAYS = 3
SUCCESS_THRESHOLD = 500
HORIZON_DAYS = 60
REPORT_YEAR = 2023

# Day offsets of the weekly report, applied to success dates by the position
# of each partner company (first, second, third, fourth).
POSITIONAL_OFFSETS = (0, -25, 65, 165)


def account_days(conversations: DataFrame) -> DataFrame:
    """One row per (account_id, date) with a non-null date.

    ``daily_total`` sums all non-null totals of the day, successful or not,
    repeats included (null when all are null).  ``successful_total`` sums
    only rows with ``successful`` true, and ``has_successful`` tells whether
    there is such a row.  Unused columns are pruned by the optimizer.
    """
    ok = F.col("successful") == F.lit(True)
    return (conversations
            .where(F.col("date").isNotNull() & F.col("account_id").isNotNull())
            .groupBy("account_id", "date")
            .agg(F.sum("total").alias("daily_total"),
                 F.sum(F.when(ok, F.col("total"))).alias("successful_total"),
                 F.bool_or(F.coalesce(ok, F.lit(False))).alias("has_successful")))


def daily_totals(conversations: DataFrame) -> DataFrame:
    """Conversation volume per account and day: account_id, date, daily_total."""
    return account_days(conversations).select("account_id", "date", "daily_total")


def rolling_totals(daily: DataFrame, days: int = ACTIVATION_DAYS) -> DataFrame:
    """Trailing ``days``-calendar-day volume on each day an account has rows.

    The frame is calendar days (a range frame over the day number), so days
    without rows add nothing.  A day whose own total is null has a null
    rolling total but still adds nothing to later days.
    """
    w = (Window.partitionBy("account_id").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        "account_id", "date",
        F.when(F.col("daily_total").isNotNull(), F.sum("daily_total").over(w))
        .alias("rolling_total"))


def first_activation(rolling: DataFrame, threshold: int = ACTIVATION_THRESHOLD) -> DataFrame:
    """First day each account's rolling total reaches ``threshold``.

    Accounts that never reach it have no row.
    """
    return (rolling.where(F.col("rolling_total") >= threshold)
            .groupBy("account_id").agg(F.min("date").alias("activation_date")))


def partner_companies(company: DataFrame) -> DataFrame:
    """Partner-sourced companies: company_id, company_name, associated_partner, close_date."""
    return (company.where(is_partner())
            .select(F.col("id").alias("company_id"), F.col("name").alias("company_name"),
                    "associated_partner", "close_date"))


def milestone_days(days: DataFrame, thresholds: Sequence[int] = (ACTIVATION_THRESHOLD,),
                   activation_days: int = ACTIVATION_DAYS,
                   horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Daily rows annotated with activation and the post-activation running volume.

    ``days`` is :func:`account_days`.  For each activation threshold, every
    day row carries ``threshold``, the account's ``activation_date`` under
    it, ``counted`` (a successful day from activation through the horizon)
    and ``cum_total``, the running successful volume over counted days.

    All windows are partitioned by account and ordered by the same day number,
    so after the daily aggregate the rows are shuffled and sorted once, with one
    row per day.  Only the finished rows unfold by threshold.
    """
    by_account = Window.partitionBy("account_id")
    by_day = by_account.orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolling = F.when(F.col("daily_total").isNotNull(),
                     F.sum("daily_total").over(by_day.rangeBetween(-(activation_days - 1), 0)))
    x = days.withColumn("day", F.unix_date("date")).withColumn("rolling_total", rolling)
    numbers = range(len(thresholds))
    firsts = [F.min(F.when(F.col("rolling_total") >= t, F.col("date"))).over(by_account)
              .alias(f"first{i}") for i, t in enumerate(thresholds)]
    counted = [(F.col("has_successful") & F.col(f"first{i}").isNotNull()
                & F.col("date").between(F.col(f"first{i}"), F.date_add(F.col(f"first{i}"), horizon_days)))
               .alias(f"counted{i}") for i in numbers]
    sums = [F.sum(F.when(F.col(f"counted{i}"), F.col("successful_total"))).over(running).alias(f"sum{i}")
            for i in numbers]
    x = x.select("*", *firsts).select("*", *counted).select("*", *sums)
    unfolded = F.array(*[F.struct(F.lit(int(t)).cast("bigint").alias("threshold"),
                                  F.col(f"first{i}").alias("activation_date"),
                                  F.col(f"counted{i}").alias("counted"), F.col(f"sum{i}").alias("cum_total"))
                         for i, t in enumerate(thresholds)])
    return x.select("account_id", "date", "daily_total", "successful_total", "has_successful",
                    "rolling_total", F.inline(unfolded))


def account_milestones(days: DataFrame, thresholds: Sequence[int] = (ACTIVATION_THRESHOLD,),
                       activation_days: int = ACTIVATION_DAYS,
                       success_threshold: int = SUCCESS_THRESHOLD,
                       horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per account and activation threshold: activation_date, success_date, cum_total.

    ``success_date`` is the first counted day whose running volume reaches
    ``success_threshold``; ``cum_total`` is the peak running volume over the
    horizon, kept only when the threshold was reached.
    """
    marked = milestone_days(days, thresholds, activation_days, horizon_days)
    counted = F.col("counted")
    return (marked.groupBy("account_id", "threshold")
            .agg(F.min("activation_date").alias("activation_date"),
                 F.min(F.when(counted & (F.col("cum_total") >= success_threshold),
                              F.col("date"))).alias("success_date"),
                 F.max(F.when(counted, F.col("cum_total"))).alias("peak"))
            .withColumn("cum_total", F.when(F.col("success_date").isNotNull(), F.col("peak")))
            .drop("peak"))


def partner_days(company: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`account_days` of partner companies' own accounts only.

    The partner ids are broadcast when their count is within the broadcast
    bound, and the filter then runs in the scan's tasks, before partial
    aggregation.  Beyond the bound the join runs on the daily rows.
    """
    ids = partner_companies(company).select(F.col("company_id").alias("account_id"))
    return account_days(conversations).join(broadcast_if_small(ids), "account_id", "left_semi")


def partner_lifecycle(company: DataFrame, conversations: DataFrame,
                      activation_threshold: int = ACTIVATION_THRESHOLD,
                      activation_days: int = ACTIVATION_DAYS,
                      success_threshold: int = SUCCESS_THRESHOLD,
                      horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Activation and success of every partner company.

    Returns company_id, company_name, associated_partner, close_date,
    activation_date, success_date, cum_total: one row per partner company.
    The conversation table is scanned and aggregated once; the partner list
    is applied to the daily rows before any window runs.
    """
    milestones = (account_milestones(partner_days(company, conversations),
                                     (activation_threshold,), activation_days,
                                     success_threshold, horizon_days)
                  .select(F.col("account_id").alias("company_id"), "activation_date",
                          "success_date", "cum_total"))
    return partner_companies(company).join(milestones, "company_id", "left")


def shift_success_dates(successes: DataFrame, offsets: DataFrame,
                        into: str = "success_date") -> DataFrame:
    """Move success dates by per-company day offsets, into column ``into``.

    Offsets are summed per company first (null counts 0), so a repeated key
    never multiplies rows; companies without offsets keep their date and a
    null date stays null.  The summed offsets have at most one row per
    company and are broadcast only after a size check.
    """
    per_company = (offsets.where(F.col("company_id").isNotNull())
                   .groupBy("company_id")
                   .agg(F.sum(F.coalesce(F.col("offset_days"), F.lit(0))).alias("offset_days")))
    shift = F.coalesce(F.col("offset_days"), F.lit(0)).cast("int")
    return (successes.join(broadcast_if_small(per_company), "company_id", "left")
            .withColumn(into, F.date_add(F.col("success_date"), shift))
            .drop("offset_days"))


def positional_success_offsets(successes: DataFrame, companies: DataFrame,
                               offsets: Sequence[int] = POSITIONAL_OFFSETS) -> DataFrame:
    """Shift success dates by a fixed list of offsets taken by position.

    The i-th offset applies to the i-th partner company, where position is
    the rank by ascending company id, so the result is deterministic; companies beyond
    the list are not shifted.  ``companies`` holds the company ids.  Only the first ``len(offsets)`` companies are
    ranked, with a distributed top-k, so no task sees the whole list.
    Returns success_dates' columns plus ``position`` (1-based, null beyond
    the list) and the ``offset_days`` applied.
    """
    n = len(offsets)
    first = companies.select("company_id").orderBy("company_id").limit(n)
    ranked = first.select("company_id", F.row_number().over(
        Window.orderBy("company_id")).alias("position"))
    table = F.array(*[F.lit(int(o)) for o in offsets])
    ranked = ranked.select("company_id", "position",
                           F.element_at(table, F.col("position")).alias("offset_days"))
    shift = F.coalesce(F.col("offset_days"), F.lit(0))
    return (successes.join(F.broadcast(ranked), "company_id", "left")
            .withColumn("offset_days", shift)
            .withColumn("success_date", F.date_add(F.col("success_date"), shift)))


def successful_companies(successes: DataFrame, threshold: int = SUCCESS_THRESHOLD) -> DataFrame:
    """Companies whose peak post-activation volume reached the threshold."""
    return successes.where(F.col("cum_total") >= threshold)


def weekly_cumulative(events: DataFrame, date_col: str, year: int = REPORT_YEAR) -> DataFrame:
    """Weekly counts of dated events in ``year``, gaps filled and accumulated.

    Each date belongs to the week ending on the Monday on or after it.  One
    row per week_end from the first to the last non-empty week, every 7 days;
    ``new_companies`` counts the week's events and ``cumulative_companies``
    the running total.  No rows when nothing falls in the year.

    The weekly counts are aggregated in parallel, in one pass over the events.
    """
    d = F.col(date_col)
    counts = (events.where(year_range(year, d))
              .groupBy(week_end_monday(d).alias("week"))
              .agg(F.count(F.lit(1)).alias("new_companies")))
    return (fill_weeks(counts)
            .withColumn("cumulative_companies", weekly_running_sum("new_companies"))
            .orderBy("week_end"))


def weekly_running_sum(column: str) -> Column:
    """Sum of ``column`` up to each ``week_end``, over at most 54 weekly rows."""
    return F.sum(column).over(Window.orderBy("week_end")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def fill_weeks(counts: DataFrame) -> DataFrame:
    """Weekly ``counts`` of a year with zeros for the empty weeks between others.

    ``week`` becomes ``week_end``; all other columns are counts.  Each
    non-empty week emits itself and the empty weeks up to the next non-empty
    one (``lead`` plus ``sequence``).  The unpartitioned window covers at most
    54 weekly rows, bounded by the calendar.
    """
    next_week = F.lead("week").over(Window.orderBy("week"))
    last = F.coalesce(F.date_sub(F.col("next_week"), 7), F.col("week"))
    filled = counts.withColumn("next_week", next_week).withColumn(
        "week_end", F.explode(F.sequence(F.col("week"), last, F.expr("interval 7 days"))))
    return filled.select("week_end", *[
        F.when(F.col("week_end") == F.col("week"), F.col(c)).otherwise(F.lit(0)).alias(c)
        for c in counts.columns if c != "week"])


def weekly_cumulative_successes(successes: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Partner companies succeeding each week of ``year``, accumulated."""
    return weekly_cumulative(successes, "success_date", year)
