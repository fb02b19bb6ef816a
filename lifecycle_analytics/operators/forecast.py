"""Estimates of what is not known yet: revenue to come, companies still under way, and what chance can change."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_analytics.functions.dates import Period, cohort_label
from lifecycle_analytics.functions.joins import broadcast_if_small
from lifecycle_analytics.functions.predicates import is_partner
from lifecycle_analytics.operators import activation as act

REDRAWS = 100_000


def time_to_success_curve(company: DataFrame, conversations: DataFrame) -> DataFrame:
    """The estimated share of activated companies that succeed within so many days (Kaplan-Meier).

    A company that was followed for d days without success counts as at risk
    through day d and is left out after it, not counted as a failure.  Returns
    partner_sourced, day, at_risk, successes and success_share.
    """
    own = company.select(F.col("id").alias("account_id"), is_partner().alias("partner_sourced"))
    days = act.account_days(conversations).join(broadcast_if_small(own.select("account_id")), "account_id", "left_semi")
    latest = conversations.agg(F.max("date")).scalar()
    followed = F.least(F.datediff(latest, F.col("activation_date")), F.lit(act.HORIZON_DAYS))
    ends = (act.account_milestones(days).where("activation_date is not null").join(own, "account_id")
            .withColumn("success", F.col("success_date").isNotNull())
            .withColumn("end", F.when(F.col("success"), F.datediff("success_date", "activation_date")).otherwise(followed))
            .groupBy("partner_sourced", "end")
            .agg(F.count(F.lit(1)).alias("companies"), F.count_if("success").alias("successes")))
    # From here on there is a row for each day of the horizon at most.
    risk = (ends.select("*", F.explode(F.sequence(F.lit(0), "end")).alias("day"))
            .groupBy("partner_sourced", "day")
            .agg(F.sum("companies").alias("at_risk"),
                 F.sum(F.when(F.col("day") == F.col("end"), F.col("successes")).otherwise(0)).alias("successes")))
    upto = Window.partitionBy("partner_sourced").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    left = F.product(1 - F.col("successes") / F.col("at_risk")).over(upto)
    return risk.select("partner_sourced", "day", "at_risk", "successes", (1 - left).alias("success_share"))


def _completed(cells: Column, months: int) -> Column:
    """Running revenue of every cohort at every age, filled in from how earlier cohorts grew.

    ``cells[c][a]`` is known for cohort c and age a, both from 0, while
    c + a < months; the result has all ages up to the longest array's.
    """
    def growth(age: Column) -> Column:
        known = F.slice(cells, 1, F.greatest(F.lit(months) - age, F.lit(0)))
        above, below = (F.aggregate(known, F.lit(0.0), lambda s, c: s + F.get(c, at)) for at in (age, age - 1))
        return F.when(below != 0, above / below).otherwise(F.lit(1.0))

    def fill(cohort: Column, index: Column) -> Column:
        first = F.lit(months) - index
        later = F.when(first < F.size(cohort), F.sequence(first, F.size(cohort) - 1)).otherwise(F.array().cast("array<int>"))
        return F.when(first > 0, F.aggregate(later, F.slice(cohort, 1, F.greatest(first, F.lit(1))), lambda done, age: F.array_append(
            done, F.element_at(done, -1) * growth(age)))).otherwise(F.array().cast("array<double>"))

    return F.transform(cells, fill)


def cohort_revenue_forecast(revenue: DataFrame, period: Period = Period()) -> DataFrame:
    """Each cohort's running revenue by month of age, completed through the last age (chain ladder).

    ``revenue`` has cohort_month, invoice_month and revenue.  ``forecast`` marks
    what was not known by the end of the period.  ``backtest`` is the value of
    the last month as it would have been forecast a month before.  There are as
    many cohorts and ages as the period has months, so the triangle is one row.
    """
    months = period.months
    numbers = F.sequence(F.lit(0), F.lit(months - 1))
    found = revenue.agg(F.map_from_entries(F.collect_list(F.struct(
        F.struct((F.col("cohort_month") - period.first_month).alias("c"), (F.col("invoice_month") - F.col("cohort_month")).alias("a")),
        F.col("revenue")))).alias("found"))

    def cell(c: Column, a: Column) -> Column:
        return F.coalesce(F.element_at("found", F.struct(c.cast("int").alias("c"), a.cast("int").alias("a"))), F.lit(0)).cast("decimal(38,2)")

    running = F.transform(numbers, lambda c: F.transform(numbers, lambda a: F.aggregate(
        F.sequence(F.lit(0), a), F.lit(0).cast("decimal(38,2)"), lambda s, k: (s + cell(c, k)).cast("decimal(38,2)")).cast("double")))
    cells = found.select(running.alias("cells")).select(_completed(F.col("cells"), months).alias("now"),
                                                        _completed(F.col("cells"), months - 1).alias("before"))
    rows = (cells.select("before", F.posexplode("now").alias("c", "ages"))
            .select("before", "c", F.posexplode("ages").alias("a", "cumulative_revenue")))
    last = (F.col("c") + F.col("a") == months - 1) & (F.col("c") > 0) & (F.col("c") < months - 1)
    return rows.select(cohort_label(period.year, F.col("c") + period.first_month).alias("cohort"),
                       (F.col("a") + 1).alias("age"), "cumulative_revenue", (F.col("c") + F.col("a") >= months).alias("forecast"),
                       F.when(last, F.get(F.get("before", F.col("c")), F.col("a"))).alias("backtest"))


def success_rate_intervals(rates: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """How far chance alone could move each month's success rate (Poisson bootstrap).

    In a redraw every active company counts a random number of times, with a
    mean of 1.  The numbers of all successful companies add up to a Poisson
    number as well, with their count as its mean, so two draws a month stand for
    a redraw of any number of companies.  ``rates`` has a row per month, and a
    month always draws the same numbers.
    """
    def draw(batches):
        for rows in batches:
            rows = rows[rows["active_companies"] > 0].copy()
            low, high = [], []
            for month, active, good in zip(rows["month"], rows["active_companies"], rows["successful_companies"]):
                random = np.random.default_rng(pd.Timestamp(month).toordinal())
                hits, others = random.poisson(good, redraws), random.poisson(active - good, redraws)
                drawn = (hits + others) > 0
                shares = 100 * hits[drawn] / (hits + others)[drawn]
                limits = np.quantile(shares, [0.025, 0.975], method="inverted_cdf")
                low.append(limits[0])
                high.append(limits[1])
            rows["low_pct"], rows["high_pct"] = np.array(low, float), np.array(high, float)
            yield rows

    rates = rates.select("month", "active_companies", "successful_companies", "success_pct")
    return rates.mapInPandas(draw, "month date, active_companies long, successful_companies long, success_pct double, "
                                   "low_pct double, high_pct double")
