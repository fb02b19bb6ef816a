"""Revenue of close-month cohorts.

Companies closed in a report month form that month's cohort.  Their billing
ids come from the company-to-account bridge, one per bridge row, so a
repeated row or an id shared by two companies counts again.  Invoices
match a billing id exactly.

Plan shape: invoices are first aggregated per (billing id, invoice month),
and bridge rows are counted per (cohort, billing id).  The join then meets
at most one row per key on each side, and a billing id carried by k bridge
rows contributes k times its amount; no row is multiplied, and a hot billing
id is reduced before the shuffle by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_analytics.functions.predicates import is_partner
from lifecycle_analytics.functions.dates import Period, cohort_label, month_start
from lifecycle_analytics.schemas import MONEY


def close_cohorts(company: DataFrame, period: Period = Period()) -> DataFrame:
    """cohort_month (1-12, int) and company_id of companies closed in the period."""
    return (company.where(period.contains(F.col("close_date")))
            .select(F.month("close_date").alias("cohort_month"),
                    F.col("id").alias("company_id")))


def cohort_billing_ids(cohorts: DataFrame, identifiers: DataFrame,
                       dedupe: bool = False) -> DataFrame:
    """cohort_month, billing_id: one row per bridge row with a billing id.

    With ``dedupe`` each distinct billing id appears once per cohort.  Ids
    are compared as stored, without trimming or case folding.
    """
    ids = (identifiers.where(F.col("stripe_company_ids").isNotNull())
           .select("company_id", F.col("stripe_company_ids").alias("billing_id")))
    out = cohorts.join(ids, "company_id").select("cohort_month", "billing_id")
    return out.distinct() if dedupe else out


def invoices_by_month(invoices: DataFrame, period: Period = Period()) -> DataFrame:
    """billing_id, invoice_month, amount: invoiced amount per billing id and
    month of the period (null when every amount is null)."""
    return (invoices.where(period.contains(F.col("sent_date"))
                           & F.col("company_id").isNotNull())
            .groupBy(F.col("company_id").alias("billing_id"),
                     F.month("sent_date").alias("invoice_month"))
            .agg(F.sum("amount").alias("amount")))


def billing_monthly_revenue(billing_ids: DataFrame, invoices: DataFrame,
                            period: Period = Period()) -> DataFrame:
    """Amount per cohort, billing id and invoice month from the cohort month on.

    Each invoice counts once per bridge row of the cohort that carries its
    billing id.  Returns cohort_month, billing_id, invoice_month,
    total_amount (decimal(38,2)).
    """
    carriers = billing_ids.groupBy("cohort_month", "billing_id").agg(
        F.count(F.lit(1)).alias("bridge_rows"))
    per_month = invoices_by_month(invoices, period)
    return (carriers.join(per_month, "billing_id")
            .where(F.col("invoice_month") >= F.col("cohort_month"))
            .select("cohort_month", "billing_id", "invoice_month",
                    (F.col("amount") * F.col("bridge_rows").cast("decimal(20,0)"))
                    .cast(MONEY).alias("total_amount")))


def cohort_revenue(billing_revenue: DataFrame, year: int = Period().year) -> DataFrame:
    """Revenue per cohort and calendar invoice month.

    Returns cohort (label yyyy-MM), cohort_month, invoice_month, revenue;
    cohort-months without invoices have no row.
    """
    return (billing_revenue.groupBy("cohort_month", "invoice_month")
            .agg(F.sum("total_amount").cast(MONEY).alias("revenue"))
            .select(cohort_label(year, F.col("cohort_month")).alias("cohort"),
                    "cohort_month", "invoice_month", "revenue")
            .orderBy("cohort_month", "invoice_month"))


def _month_grid(spark, period: Period) -> DataFrame:
    """cohort_month x month_index for the period: a tiny generated grid."""
    n = period.months
    return (spark.range(period.first_month, period.last_month + 1)
            .select(F.col("id").cast("int").alias("cohort_month"))
            .select("cohort_month",
                    F.explode(F.sequence(F.lit(1), F.lit(n))).alias("month_index")))


def cohort_revenue_by_age(revenue: DataFrame, period: Period = Period()) -> DataFrame:
    """Full cohort-by-age grid: cohort, month_index, revenue.

    Age 1 is the close month; a cell is null after the period's last month
    or without invoices.  Always ``months x months`` rows.
    """
    grid = _month_grid(revenue.sparkSession, period).withColumn(
        "invoice_month", F.col("cohort_month") + F.col("month_index") - 1)
    cells = revenue.select("cohort_month", "invoice_month", "revenue")
    return (grid.join(cells, ["cohort_month", "invoice_month"], "left")
            .select(cohort_label(period.year, F.col("cohort_month")).alias("cohort"),
                    F.col("month_index").cast("int").alias("month_index"), "revenue")
            .orderBy("cohort", "month_index"))


def cohort_matrix(revenue: DataFrame, column: str = "invoice_month",
                  values: Sequence[int] = range(1, 9), prefix: str = "m") -> DataFrame:
    """Long to wide: one row per cohort, one column per value of ``column``.

    Cells with several rows are averaged and missing cells stay null; a
    cohort without any non-null revenue has no row.  The columns always
    exist, named ``prefix`` plus the value.
    """
    values = [int(v) for v in values]
    wide = (revenue.where(F.col("revenue").isNotNull())
            .groupBy("cohort").pivot(column, values).agg(F.avg("revenue")))
    return wide.select("cohort", *[F.col(str(v)).cast(MONEY).alias(f"{prefix}{v}")
                                   for v in values]).orderBy("cohort")


def cohort_revenue_per_company(revenue: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Revenue per company of each cohort and invoice month.

    ``cohort_companies`` counts every company of the cohort, with or
    without billing ids.
    """
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_companies"))
    return (revenue.where(F.col("revenue").isNotNull())
            .join(sizes, "cohort_month")
            .select("cohort_month", "invoice_month", "cohort_companies",
                    (F.col("revenue").cast("double") / F.col("cohort_companies"))
                    .alias("revenue_per_company")))


def cohort_cumulative_revenue(revenue: DataFrame, period: Period = Period()) -> DataFrame:
    """Running revenue of each cohort from its close month through the period end.

    Cohorts with at least one non-null revenue get a row for every month
    from their close month on; missing months add 0.  The window is per
    cohort and spans at most twelve months.
    """
    present = revenue.where(F.col("revenue").isNotNull()).select("cohort_month").distinct()
    spine = present.select("cohort_month", F.explode(F.sequence(
        F.col("cohort_month"), F.lit(period.last_month))).alias("invoice_month"))
    w = (Window.partitionBy("cohort_month").orderBy("invoice_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cells = revenue.select("cohort_month", "invoice_month", "revenue")
    return (spine.join(cells, ["cohort_month", "invoice_month"], "left")
            .select("cohort_month", F.col("invoice_month").cast("int").alias("invoice_month"),
                    F.sum(F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY))).over(w)
                    .cast(MONEY).alias("cumulative_revenue"))
            .orderBy("cohort_month", "invoice_month"))


def company_billing_ids(identifiers: DataFrame) -> DataFrame:
    """Distinct (company_id, billing_id) pairs with a non-null billing id."""
    return (identifiers.where(F.col("stripe_company_ids").isNotNull()
                              & F.col("company_id").isNotNull())
            .select("company_id", F.col("stripe_company_ids").alias("billing_id"))
            .distinct())


def company_monthly_revenue(identifiers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoices and revenue per company and calendar month, over all dates.

    Invoices are aggregated per (billing id, month) before they meet the
    company's distinct billing ids.
    """
    per_billing = (invoices.where(F.col("sent_date").isNotNull()
                                  & F.col("company_id").isNotNull())
                   .groupBy(F.col("company_id").alias("billing_id"),
                            month_start(F.col("sent_date")).alias("month"))
                   .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("revenue")))
    return (company_billing_ids(identifiers).join(per_billing, "billing_id")
            .groupBy("company_id", "month")
            .agg(F.sum("invoices").cast("bigint").alias("invoices"),
                 F.sum("revenue").cast(MONEY).alias("revenue")))


def company_revenue(identifiers: DataFrame, invoices: DataFrame, year: int) -> DataFrame:
    """company_id, revenue: amount invoiced in ``year`` through the company's
    distinct billing ids (null when every amount is null)."""
    per_billing = (invoices.where(Period(year, 1, 12).contains(F.col("sent_date"))
                                  & F.col("company_id").isNotNull())
                   .groupBy(F.col("company_id").alias("billing_id"))
                   .agg(F.sum("amount").alias("revenue")))
    return (company_billing_ids(identifiers).join(per_billing, "billing_id")
            .groupBy("company_id").agg(F.sum("revenue").cast(MONEY).alias("revenue")))



def retention_grid(cohorts: DataFrame, active: DataFrame, count_name: str,
                   period: Period = Period()) -> DataFrame:
    """Share of each close-month cohort active at each month of age.

    ``active`` holds (company_id, active_month) pairs, active_month being a
    month number of the period; repeats are allowed.  Age 1 is the close
    month and ages run to the period's last month.  Returns cohort,
    cohort_month, month_index, cohort_companies, ``count_name`` and
    retention_pct (0-100); every cohort with a company has a row for each
    age, 0 when none of its companies was active.
    """
    members = cohorts.select("cohort_month", "company_id").where(
        F.col("company_id").isNotNull())
    counts = (members.join(active, "company_id")
              .where(F.col("active_month") >= F.col("cohort_month"))
              .select("cohort_month", "company_id",
                      (F.col("active_month") - F.col("cohort_month") + 1).alias("month_index"))
              .distinct()
              .groupBy("cohort_month", "month_index")
              .agg(F.count(F.lit(1)).alias(count_name)))
    sizes = members.groupBy("cohort_month").agg(
        F.count_distinct("company_id").alias("cohort_companies"))
    grid = sizes.select("cohort_month", "cohort_companies", F.explode(F.sequence(
        F.lit(1), F.lit(period.last_month) - F.col("cohort_month") + 1)).alias("month_index"))
    count = F.coalesce(F.col(count_name), F.lit(0)).cast("bigint")
    return (grid.join(counts, ["cohort_month", "month_index"], "left")
            .select(cohort_label(period.year, F.col("cohort_month")).alias("cohort"),
                    F.col("cohort_month").cast("int").alias("cohort_month"),
                    F.col("month_index").cast("int").alias("month_index"),
                    F.col("cohort_companies").cast("bigint").alias("cohort_companies"),
                    count.alias(count_name),
                    (count * 100.0 / F.col("cohort_companies")).alias("retention_pct"))
            .orderBy("cohort_month", "month_index"))


def cohort_retention(cohorts: DataFrame, identifiers: DataFrame, invoices: DataFrame,
                     period: Period = Period()) -> DataFrame:
    """Share of each close-month cohort still invoiced at each month of age.

    A company counts as invoiced in a month when any invoice sent that month
    carries one of its billing ids, whatever the amount; the count column
    is ``invoiced_companies`` (see :func:`retention_grid`).

    Invoices are first reduced to the distinct (billing id, month) pairs,
    at most one row per month for a busy billing id, before they meet the
    companies' billing ids; a billing id shared by many companies is split
    by adaptive skew handling.
    """
    billed = (invoices.where(period.contains(F.col("sent_date"))
                             & F.col("company_id").isNotNull())
              .select(F.col("company_id").alias("billing_id"),
                      F.month("sent_date").alias("active_month"))
              .distinct())
    active = (company_billing_ids(identifiers).join(billed, "billing_id")
              .select("company_id", "active_month"))
    return retention_grid(cohorts, active, "invoiced_companies", period)


def cohort_usage_retention(cohorts: DataFrame, identifiers: DataFrame,
                           conversations: DataFrame, period: Period = Period()) -> DataFrame:
    """Share of each close-month cohort still using the product at each month of age.

    A company is active in a month when one of its accounts (through the
    bridge) has a conversation row dated that month with a positive total,
    successful or not; the count column is ``active_companies`` (see
    :func:`retention_grid`).

    Conversation rows are reduced to distinct (account, month) pairs before
    the shuffle, so a busy account costs one row per month, and meet the
    bridge's distinct (company, account) pairs.
    """
    used = (conversations.where(period.contains(F.col("date"))
                                & F.col("account_id").isNotNull() & (F.col("total") > 0))
            .select("account_id", F.month("date").alias("active_month"))
            .distinct())
    accounts = (identifiers.where(F.col("company_id").isNotNull()
                                  & F.col("account_identifier").isNotNull())
                .select("company_id", F.col("account_identifier").alias("account_id"))
                .distinct())
    active = accounts.join(used, "account_id").select("company_id", "active_month")
    return retention_grid(cohorts, active, "active_companies", period)


def first_invoice_after_close(company: DataFrame, identifiers: DataFrame, invoices: DataFrame,
                              period: Period = Period()) -> DataFrame:
    """Each company closed in the period with its first invoice on or after the close date.

    Any invoice row with a date counts, whatever its amount, through any of
    the company's billing ids.  Returns company_id, cohort_month,
    close_date, first_invoice_date and days_to_first_invoice (both null
    when no invoice followed).

    A billing id may be shared by very many companies, so invoices are never
    paired with companies day by day.  Invoice days are reduced to distinct
    (billing id, day) rows; the close month is searched among the at most
    31 days of that month, and later months through a month spine per
    billing id that maps every month to the first invoice day of the next
    invoiced month.  The spine spans from the period start to the month
    after the period's last month (at most the period's length plus one
    rows per billing id, whatever dates the invoices carry), so the
    later-month join is one row per company and billing id.
    """
    closed = (company.where(period.contains(F.col("close_date")))
              .select(F.col("id").alias("company_id"),
                      F.month("close_date").alias("cohort_month"), "close_date"))
    pairs = (closed.join(company_billing_ids(identifiers), "company_id")
             .select("company_id", "billing_id", "close_date",
                     month_start(F.col("close_date")).alias("close_month")))
    days = (invoices.where(F.col("sent_date").isNotNull() & F.col("company_id").isNotNull())
            .select(F.col("company_id").alias("billing_id"), "sent_date").distinct()
            .withColumn("month", month_start(F.col("sent_date"))))
    same_month = (pairs.withColumnRenamed("close_month", "month")
                  .join(days, ["billing_id", "month"])
                  .where(F.col("sent_date") >= F.col("close_date"))
                  .groupBy("company_id").agg(F.min("sent_date").alias("same_month")))
    firsts = days.groupBy("billing_id", "month").agg(F.min("sent_date").alias("first_day"))
    earlier = F.lag("month").over(Window.partitionBy("billing_id").orderBy("month"))
    start = F.greatest(F.coalesce(F.add_months(earlier, 1), F.lit(period.start)),
                       F.lit(period.start))
    # The month after the last close month is the latest any company looks up.
    stop = F.least(F.col("month"), F.add_months(F.lit(period.last_month_start), 1))
    spine = (firsts.select("billing_id", "first_day", start.alias("start"), stop.alias("stop"))
             .where(F.col("start") <= F.col("stop"))
             .select("billing_id", "first_day", F.explode(F.sequence(
                 F.col("start"), F.col("stop"), F.expr("interval 1 month"))).alias("from_month")))
    later = (pairs.select("company_id", "billing_id",
                          F.add_months("close_month", 1).alias("from_month"))
             .join(spine, ["billing_id", "from_month"])
             .groupBy("company_id").agg(F.min("first_day").alias("later")))
    first = F.least(F.col("same_month"), F.col("later"))
    return (closed.join(same_month, "company_id", "left").join(later, "company_id", "left")
            .select("company_id", F.col("cohort_month").cast("int").alias("cohort_month"),
                    "close_date", first.alias("first_invoice_date"),
                    F.datediff(first, F.col("close_date")).alias("days_to_first_invoice")))


def billing_lag_by_cohort(first_invoices: DataFrame, year: int = Period().year) -> DataFrame:
    """Billing lag per close-month cohort, from :func:`first_invoice_after_close`.

    Returns cohort, cohort_month, companies, invoiced_companies (with an
    invoice on or after closing), within_30_days and within_90_days (first
    invoice at most that many days after closing) and avg_days_to_first_invoice
    over the invoiced companies (null when none).
    """
    lag = F.col("days_to_first_invoice")
    return (first_invoices.groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("companies"),
                 F.count(lag).alias("invoiced_companies"),
                 F.count_if(lag <= 30).alias("within_30_days"),
                 F.count_if(lag <= 90).alias("within_90_days"),
                 F.avg(lag).alias("avg_days_to_first_invoice"))
            .select(cohort_label(year, F.col("cohort_month")).alias("cohort"),
                    F.col("cohort_month").cast("int").alias("cohort_month"),
                    "companies", "invoiced_companies", "within_30_days", "within_90_days",
                    "avg_days_to_first_invoice")
            .orderBy("cohort_month"))


def partner_billing_lag(company: DataFrame, first_invoices: DataFrame, year: int = Period().year) -> DataFrame:
    """How soon each partner's companies get their first invoice, per close-month cohort.

    ``first_invoices`` is :func:`first_invoice_after_close`.  Partner codes are
    compared without case and surrounding spaces.  Returns partner_code,
    cohort, companies, invoiced_30 and invoiced_90 (first invoice at most that
    many days after closing) and their shares pct_30 and pct_90.
    """
    partners = company.where(is_partner()).select(
        F.col("id").alias("company_id"), F.lower(F.trim("associated_partner")).alias("partner_code"))
    lag = F.col("days_to_first_invoice")
    return (first_invoices.join(partners, "company_id")
            .groupBy("partner_code", cohort_label(year, F.col("cohort_month")).alias("cohort"))
            .agg(F.count(F.lit(1)).alias("companies"), F.count_if(lag <= 30).alias("invoiced_30"),
                 F.count_if(lag <= 90).alias("invoiced_90"))
            .withColumn("pct_30", 100 * F.col("invoiced_30") / F.col("companies"))
            .withColumn("pct_90", 100 * F.col("invoiced_90") / F.col("companies")))
