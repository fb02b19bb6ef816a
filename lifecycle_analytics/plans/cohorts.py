"""Cohort-revenue jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifecycle_analytics.functions.dates import Period
from lifecycle_analytics.operators import cohorts as co
from lifecycle_analytics.sources.tables import Tables


def close_cohorts(spark: SparkSession, source: str, period: Period = Period()) -> DataFrame:
    """Companies closed in the period with their close-month cohort."""
    return co.close_cohorts(Tables(spark, source).company, period)


def _billing_ids(t: Tables, period: Period, dedupe: bool) -> DataFrame:
    return co.cohort_billing_ids(co.close_cohorts(t.company, period), t.company_identifiers,
                                 dedupe)


def cohort_billing_ids(spark: SparkSession, source: str, period: Period = Period()) -> DataFrame:
    """Billing ids of each cohort, one per bridge row."""
    return _billing_ids(Tables(spark, source), period, False)


def cohort_billing_ids_distinct(spark: SparkSession, source: str,
                                period: Period = Period()) -> DataFrame:
    """Distinct billing ids of each cohort."""
    return _billing_ids(Tables(spark, source), period, True)


def _billing_revenue(t: Tables, period: Period, dedupe: bool) -> DataFrame:
    return co.billing_monthly_revenue(_billing_ids(t, period, dedupe), t.billing_invoices, period)


def billing_monthly_revenue(spark: SparkSession, source: str,
                            period: Period = Period()) -> DataFrame:
    """Amount per cohort, billing id and invoice month."""
    return _billing_revenue(Tables(spark, source), period, False)


def _revenue(t: Tables, period: Period, dedupe: bool = False) -> DataFrame:
    return co.cohort_revenue(_billing_revenue(t, period, dedupe), period.year)


def cohort_revenue(spark: SparkSession, source: str, period: Period = Period()) -> DataFrame:
    """Revenue per cohort and calendar invoice month."""
    return _revenue(Tables(spark, source), period)


def cohort_revenue_distinct(spark: SparkSession, source: str,
                            period: Period = Period()) -> DataFrame:
    """Cohort revenue counting each billing id once per cohort."""
    return _revenue(Tables(spark, source), period, dedupe=True)


def cohort_revenue_by_age(spark: SparkSession, source: str,
                          period: Period = Period()) -> DataFrame:
    """Full cohort-by-age revenue grid."""
    return co.cohort_revenue_by_age(_revenue(Tables(spark, source), period), period)


def cohort_matrix(spark: SparkSession, source: str, period: Period = Period()) -> DataFrame:
    """One row per cohort, columns m1..m8 of calendar invoice months."""
    return co.cohort_matrix(_revenue(Tables(spark, source), period), "invoice_month",
                            range(1, period.last_month + 1), "m")


def cohort_age_matrix(spark: SparkSession, source: str, period: Period = Period()) -> DataFrame:
    """One row per cohort, columns a1..a8 of months of age."""
    by_age = co.cohort_revenue_by_age(_revenue(Tables(spark, source), period), period)
    return co.cohort_matrix(by_age, "month_index", range(1, period.months + 1), "a")


def cohort_revenue_per_company(spark: SparkSession, source: str,
                               period: Period = Period()) -> DataFrame:
    """Average revenue per company of each cohort and invoice month."""
    t = Tables(spark, source)
    return co.cohort_revenue_per_company(_revenue(t, period), co.close_cohorts(t.company, period))


def cohort_cumulative_revenue(spark: SparkSession, source: str,
                              period: Period = Period()) -> DataFrame:
    """Running revenue of each cohort through the end of the period."""
    return co.cohort_cumulative_revenue(_revenue(Tables(spark, source), period), period)


def company_monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Invoices and revenue per company and calendar month."""
    t = Tables(spark, source)
    return co.company_monthly_revenue(t.company_identifiers, t.billing_invoices)


def cohort_retention(spark: SparkSession, source: str, period: Period = Period()) -> DataFrame:
    """Share of each close-month cohort still invoiced at each month of age."""
    t = Tables(spark, source)
    return co.cohort_retention(co.close_cohorts(t.company, period), t.company_identifiers,
                               t.billing_invoices, period)


def cohort_usage_retention(spark: SparkSession, source: str,
                           period: Period = Period()) -> DataFrame:
    """Share of each close-month cohort still using the product at each month of age."""
    t = Tables(spark, source)
    return co.cohort_usage_retention(co.close_cohorts(t.company, period), t.company_identifiers,
                                     t.conversation_counts, period)


def first_invoice_after_close(spark: SparkSession, source: str,
                              period: Period = Period()) -> DataFrame:
    """Days from each closed company's close to its first invoice."""
    t = Tables(spark, source)
    return co.first_invoice_after_close(t.company, t.company_identifiers, t.billing_invoices,
                                        period)


def billing_lag_by_cohort(spark: SparkSession, source: str,
                          period: Period = Period()) -> DataFrame:
    """Per close-month cohort: how soon its companies got their first invoice."""
    return co.billing_lag_by_cohort(first_invoice_after_close(spark, source, period), period.year)


def partner_billing_lag(spark: SparkSession, source: str, period: Period = Period()) -> DataFrame:
    """Per partner code and close-month cohort: companies invoiced within 30 and 90 days."""
    return co.partner_billing_lag(Tables(spark, source).company,
                                  first_invoice_after_close(spark, source, period), period.year)
