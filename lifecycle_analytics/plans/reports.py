"""The whole report jobs: read, quarantine, compute, publish.

Each job reads its tables with declared schemas, publishes the rows that
fail them (with a reason), computes the report and publishes its tables.
Later steps read the tables published by earlier ones, which cuts the
lineage: a lost executor recomputes from a written table, not from the raw
scan.  Publishing commits a new version, so a rerun replaces each output
and never appends.  Each job returns its headline table as published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecycle_analytics.functions.dates import Period
from lifecycle_analytics.operators import activation as act
from lifecycle_analytics.operators import cohorts as co
from lifecycle_analytics.operators import customers, forecast
from lifecycle_analytics.operators import success_rate as sr
from lifecycle_analytics.plans.loads import (
    output_root, split_billing_invoices, split_company, split_company_identifiers,
    split_conversation_counts,
)
from lifecycle_analytics.schemas import REQUIRED
from lifecycle_analytics.sources.quarantine import required_rules, split_rows
from lifecycle_analytics.sources.sinks import publish, read_published
from lifecycle_analytics.sources.tables import Tables, read_table


def _split_required(name: str):
    return lambda raw: split_rows(raw, required_rules(REQUIRED[name]))


SPLITTERS = {
    "company": split_company,
    "company_identifiers": split_company_identifiers,
    "conversation_counts": split_conversation_counts,
    "billing_invoices": _split_required("billing_invoices"),
    "success_offsets": _split_required("success_offsets"),
    "monthly_adjustments": _split_required("monthly_adjustments"),
}


def _clean_inputs(spark: SparkSession, source: str, root: str, names) -> dict[str, DataFrame]:
    """Read each table, publish its quarantined rows, return the clean rows."""
    clean = {}
    for name in names:
        good, bad = SPLITTERS[name](read_table(spark, source, name))
        publish(bad, f"{root}/quarantine/{name}")
        clean[name] = good
    return clean


def activation_report(spark: SparkSession, source: str, output: str | None = None,
                      year: int = act.REPORT_YEAR) -> DataFrame:
    """Partner activation and success with offsets, and the weekly success series.

    Publishes ``companies`` (one row per partner company with activation,
    success and shifted success dates) and ``weekly`` (the cumulative weekly
    count of shifted successes in ``year``); returns ``weekly``.
    """
    root = output_root(spark, "activation_report", output)
    t = _clean_inputs(spark, source, root, ["company", "conversation_counts", "success_offsets"])
    life = act.partner_lifecycle(t["company"], t["conversation_counts"])
    companies = (act.shift_success_dates(life, t["success_offsets"], into="shifted_success_date")
                 .select("company_id", "company_name", "associated_partner", "activation_date",
                         "success_date", "shifted_success_date", "cum_total"))
    publish(companies, f"{root}/companies")
    published = read_published(spark, f"{root}/companies")
    weekly = act.weekly_cumulative(published, "shifted_success_date", year)
    publish(weekly, f"{root}/weekly")
    return read_published(spark, f"{root}/weekly")


def success_rate_report(spark: SparkSession, source: str, output: str | None = None,
                        period: Period = Period(),
                        threshold: int = sr.MONTHLY_THRESHOLD) -> DataFrame:
    """Monthly success rate of recently closed companies after corrections.

    Publishes ``company_totals`` (adjusted monthly totals of active
    companies) and ``rate`` (one row per report month); returns ``rate``.
    """
    root = output_root(spark, "success_rate_report", output)
    t = _clean_inputs(spark, source, root, ["company", "company_identifiers",
                                            "conversation_counts", "monthly_adjustments"])
    accounts = sr.company_accounts(sr.recently_closed(t["company"], period),
                                   t["company_identifiers"])
    totals = sr.monthly_company_successes(
        accounts, sr.monthly_account_successes(t["conversation_counts"], period))
    publish(sr.adjust_monthly_totals(totals, t["monthly_adjustments"]),
            f"{root}/company_totals")
    adjusted = read_published(spark, f"{root}/company_totals")
    publish(sr.monthly_success_rate(adjusted, period, threshold), f"{root}/rate")
    return read_published(spark, f"{root}/rate")


def cohort_revenue_report(spark: SparkSession, source: str, output: str | None = None,
                          period: Period = Period()) -> DataFrame:
    """Revenue of close-month cohorts per invoice month, and its cohort matrix.

    Publishes ``revenue`` (long: cohort, cohort_month, invoice_month,
    revenue) and ``matrix`` (one row per cohort, m1..m8); returns ``matrix``.
    """
    root = output_root(spark, "cohort_revenue_report", output)
    t = _clean_inputs(spark, source, root, ["company", "company_identifiers",
                                            "billing_invoices"])
    ids = co.cohort_billing_ids(co.close_cohorts(t["company"], period),
                                t["company_identifiers"])
    revenue = co.cohort_revenue(co.billing_monthly_revenue(ids, t["billing_invoices"], period),
                                period.year)
    publish(revenue, f"{root}/revenue")
    long = read_published(spark, f"{root}/revenue")
    matrix = co.cohort_matrix(long, "invoice_month", range(1, period.last_month + 1), "m")
    publish(matrix, f"{root}/matrix")
    return read_published(spark, f"{root}/matrix").orderBy("cohort")


def company_lifecycle_report(spark: SparkSession, source: str,
                             output: str | None = None) -> DataFrame:
    """One row per company with its milestones and revenue, for customer dashboards.

    Publishes and returns ``lifecycle``.
    """
    root = output_root(spark, "company_lifecycle_report", output)
    t = _clean_inputs(spark, source, root, ["company", "company_identifiers",
                                            "conversation_counts", "billing_invoices"])
    publish(customers.company_lifecycle(t["company"], t["company_identifiers"],
                                        t["conversation_counts"], t["billing_invoices"]),
            f"{root}/lifecycle")
    return read_published(spark, f"{root}/lifecycle")


def revenue_movement_report(spark: SparkSession, source: str,
                            output: str | None = None) -> DataFrame:
    """How new, returned, growing, shrinking and lost customers changed monthly revenue.

    Publishes the invoices without a billing id, date or amount, with the
    reason, as ``quarantine/billing_invoices``; publishes and returns
    ``movements``.
    """
    root = output_root(spark, "revenue_movement_report", output)
    usable, unusable = split_billing_invoices(read_table(spark, source, "billing_invoices"))
    publish(unusable, f"{root}/quarantine/billing_invoices")
    publish(customers.revenue_movements(usable), f"{root}/movements")
    return read_published(spark, f"{root}/movements")


def cohort_revenue_forecast(spark: SparkSession, source: str, output: str | None = None,
                            period: Period = Period()) -> DataFrame:
    """Each cohort's running revenue through its last month of age, forecast where it is not known yet.

    Publishes and returns ``forecast``.
    """
    root = output_root(spark, "cohort_revenue_forecast", output)
    t = _clean_inputs(spark, source, root, ["company", "company_identifiers", "billing_invoices"])
    ids = co.cohort_billing_ids(co.close_cohorts(t["company"], period), t["company_identifiers"])
    revenue = co.cohort_revenue(co.billing_monthly_revenue(ids, t["billing_invoices"], period), period.year)
    publish(forecast.cohort_revenue_forecast(revenue, period), f"{root}/forecast")
    return read_published(spark, f"{root}/forecast")


def company_monthly_facts(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Use and invoiced revenue of each company in each month, for trend dashboards.

    Publishes and returns ``facts``.
    """
    root = output_root(spark, "company_monthly_facts", output)
    t = Tables(spark, source)
    publish(customers.company_monthly_facts(t.company, t.company_identifiers, t.conversation_counts, t.billing_invoices),
            f"{root}/facts")
    return read_published(spark, f"{root}/facts")
