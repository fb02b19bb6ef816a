"""Partner insights on four companies, with the expected rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from lifecycle_analytics.operators import cohorts, insights, success_rate
from lifecycle_analytics.plans import loads
from lifecycle_analytics.schemas import BILLING_INVOICES, COMPANY, COMPANY_IDENTIFIERS

D = dt.date


@pytest.fixture(scope="module")
def lifecycle(spark):
    rows = [(1, "a", "p", D(2023, 1, 10), D(2023, 1, 12), D(2023, 2, 1), 600),
            (2, "b", "p", D(2023, 1, 31), D(2023, 1, 31), None, None),
            (3, "c", " ", D(2023, 2, 1), None, None, None),
            (4, "d", "q", None, D(2022, 12, 31), D(2023, 1, 2), 500)]
    return spark.createDataFrame(rows, "company_id long, company_name string, associated_partner string, "
                                       "close_date date, activation_date date, success_date date, cum_total long")


def rows(frame):
    return {tuple(r) for r in frame.collect()}


def test_days_and_months(lifecycle):
    assert {(r[0], r[3]) for r in insights.activation_to_success_days(lifecycle).collect()} == {(1, 20), (4, 2)}
    assert rows(insights.monthly_activations(lifecycle)) == {
        (D(2022, 12, 1), 1, 0), (D(2023, 1, 1), 2, 1), (D(2023, 2, 1), 0, 1)}


def test_weekly_series_has_both_kinds_and_no_gaps(lifecycle):
    """A Monday closes its own week, a Tuesday opens the next one; the activation of 2022 is left out."""
    got = [tuple(r) for r in insights.weekly_cumulative_activations(lifecycle).collect()]
    assert got == [(D(2023, 1, 2), 0, 0, 1, 1), (D(2023, 1, 9), 0, 0, 0, 1), (D(2023, 1, 16), 1, 1, 0, 1),
                   (D(2023, 1, 23), 0, 1, 0, 1), (D(2023, 1, 30), 0, 1, 0, 1), (D(2023, 2, 6), 1, 2, 1, 2)]
    assert insights.weekly_cumulative_activations(lifecycle, 2020).count() == 0


def test_partners(lifecycle):
    assert rows(insights.partner_funnel(lifecycle)) == {("p", 2, 2, 1), (" ", 1, 0, 0), ("q", 1, 1, 1)}
    assert rows(insights.top_partners_by_successes(lifecycle)) == {(1, "p", 1), (2, "q", 1)}
    assert rows(insights.partner_cohort_success(lifecycle)) == {
        ("p", "2023-01", 1, 2, 2, 1, 50.0), (" ", "2023-02", 2, 1, 0, 0, 0.0)}


def test_revenue_by_time_and_status(spark, lifecycle):
    """Repeated links count once; company 4 shares billing id x."""
    links = spark.createDataFrame([(1, 1, "x"), (1, 1, "x"), (4, 4, "x"), (2, 2, "y")], COMPANY_IDENTIFIERS)
    invoices = spark.createDataFrame([("1", "x", D(2023, 1, 31), Decimal(5)), ("2", "x", D(2023, 2, 1), Decimal(-1)),
                                      ("3", "y", D(2023, 2, 1), Decimal(7)), ("4", "x", None, Decimal(9))], BILLING_INVOICES)
    assert rows(insights.revenue_after_success(lifecycle, links, invoices)) == {(-1, 1, 5), (0, 2, 4), (1, 1, -1)}
    assert rows(insights.revenue_by_success_status(lifecycle, links, invoices, 2023)) == {
        ("succeeded", 2, 8), ("activated", 1, 7), ("not_activated", 1, 0)}


def test_rates_by_partner(spark):
    company = spark.createDataFrame([(1, None, "p", None), (2, None, "p", None), (3, None, None, None)], COMPANY)
    totals = spark.createDataFrame([(D(2023, 1, 1), 1, 1500), (D(2023, 1, 1), 2, 1499), (D(2023, 1, 1), 3, None)],
                                   "month date, company_id long, successful_total long")
    assert rows(success_rate.success_rate_by_partner(totals, company)) == {
        (D(2023, 1, 1), "p", 2, 1, 50.0), (D(2023, 1, 1), None, 1, 0, 0.0)}


def test_inactive_companies_with_and_without_accounts(spark):
    """A link without an account is no account."""
    closed = spark.createDataFrame([(D(2023, 1, 1), i, "n") for i in (1, 2, 3, 4)],
                                   "month date, company_id long, company_name string")
    links = spark.createDataFrame([(1, 1, None), (2, 2, None), (3, None, "x")], COMPANY_IDENTIFIERS)
    totals = spark.createDataFrame([(D(2023, 1, 1), 1, None)], "month date, company_id long, successful_total long")
    assert {(r[1], r[3]) for r in success_rate.inactive_recent_closes(closed, links, totals).collect()} == {
        (2, True), (3, False), (4, False)}


def test_revenue_per_company(spark):
    revenue = spark.createDataFrame([(1, 1, Decimal(9)), (1, 2, None)], "cohort_month int, invoice_month int, revenue decimal(38,2)")
    members = spark.createDataFrame([(1, 5), (1, 6), (2, 7)], "cohort_month int, company_id long")
    assert rows(cohorts.cohort_revenue_per_company(revenue, members)) == {(1, 1, 2, 4.5)}


def test_loads_set_unusable_rows_aside(spark):
    clean, bad = loads.split_company(spark.createDataFrame(
        [(1, "a", None, None), (None, "b", None, None), (2, "c", None, None), (2, "d", None, None)], COMPANY))
    assert {r.name for r in clean.collect()} == {"a"}
    assert {(r.name, r.reason) for r in bad.collect()} == {("b", "null_id"), ("c", "repeated_id"), ("d", "repeated_id")}
    clean, bad = loads.split_company_identifiers(spark.createDataFrame(
        [(1, 1, None), (1, None, "x"), (2, None, None), (None, 1, "x")], COMPANY_IDENTIFIERS))
    assert clean.count() == 2 and {r.reason for r in bad.collect()} == {"null_company_id", "no_account_or_billing_id"}
    clean, bad = loads.split_billing_invoices(spark.createDataFrame(
        [("1", "x", D(2023, 1, 1), Decimal(1))] * 2 + [("2", None, D(2023, 1, 1), Decimal(1)), ("3", "x", None, None)], BILLING_INVOICES))
    assert clean.count() == 1 and {r.reason for r in bad.collect()} == {"null_company_id", "null_sent_date"}
