"""Cohort retention and billing lag on hand-built fixtures with repeated and unusual rows."""

import datetime as dt
from decimal import Decimal

from lifecycle_analytics import schemas
from lifecycle_analytics.functions.dates import Period
from lifecycle_analytics.operators import cohorts as co


def test_retention_counts_companies_once_per_month(spark):
    d = dt.date
    company = spark.createDataFrame([
        (1, "a", "p", d(2023, 6, 20)),   # two billing ids, both invoiced in July
        (2, "b", None, d(2023, 6, 2)),   # shares billing id "s" with company 3
        (3, "c", None, d(2023, 7, 9)),
        (4, "d", None, d(2023, 6, 30)),  # no bridge row: counted, never invoiced
        (5, "e", None, d(2022, 6, 1)),   # closed before the period
    ], schemas.COMPANY)
    bridge = spark.createDataFrame([
        (1, 10, "x"), (1, 11, "y"), (1, 11, "y"), (2, 20, "s"), (3, 30, "s"),
        (3, 31, None),
    ], schemas.COMPANY_IDENTIFIERS)
    invoices = spark.createDataFrame([
        ("i1", "x", d(2023, 7, 1), Decimal("5.00")),
        ("i2", "y", d(2023, 7, 15), None),            # a null amount is still an invoice
        ("i3", "x", d(2023, 5, 31), Decimal("1.00")),  # before the close month
        ("i4", "s", d(2023, 8, 3), Decimal("-2.00")),  # a credit, for companies 2 and 3
        ("i4", "s", d(2023, 8, 3), Decimal("-2.00")),
        ("i5", "S", d(2023, 6, 3), Decimal("9.00")),   # ids match exactly, not by case
        ("i6", None, d(2023, 6, 3), Decimal("9.00")),
        ("i7", "y", d(2023, 9, 1), Decimal("3.00")),   # after the period
    ], schemas.BILLING_INVOICES)
    period = Period(2023, 6, 8)
    got = co.cohort_retention(co.close_cohorts(company, period), bridge, invoices, period)
    rows = [(r.cohort, r.month_index, r.cohort_companies, r.invoiced_companies,
             round(r.retention_pct, 6)) for r in got.collect()]
    assert rows == [
        ("2023-06", 1, 3, 0, 0.0),
        ("2023-06", 2, 3, 1, round(100 / 3, 6)),
        ("2023-06", 3, 3, 1, round(100 / 3, 6)),
        ("2023-07", 1, 1, 0, 0.0),
        ("2023-07", 2, 1, 1, 100.0),
    ]


def test_usage_retention_needs_a_positive_total(spark):
    d, t = dt.date, dt.datetime(2023, 9, 1)
    company = spark.createDataFrame([
        (1, "a", None, d(2023, 3, 31)),  # two accounts, both used in April
        (2, "b", None, d(2023, 3, 1)),   # only zero and null totals
        (3, "c", None, d(2023, 4, 2)),   # used before closing, not after
    ], schemas.COMPANY)
    bridge = spark.createDataFrame([
        (1, 100, "x"), (1, 101, None), (1, 101, None), (2, 200, None), (3, 300, None),
        (3, None, "z"),
    ], schemas.COMPANY_IDENTIFIERS)
    rows = [(100, d(2023, 4, 1), 3, True, "web", t), (101, d(2023, 4, 20), 1, False, "chat", t),
            (101, d(2023, 3, 5), 2, None, "chat", t), (200, d(2023, 4, 2), 0, True, "web", t),
            (200, d(2023, 5, 2), None, True, "web", t), (300, d(2023, 3, 30), 9, True, "web", t),
            (None, d(2023, 4, 2), 9, True, "web", t), (100, None, 9, True, "web", t)]
    conversations = spark.createDataFrame(rows, schemas.CONVERSATION_COUNTS)
    period = Period(2023, 3, 5)
    got = co.cohort_usage_retention(co.close_cohorts(company, period), bridge, conversations,
                                    period)
    assert [(r.cohort, r.month_index, r.cohort_companies, r.active_companies, r.retention_pct)
            for r in got.collect()] == [
        ("2023-03", 1, 2, 1, 50.0), ("2023-03", 2, 2, 1, 50.0), ("2023-03", 3, 2, 0, 0.0),
        ("2023-04", 1, 1, 0, 0.0), ("2023-04", 2, 1, 0, 0.0),
    ]


def test_first_invoice_after_close_and_its_cohort_summary(spark):
    d = dt.date
    company = spark.createDataFrame([
        (1, "a", None, d(2023, 3, 10)),  # invoice on the 5th is too early; next one in June
        (2, "b", None, d(2023, 3, 2)),   # shares billing id "s" with 1: the 5th counts
        (3, "c", None, d(2023, 4, 30)),  # two billing ids; the earlier invoice wins
        (4, "d", None, d(2023, 5, 1)),   # no billing id
        (5, "e", None, d(2023, 5, 9)),   # invoiced on the close day
        (6, "f", None, d(2023, 8, 20)),  # invoices before closing, then one far in the future
    ], schemas.COMPANY)
    bridge = spark.createDataFrame([
        (1, 10, "s"), (2, 20, "s"), (3, 30, "p"), (3, 31, "q"), (5, 50, "r"), (6, 60, "t"),
        (4, 40, None),
    ], schemas.COMPANY_IDENTIFIERS)
    invoices = spark.createDataFrame([
        ("i1", "s", d(2023, 3, 5), Decimal("1.00")),
        ("i2", "s", d(2023, 6, 7), Decimal("1.00")),
        ("i3", "s", d(2023, 6, 7), None),
        ("i4", "p", d(2023, 9, 1), Decimal("-1.00")),  # a credit is an invoice too
        ("i5", "q", d(2023, 7, 15), Decimal("2.00")),
        ("i6", "r", d(2023, 5, 9), Decimal("2.00")),
        ("i7", "t", d(2022, 12, 1), Decimal("2.00")),
        ("i8", "t", d(2023, 8, 19), Decimal("2.00")),
        ("i9", None, d(2023, 9, 1), Decimal("2.00")),
        ("i10", "t", d(9999, 12, 31), Decimal("2.00")),  # a far-future date, made up for the test
    ], schemas.BILLING_INVOICES)
    got = co.first_invoice_after_close(company, bridge, invoices, Period(2023, 1, 8))
    rows = sorted((r.company_id, r.cohort_month, r.first_invoice_date, r.days_to_first_invoice)
                  for r in got.collect())
    assert rows == [
        (1, 3, d(2023, 6, 7), 89),
        (2, 3, d(2023, 3, 5), 3),
        (3, 4, d(2023, 7, 15), 76),
        (4, 5, None, None),
        (5, 5, d(2023, 5, 9), 0),
        (6, 8, d(9999, 12, 31), 2913307),
    ]
    summary = [tuple(r) for r in co.billing_lag_by_cohort(got, 2023).collect()]
    assert summary == [
        ("2023-03", 3, 2, 2, 1, 2, 46.0),
        ("2023-04", 4, 1, 1, 0, 1, 76.0),
        ("2023-05", 5, 2, 1, 1, 1, 0.0),
        ("2023-08", 8, 1, 1, 0, 0, 2913307.0),
    ]
