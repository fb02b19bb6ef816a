"""Data-quality checks on small tables, with the expected rows worked out by hand."""

import datetime as dt

from lifecycle_analytics.operators import quality
from lifecycle_analytics.schemas import CONVERSATION_COUNTS
from tests.test_partner_lag import tables

D = dt.date


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_links_and_invoices(spark):
    company, links, invoices = tables(spark)
    assert rows(quality.unmapped_closed_companies(company, links), "company_id") == [(5,), (7,), (9,)]
    assert rows(quality.shared_billing_ids(links), "billing_id", "companies", "bridge_rows", "min_company_id") == [
        ("x", 2, 3, 1)]
    assert rows(quality.orphan_invoices(invoices, links), "invoice_id", "reason") == [
        ("i4", "near_match"), ("i6", "null_billing_id")]


def test_monthly_totals_count_a_redelivery_once(spark):
    """March holds one credit note delivered twice; April only an invoice without an amount."""
    totals = quality.monthly_invoiced_totals(tables(spark)[2]).collect()
    assert {r.month: (r.invoices, r.net_amount, r.credits) for r in totals} == {
        D(2023, 1, 1): (3, 7, 0), D(2023, 3, 1): (1, -1, -1), D(2023, 4, 1): (1, None, 0), D(2023, 11, 1): (1, 0, 0)}


def test_conversation_rows(spark):
    """A delay of exactly 48 hours is not late; one second more is."""
    day, limit = D(2023, 1, 1), dt.datetime(2023, 1, 3)
    known = (3, day, 5, True, "web", limit)
    late = (77, day, None, None, None, limit + dt.timedelta(seconds=1))
    undated = (77, None, 4, True, "web", limit)
    frame = spark.createDataFrame([known, known, late, undated, late], CONVERSATION_COUNTS)
    assert rows(quality.duplicate_conversation_rows(frame), "account_id", "copies") == [(3, 2), (77, 2)]
    assert rows(quality.late_conversation_rows(frame), "date", "rows", "late_rows", "max_delay_days") == [(day, 4, 2, 2)]
    company, links, _ = tables(spark)
    assert rows(quality.unknown_accounts(frame, company, links), "account_id", "rows", "volume", "first_date") == [
        (77, 3, 4, day)]
