"""Billing lag per partner on small tables, with the expected rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from lifecycle_analytics.operators import cohorts
from lifecycle_analytics.schemas import BILLING_INVOICES, COMPANY, COMPANY_IDENTIFIERS

D = dt.date


def tables(spark):
    company = [(1, "a", "North ", D(2023, 1, 31)), (2, "b", " north", D(2023, 1, 1)), (3, "c", "north", D(2023, 1, 5)),
               (4, "d", "", D(2023, 1, 5)), (5, "e", None, D(2023, 1, 5)), (6, "f", "  ", D(2023, 8, 31)),
               (7, "g", "north", D(2022, 12, 31)), (8, "h", "south", None), (9, "i", "south", D(2023, 9, 1))]
    links = [(1, 1, "x"), (1, 1, "x"), (2, 2, "y"), (2, 3, None), (3, 3, "Z"), (6, None, "w"), (4, 4, "x")]
    invoices = [("i1", "x", D(2023, 1, 30), "5"), ("i2", "x", D(2023, 3, 2), "-1"), ("i2", "x", D(2023, 3, 2), "-1"),
                ("i3", "y", D(2023, 4, 1), None), ("i4", "z", D(2023, 1, 6), "1"), ("i5", "w", D(2023, 11, 29), "0"),
                ("i6", None, D(2023, 1, 6), "1"), ("i7", "y", None, "1")]
    return (spark.createDataFrame(company, COMPANY), spark.createDataFrame(links, COMPANY_IDENTIFIERS),
            spark.createDataFrame([(i, c, d, n and Decimal(n)) for i, c, d, n in invoices], BILLING_INVOICES))


def test_partner_billing_lag(spark):
    """Exactly 30 days (company 1) and 90 days (2 and 6) after closing still count; company 3 has no invoice."""
    company, links, invoices = tables(spark)
    first = cohorts.first_invoice_after_close(company, links, invoices)
    got = {tuple(r)[:5]: (round(r.pct_30, 3), round(r.pct_90, 3))
           for r in cohorts.partner_billing_lag(company, first).collect()}
    assert got == {("north", "2023-01", 3, 1, 2): (33.333, 66.667), ("", "2023-08", 1, 0, 1): (0.0, 100.0)}
