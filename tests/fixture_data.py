"""A small hand-made dataset on the thresholds' and calendar's boundaries.

Default rules: activation at 350 over 3 days, success at 500 within 60 days,
1,500 successful conversations a month, report months January-August 2023.
"""

import datetime as dt
from decimal import Decimal

from lifecycle_analytics import schemas


def d(s):
    return dt.date.fromisoformat(s) if s else None


COMPANY = [
    (1, "Alder", "p1", d("2022-12-01")),    # first day of January's lookback
    (2, "Birch", "p2", d("2023-01-31")),    # last day of a month
    (3, "Cedar", " ", d("2023-01-10")),     # a blank partner counts
    (4, "Dogwood", "p1", d("2023-02-01")),
    (5, "Elm", "", d("2023-02-28")),        # an empty partner does not
    (6, "Fir", None, d("2022-11-30")),      # one day too early for January
    (7, "Gum", "p3", None),                 # never closed
]

IDENTIFIERS = [
    (1, 1, "cus_1"),
    (2, 2, "cus_2"),
    (2, 20, "cus_2"),   # second account, repeated billing id
    (3, 3, "cus_3"),
    (4, 4, "cus_4"),
    (5, 5, None),
    (6, 6, "cus_6"),
]

_T = dt.datetime(2024, 6, 1)

CONVERSATIONS = [
    (1, d("2023-01-01"), 100, True),    # before activation
    (1, d("2023-01-02"), 100, False),
    (1, d("2023-01-03"), 100, True),
    (1, d("2023-01-03"), 50, False),    # rolling total exactly 350
    (1, d("2023-01-09"), 400, True),    # exactly 500, on a Monday
    (1, d("2023-01-20"), 900, True),    # peak 1,400; January exactly 1,500
    (2, d("2023-01-01"), 200, True),
    (2, d("2023-01-04"), 200, True),    # a row frame would wrongly activate here
    (2, d("2023-01-06"), 150, False),
    (2, d("2023-03-07"), 500, True),    # day 60, a Tuesday
    (2, d("2023-03-08"), 999, True),    # day 61
    (20, d("2023-01-15"), 1200, True),  # company 2's second account
    (3, d("2023-01-12"), 349, False),   # never activates, never active
    (4, d("2023-02-10"), 499, True),    # activates, never succeeds
    (5, d("2023-03-01"), 2000, True),
    (6, d("2023-01-05"), 2000, True),
    (7, d("2023-12-27"), 600, True),    # its week ends in 2024
]

INVOICES = [
    ("in_1", "cus_2", d("2023-01-05"), Decimal("100.00")),   # before the close day
    ("in_2", "cus_3", d("2023-01-20"), Decimal("50.25")),
    ("in_3", "cus_3", d("2023-03-01"), Decimal("70.00")),
    ("in_4", "cus_3", d("2023-03-15"), Decimal("-20.00")),   # credit
    ("in_5", "cus_3", d("2023-09-01"), Decimal("999.00")),   # after the period
    ("in_6", "cus_4", d("2023-01-31"), Decimal("999.00")),   # before the cohort month
    ("in_7", "cus_4", d("2023-08-31"), Decimal("40.00")),    # last day of the period
    ("in_8", "cus_4", d("2024-02-10"), Decimal("999.00")),   # wrong year
    ("in_9", "cus_1", d("2023-01-10"), Decimal("999.00")),   # company closed in 2022
    ("in_10", "cus_x", d("2023-02-02"), Decimal("999.00")),  # unknown billing id
]


def tables(spark):
    conv = [(a, day, t, s, "web_chat", _T) for a, day, t, s in CONVERSATIONS]
    return {
        "company": spark.createDataFrame(COMPANY, schemas.COMPANY),
        "company_identifiers": spark.createDataFrame(IDENTIFIERS, schemas.COMPANY_IDENTIFIERS),
        "conversation_counts": spark.createDataFrame(conv, schemas.CONVERSATION_COUNTS),
        "billing_invoices": spark.createDataFrame(INVOICES, schemas.BILLING_INVOICES),
    }
