"""Customer histories on small tables, with the expected rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from lifecycle_analytics.functions.dates import Period
from lifecycle_analytics.operators import customers, early_warning, quality, success_rate
from lifecycle_analytics.schemas import BILLING_INVOICES, COMPANY, COMPANY_IDENTIFIERS, CONVERSATION_COUNTS
from lifecycle_analytics.sources.tables import Tables

D = dt.date
LATER = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def conversations(spark, rows):
    """Rows of (account, date, total), then optionally successful and the time of arrival."""
    full = [(a, day, n, rest[0] if rest else True, None, rest[1] if len(rest) > 1 else LATER)
            for a, day, n, *rest in rows]
    return spark.createDataFrame(full, CONVERSATION_COUNTS)


def invoices(spark, rows):
    return spark.createDataFrame([(i, c, day, None if n is None else Decimal(n)) for i, c, day, n in rows],
                                 BILLING_INVOICES)


def test_usage_spells(spark):
    """30 days apart is one spell, 31 are two; a day that sums to 0 is no day of use."""
    rows = [(1, D(2023, 1, 1), 5), (1, D(2023, 1, 31), 2, False), (1, D(2023, 1, 31), 1), (1, D(2023, 3, 3), 4),
            (1, D(2023, 2, 10), 3), (1, D(2023, 2, 10), -3), (1, None, 9), (2, D(2023, 4, 2), 1), (3, D(2023, 1, 1), None)]
    got = {tuple(r) for r in customers.usage_spells(conversations(spark, rows)).collect()}
    assert got == {(1, 1, D(2023, 1, 1), D(2023, 1, 31), 2, 8, True), (1, 2, D(2023, 3, 3), D(2023, 3, 3), 1, 4, False),
                   (2, 1, D(2023, 4, 2), D(2023, 4, 2), 1, 1, False)}


def test_revenue_movements(spark):
    """b pauses in February; all pause in April; nobody is lost after the last month."""
    rows = [("1", "a", D(2023, 1, 5), "10"), ("2", "a", D(2023, 2, 1), "4"), ("3", "a", D(2023, 2, 28), "6"),
            ("4", "a", D(2023, 3, 1), "-1"), ("5", "b", D(2023, 1, 31), "7"), ("6", "b", D(2023, 3, 31), "8"),
            ("7", "c", D(2023, 5, 1), "0"), ("8", "b", D(2023, 5, 2), "1")]
    got = {(r.month.month, r.movement): (r.customers, r.revenue_change)
           for r in customers.revenue_movements(invoices(spark, rows)).collect()}
    assert got == {(1, "new"): (2, 17), (2, "unchanged"): (1, 0), (2, "lost"): (1, -7), (3, "shrunk"): (1, -11),
                   (3, "returned"): (1, 8), (4, "lost"): (2, -7), (5, "new"): (1, 0), (5, "returned"): (1, 1)}


def test_usage_billing_gaps(spark):
    """Company 3 is both used and billed; March has no conversations, so it is not compared."""
    company = spark.createDataFrame([(i, f"c{i}", None, None) for i in (1, 2, 3, 4)], COMPANY)
    links = spark.createDataFrame([(1, 1, "x"), (1, 1, "x"), (2, 2, "y"), (3, 2, "x"), (9, 2, None), (4, None, None)],
                                  COMPANY_IDENTIFIERS)
    used = conversations(spark, [(2, D(2023, 1, 1), 3), (2, D(2023, 1, 9), 2, False), (1, D(2023, 1, 9), None)])
    billed = invoices(spark, [("1", "x", D(2023, 1, 3), "5"), ("1", "x", D(2023, 1, 3), "5"), ("2", "y", D(2023, 1, 3), "-2"),
                              ("3", "x", D(2023, 3, 3), "5")])
    got = {tuple(r) for r in customers.usage_billing_gaps(company, links, used, billed).collect()}
    assert got == {(D(2023, 1, 1), 1, "c1", "unused", 0, Decimal(5)), (D(2023, 1, 1), 2, "c2", "unbilled", 5, Decimal(-2))}


def test_company_monthly_facts(spark):
    """Months run from the close date or first fact to May; company 1 is entered twice, 3 closes after May, 2 has nothing."""
    closes = [(1, D(2023, 2, 9)), (1, None), (2, None), (3, D(2023, 6, 1)), (4, D(2023, 4, 30)), (5, D(2023, 2, 1)), (None, D(2023, 5, 5))]
    company = spark.createDataFrame([(i, None, None, day) for i, day in closes], COMPANY)
    links = spark.createDataFrame([(1, 7, "x"), (1, 7, "x"), (1, 8, None), (5, 7, None), (9, 8, "x"), (None, 7, "x")], COMPANY_IDENTIFIERS)
    used = conversations(spark, [(7, D(2023, 3, 2), 5), (8, D(2023, 3, 2), 3, False), (7, D(2023, 5, 1), 0), (7, None, 9)])
    billed = invoices(spark, [("1", "x", D(2022, 12, 5), "4"), ("1", "x", D(2022, 12, 5), "4"), ("2", None, D(2023, 1, 1), "5")])
    got = [tuple(r) for r in customers.company_monthly_facts(company, links, used, billed).collect()]
    months = [D(2022, 12, 1)] + [D(2023, m, 1) for m in range(1, 6)]
    facts = {(1, months[0]): (0, 0, 0, 4), (1, months[3]): (8, 5, 1, 0), (5, months[3]): (5, 5, 1, 0)}
    spans = [(1, months, -2), (1, months, None), (4, months[4:], 0), (5, months[2:], 0), (None, months[5:], 0)]
    want = [(i, month, None if age is None else age + k, *facts.get((i, month), (0, 0, 0, 0)))
            for i, span, age in spans for k, month in enumerate(span)]
    assert sorted(got, key=str) == sorted([(*r[:6], Decimal(r[6]).quantize(Decimal("0.01"))) for r in want], key=str)


def test_company_monthly_facts_are_computed_once(spark, data_root):
    """The bridge is read for its accounts and for its billing ids, and not again to find each company's first month."""
    t = Tables(spark, f"{data_root}/sf0.001")
    facts = customers.company_monthly_facts(t.company, t.company_identifiers, t.conversation_counts, t.billing_invoices)
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "company_identifiers" in line for line in plan.splitlines()) == 2


def test_company_lifecycle(spark):
    company = spark.createDataFrame([(1, "a", None, D(2023, 1, 1)), (2, "b", "p", None)], COMPANY)
    links = spark.createDataFrame([(1, 1, "x"), (1, 1, "x"), (1, 5, "y")], COMPANY_IDENTIFIERS)
    used = conversations(spark, [(1, D(2023, 2, 1), 350), (1, D(2023, 4, 2), 150), (1, D(2023, 5, 1), 0)])
    billed = invoices(spark, [("1", "x", D(2023, 3, 3), "5"), ("1", "x", D(2023, 3, 3), "5"), ("2", "y", None, "2")])
    got = {tuple(r) for r in customers.company_lifecycle(company, links, used, billed).collect()}
    assert got == {(1, "a", None, D(2023, 1, 1), D(2023, 4, 2), D(2023, 2, 1), D(2023, 4, 2), D(2023, 3, 3), Decimal(7)),
                   (2, "b", "p", None, None, None, None, None, Decimal(0))}


def test_distorted_activations(spark):
    """The median of 4, 4, 5 and 400 is the lower middle one, so 400 is just implausible."""
    company = spark.createDataFrame([(1, "a", "p", None), (2, "b", "p", None), (3, "c", None, None), (4, "d", "p", None)], COMPANY)
    rows = []
    for account, peak in ((1, 400), (2, 399), (3, 400), (4, 400)):
        rows += [(account, D(2023, 1, 1), 4), (account, D(2023, 1, 2), 4), (account, None, 5), (account, D(2023, 1, 3), peak)]
    rows += [(4, D(2023, 3, day), 350) for day in (5, 9)] + [(4, D(2023, 4, 1), 3)] * 9
    got = {tuple(r) for r in quality.distorted_activations(company, conversations(spark, rows)).collect()}
    assert got == {(1, "a", D(2023, 1, 3), None, 1), (4, "d", D(2023, 1, 3), None, 3)}


def test_success_rate_restatement(spark):
    """A row that arrives at 00:00 on the fourth is late."""
    accounts = spark.createDataFrame([(D(2023, 1, 1), 1, 1), (D(2023, 1, 1), 1, 10), (D(2023, 1, 1), 2, 2)],
                                     "month date, company_id long, account_id long")
    limit = dt.datetime(2023, 2, 4, tzinfo=dt.timezone.utc)
    rows = [(1, D(2023, 1, 31), 1000, True, limit - dt.timedelta(microseconds=1)), (10, D(2023, 1, 2), 500, True, limit),
            (2, D(2023, 1, 2), 1500, True, limit), (2, D(2023, 1, 2), 1, False, dt.datetime(2023, 1, 3))]
    got = success_rate.success_rate_restatement(accounts, conversations(spark, rows), Period(2023, 1, 2)).collect()
    assert [tuple(r)[1:] for r in got] == [(1, 0, 0.0, 2, 2, 100.0), (0, 0, 0.0, 0, 0, 0.0)]


def test_early_warning_sees_only_the_first_two_weeks(spark):
    """Companies that keep up their use succeed; later rows change no score."""
    old, new = D(2023, 3, 1), D(2023, 10, 1)
    rows = [(i, (old if i < 40 else new) + dt.timedelta(days=day), 400 if not day else 20 + i % 5, day > 0)
            for i in range(60) for day in range(0, 50 if i % 2 else 5)]
    company = spark.createDataFrame([(i, None, None, None) for i in range(60)], COMPANY)

    def scores(rows):
        found = early_warning.success_early_warning(company, conversations(spark, rows))
        return {r.company_id: round(r.score, 9) for r in found.collect()}

    first = scores(rows)
    assert set(first) == set(range(40, 60))
    assert min(first[i] for i in first if i % 2) > max(first[i] for i in first if not i % 2)
    assert scores(rows + [(i, new + dt.timedelta(days=14), 9999, True) for i in range(40, 60)]) == first
    assert set(scores([r for r in rows if r[0] >= 40 or r[0] % 2]).values()) == {1.0}
    assert set(scores([r for r in rows if r[0] >= 40]).values()) == {0.5}
