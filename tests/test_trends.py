"""Forecasts, level shifts, unique accounts and chance ranges against plain Python versions."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from lifecycle_analytics.operators import forecast, usage
from lifecycle_analytics.plans import cohorts, customers, reports

D = dt.date


def chain_ladder(revenue: dict, months: int) -> dict:
    """Running revenue by (cohort, age), from invoices of the first ``months`` months."""
    known = {(c, a): float(sum(revenue.get((c, c + k), 0) for k in range(a))) for c in range(1, 9) for a in range(1, 9)
             if c + a - 1 <= months}
    growth = {}
    for a in range(1, 8):
        both = [c for c in range(1, 9) if (c, a + 1) in known]
        below = sum(known[c, a] for c in both)
        growth[a] = sum(known[c, a + 1] for c in both) / below if below else 1.0
    for a in range(1, 8):
        for c in range(1, 9):
            if (c, a) in known and (c, a + 1) not in known:
                known[c, a + 1] = known[c, a] * growth[a]
    return known


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_cohort_revenue_forecast(spark, data_root, table):
    source = f"{data_root}/{table}"
    revenue = {(r.cohort_month, r.invoice_month): r.revenue or 0 for r in cohorts.cohort_revenue(spark, source).collect()}
    now, before = chain_ladder(revenue, 8), chain_ladder(revenue, 7)
    got = {(int(r.cohort[-2:]), r.age): r for r in reports.cohort_revenue_forecast(spark, source).collect()}
    assert set(got) == set(itertools.product(range(1, 9), range(1, 9)))
    for (c, a), row in got.items():
        assert row.cumulative_revenue == pytest.approx(now[c, a])
        assert row.forecast == (c + a - 1 > 8)
        assert row.backtest == (pytest.approx(before[c, a]) if c + a == 9 and 1 < c < 8 else None)


def best_cuts(values: np.ndarray) -> tuple:
    """The best of all ways to cut a short series."""
    n = len(values)
    penalty = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    options = []
    for count in range(n // 4):
        for cuts in itertools.combinations(range(4, n - 3), count):
            borders = [0, *cuts, n]
            if min(np.diff(borders)) >= 4:
                parts = [values[i:j] for i, j in zip(borders, borders[1:])]
                options.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * count, count, cuts))
    least = min(o[0] for o in options)
    return min(o[1:] for o in options if o[0] <= least + 1e-9)[1]


def test_usage_before_invoice_splits_days_of_use(spark):
    """Accounts shared by billing ids answer for each; the tasks over days stay as many as set, however small they look."""
    ids = spark.createDataFrame([(1, 10, "a"), (1, 11, "a"), (2, 10, "b"), (3, None, "c")],
                                "company_id long, account_identifier long, stripe_company_ids string")
    use = spark.createDataFrame([(10, D(2023, 1, 2), 1), (10, D(2023, 1, 5), 4), (11, D(2023, 1, 7), 2), (11, D(2023, 1, 8), 0)],
                                "account_id long, date date, total long").withColumn("successful", F.lit(True))
    sent = [("i1", "a", D(2023, 1, 9)), ("i2", "a", D(2023, 1, 7)), ("i3", "b", D(2023, 1, 9)), ("i4", "b", D(2023, 1, 2)),
            ("i5", "c", D(2023, 1, 9)), ("i6", "d", D(2023, 1, 9))]
    invoices = (spark.createDataFrame(sent, "invoice_id string, company_id string, sent_date date")
                .withColumn("amount", F.lit(1).cast("decimal(18,2)")))
    got = usage.usage_before_invoice(ids, use, invoices)
    assert {r.invoice_id: r.last_use_date for r in got.collect()} == {
        "i1": D(2023, 1, 7), "i2": D(2023, 1, 5), "i3": D(2023, 1, 5), "i4": None, "i5": None}
    plan = got._jdf.queryExecution().sparkPlan().toString()
    under_window = plan[plan.index("Window "):]
    assert "REPARTITION_BY_NUM" in under_window


def test_level_shifts_are_the_best_of_all_cuts():
    random = np.random.default_rng(3)
    found = 0
    for n in [8, 9, 12, 15, 17] * 8:
        values = np.log1p(np.repeat(random.integers(0, 200, 5), 4)[:n] + random.integers(0, 9, n))
        cuts = usage.level_shifts(values)
        assert tuple(cuts) == best_cuts(values)
        found += len(cuts)
    assert found > 10
    assert usage.level_shifts(np.ones(40)) == [] == usage.level_shifts(np.arange(7.0))


def test_level_shifts_of_many_series_take_few_steps(monkeypatch):
    """Series of all lengths are cut as each would be alone, but not one by one."""
    random = np.random.default_rng(4)
    series = [np.log1p(random.poisson(np.repeat(random.choice([0, 5, 60], 10), 8)[:n])) for n in random.integers(1, 80, 600)]
    alone = [usage.level_shifts(values) for values in series]
    steps, cut = [], usage._cut_together
    monkeypatch.setattr(usage, "_cut_together", lambda some, shortest: steps.append(len(some)) or cut(some, shortest))
    assert usage.level_shifts_of_all(series) == alone
    assert sum(map(bool, alone)) > 300 and len(steps) <= 3


def test_account_level_shifts(spark):
    start = D(2023, 1, 2)
    rows = [(1, start + dt.timedelta(weeks=w, days=3), 5 if w < 10 else 80) for w in range(20)]
    rows += [(1, start, -3), (1, start, 3), (1, None, 9), (2, start + dt.timedelta(weeks=2), 7), (3, start, 0)]
    rows += [(2, start + dt.timedelta(weeks=w), 7) for w in range(3, 20)]
    got = usage.account_level_shifts(spark.createDataFrame(rows, "account_id long, date date, total long")).collect()
    assert [tuple(r) for r in got] == [(1, start + dt.timedelta(weeks=10), 5.0, 80.0)]


def test_period_unique_accounts(spark):
    """Ranges of months over few and many accounts, each active in one month or in all."""
    rows = spark.range(120_000).select(
        F.col("id").alias("account_id"), F.lit(True).alias("successful"),
        F.explode(F.when(F.col("id") < 500, F.array(*(F.lit(D(2023, m, 5)) for m in (1, 2, 4)))).otherwise(
            F.array(F.when(F.col("id") % 3 == 0, F.lit(D(2023, 2, 1))).otherwise(F.lit(D(2023, 4, 1)))))).alias("date"))
    exact = {}
    for row in rows.groupBy(F.trunc("date", "month").alias("m")).agg(F.collect_set("account_id").alias("ids")).collect():
        exact[row.m] = set(row.ids)
    summaries = usage.monthly_registers(rows).cache()
    got = {(r.first_month, r.last_month): r.accounts for r in usage.period_unique_accounts(summaries).collect()}
    assert len(got) == 6
    for (first, last), estimate in got.items():
        assert estimate == pytest.approx(len(set().union(*(v for m, v in exact.items() if first <= m <= last))), rel=0.05)
    again = usage.monthly_registers(rows.union(rows).repartition(5)).collect()
    assert sorted(again) == sorted(summaries.collect())
