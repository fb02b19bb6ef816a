"""Hot keys (an account, a billing id) holding a third of all rows: exact results, reduced first."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from lifecycle_analytics import schemas
from lifecycle_analytics.operators import activation as act

DAY0 = dt.date(2023, 1, 1)


def _rows(seed=7, n=6000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        account = 1 if i % 3 == 0 else rng.randrange(2, 60)
        day = DAY0 + dt.timedelta(days=rng.randrange(0, 120))
        total = rng.choice([None, -5, 0] + list(range(1, 40)))
        ok = rng.choice([True, False, None])
        rows.append((account, day if rng.random() > 0.01 else None, total, ok))
    return rows


def brute_force(rows, threshold=350, success=500, horizon=60):
    daily, succ = defaultdict(list), defaultdict(list)
    for a, d, t, s in rows:
        if d is None:
            continue
        daily[(a, d)].append(t)
        if s is True:
            succ[(a, d)].append(t)
    total = {k: (sum(v for v in vs if v is not None) if any(v is not None for v in vs) else None)
             for k, vs in daily.items()}
    result = {}
    for a in {k[0] for k in total}:
        days = sorted(d for (b, d) in total if b == a)
        activation = None
        for d in days:
            if total[(a, d)] is None:
                continue
            window = [total.get((a, d - dt.timedelta(days=k))) for k in range(3)]
            if sum(v for v in window if v is not None) >= threshold:
                activation = d
                break
        success_day, peak, running, seen = None, None, 0, False
        if activation is not None:
            for d in sorted(d for (b, d) in succ if b == a):
                if activation <= d <= activation + dt.timedelta(days=horizon):
                    vals = [v for v in succ[(a, d)] if v is not None]
                    if vals:
                        running += sum(vals)
                        seen = True
                    if seen:
                        peak = running if peak is None else max(peak, running)
                        if success_day is None and running >= success:
                            success_day = d
        result[a] = (activation, success_day, peak if success_day else None)
    return result


@pytest.fixture(scope="module")
def skewed(spark):
    rows = _rows()
    data = [(a, d, t, s, "chat", dt.datetime(2024, 1, 1)) for a, d, t, s in rows]
    return rows, spark.createDataFrame(data, schemas.CONVERSATION_COUNTS).repartition(8)


def test_hot_account_results_are_exact(skewed):
    rows, frame = skewed
    got = {r.account_id: (r.activation_date, r.success_date, r.cum_total)
           for r in act.account_milestones(act.account_days(frame)).collect()}
    assert got == brute_force(rows)


def test_thresholds_share_one_sort_of_the_days(skewed):
    rows, frame = skewed
    milestones = act.account_milestones(act.account_days(frame), (200, 350, 750))
    got = {(r.account_id, r.threshold): (r.activation_date, r.success_date, r.cum_total) for r in milestones.collect()}
    assert got == {(account, t): found for t in (200, 350, 750) for account, found in brute_force(rows, t).items()}
    plan = act.account_milestones(act.account_days(frame), (200, 350, 750))._jdf.queryExecution().executedPlan().toString()
    assert sum("- Sort [" in line for line in plan.splitlines()) == 1


def test_daily_totals_aggregate_before_the_shuffle(skewed):
    _, frame = skewed
    plan = act.daily_totals(frame)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("partial_sum" in line for line in lines[exchange + 1:])


def test_billing_lag_with_a_billing_id_shared_by_a_third_of_companies(spark):
    """Brute force over every (company, invoice) pair equals the month-spine plan."""
    from decimal import Decimal

    from lifecycle_analytics.functions.dates import Period
    from lifecycle_analytics.operators import cohorts as co

    rng = random.Random(11)
    companies, bridge, invoices = [], [], []
    for c in range(1, 301):
        close = DAY0 + dt.timedelta(days=rng.randrange(-20, 260))
        companies.append((c, f"c{c}", None, close if rng.random() > 0.02 else None))
        billing = "hot" if c % 3 == 0 else f"b{rng.randrange(1, 80)}"
        bridge.append((c, c, billing))
        if rng.random() < 0.2:
            bridge.append((c, None, f"b{rng.randrange(1, 80)}"))
    for i in range(3000):
        billing = "hot" if i % 3 == 0 else f"b{rng.randrange(1, 90)}"
        day = DAY0 + dt.timedelta(days=rng.randrange(-60, 500))
        invoices.append((f"i{i}", billing, day if rng.random() > 0.01 else None, Decimal("1.00")))
    period = Period(2023, 1, 8)
    got = {r.company_id: r.first_invoice_date for r in co.first_invoice_after_close(
        spark.createDataFrame(companies, schemas.COMPANY),
        spark.createDataFrame(bridge, schemas.COMPANY_IDENTIFIERS),
        spark.createDataFrame(invoices, schemas.BILLING_INVOICES), period).collect()}
    ids = defaultdict(set)
    for c, _, b in bridge:
        ids[c].add(b)
    want = {}
    for c, _, _, close in companies:
        if close is None or not period.start <= close <= period.end:
            continue
        days = [d for _, b, d, _ in invoices if b in ids[c] and d is not None and d >= close]
        want[c] = min(days) if days else None
    assert got == want


def test_retention_with_a_billing_id_shared_by_a_third_of_companies(spark):
    """Distinct invoiced companies per cohort and age equal a brute-force count."""
    from decimal import Decimal

    from lifecycle_analytics.functions.dates import Period
    from lifecycle_analytics.operators import cohorts as co

    rng = random.Random(5)
    companies = [(c, f"c{c}", None, DAY0 + dt.timedelta(days=rng.randrange(0, 243)))
                 for c in range(1, 241)]
    bridge = [(c, None, "hot" if c % 3 == 0 else f"b{rng.randrange(1, 60)}")
              for c, *_ in companies] + [(7, None, "hot"), (7, None, "hot")]
    invoices = [(f"i{i}", "hot" if i % 3 == 0 else f"b{rng.randrange(1, 70)}",
                 DAY0 + dt.timedelta(days=rng.randrange(0, 300)), Decimal("2.50"))
                for i in range(2000)]
    period = Period(2023, 1, 8)
    cohorts = co.close_cohorts(spark.createDataFrame(companies, schemas.COMPANY), period)
    got = {(r.cohort_month, r.month_index): (r.cohort_companies, r.invoiced_companies)
           for r in co.cohort_retention(
               cohorts, spark.createDataFrame(bridge, schemas.COMPANY_IDENTIFIERS),
               spark.createDataFrame(invoices, schemas.BILLING_INVOICES), period).collect()}
    billed = defaultdict(set)
    for _, b, day, _ in invoices:
        if period.start <= day <= period.end:
            billed[b].add(day.month)
    ids = defaultdict(set)
    for c, _, b in bridge:
        ids[c].add(b)
    members = defaultdict(set)
    for c, _, _, close in companies:
        members[close.month].add(c)
    want = {}
    for month, cs in members.items():
        for age in range(1, period.last_month - month + 2):
            n = sum(any(month + age - 1 in billed[b] for b in ids[c]) for c in cs)
            want[(month, age)] = (len(cs), n)
    assert got == want


def test_usage_retention_with_an_account_holding_a_third_of_rows(spark):
    """Companies active per cohort and age equal a brute-force count over raw rows."""
    from lifecycle_analytics.functions.dates import Period
    from lifecycle_analytics.operators import cohorts as co

    rng = random.Random(3)
    companies = [(c, f"c{c}", None, DAY0 + dt.timedelta(days=rng.randrange(0, 243)))
                 for c in range(1, 121)]
    bridge = [(c, 1 if c % 4 == 0 else rng.randrange(2, 90), None) for c, *_ in companies]
    t = dt.datetime(2024, 1, 1)
    rows = [(1 if i % 3 == 0 else rng.randrange(2, 100),
             DAY0 + dt.timedelta(days=rng.randrange(-10, 260)),
             rng.choice([None, -3, 0, 1, 5]), True, "web", t) for i in range(4000)]
    period = Period(2023, 1, 8)
    cohorts = co.close_cohorts(spark.createDataFrame(companies, schemas.COMPANY), period)
    got = {(r.cohort_month, r.month_index): (r.cohort_companies, r.active_companies)
           for r in co.cohort_usage_retention(
               cohorts, spark.createDataFrame(bridge, schemas.COMPANY_IDENTIFIERS),
               spark.createDataFrame(rows, schemas.CONVERSATION_COUNTS), period).collect()}
    used = defaultdict(set)
    for a, day, total, *_ in rows:
        if total is not None and total > 0 and period.start <= day <= period.end:
            used[a].add(day.month)
    accounts = defaultdict(set)
    for c, a, _ in bridge:
        accounts[c].add(a)
    members = defaultdict(set)
    for c, _, _, close in companies:
        members[close.month].add(c)
    want = {}
    for month, cs in members.items():
        for age in range(1, period.last_month - month + 2):
            n = sum(any(month + age - 1 in used[a] for a in accounts[c]) for c in cs)
            want[(month, age)] = (len(cs), n)
    assert got == want
