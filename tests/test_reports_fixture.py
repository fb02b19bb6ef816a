"""Exact results on the hand-made fixture, one test per boundary rule."""

import datetime as dt
from decimal import Decimal

import pytest

from lifecycle_analytics import schemas
from lifecycle_analytics.functions.dates import Period
from lifecycle_analytics.operators import activation as act
from lifecycle_analytics.operators import cohorts as co
from lifecycle_analytics.operators import success_rate as sr
from tests import fixture_data as fx

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def t(spark):
    return fx.tables(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_rolling_total_is_calendar_frame(t):
    daily = act.daily_totals(t["conversation_counts"])
    rolling = {(r.account_id, r.date): r.rolling_total
               for r in act.rolling_totals(daily).collect()}
    assert [rolling[(1, D(x))] for x in ("2023-01-01", "2023-01-02", "2023-01-03",
                                          "2023-01-09", "2023-01-20")] == [100, 200, 350, 400, 900]
    assert [rolling[(2, D(x))] for x in ("2023-01-01", "2023-01-04", "2023-01-06",
                                          "2023-03-07", "2023-03-08")] == [200, 200, 350, 500, 1499]


def test_null_day_has_null_rolling_total_but_adds_nothing(spark):
    conv = spark.createDataFrame(
        [(9, D("2023-01-01"), 400, True, None, dt.datetime(2023, 1, 2)),
         (9, D("2023-01-02"), None, True, None, dt.datetime(2023, 1, 3)),
         (9, D("2023-01-03"), 1, True, None, dt.datetime(2023, 1, 4))],
        schemas.CONVERSATION_COUNTS)
    got = rows(act.rolling_totals(act.daily_totals(conv)), "date", "rolling_total")
    assert [v for _, v in got] == [400, None, 401]


def test_activation_and_success(t):
    life = act.partner_lifecycle(t["company"], t["conversation_counts"])
    assert rows(life, "company_id", "activation_date", "success_date", "cum_total") == [
        (1, D("2023-01-03"), D("2023-01-09"), 1400),
        (2, D("2023-01-06"), D("2023-03-07"), 500),
        (3, None, None, None),
        (4, D("2023-02-10"), None, None),
        (7, D("2023-12-27"), D("2023-12-27"), 600),
    ]
    assert sorted(r.company_id for r in act.successful_companies(life).collect()) == [1, 2, 7]


def test_weekly_series_runs_tuesday_to_monday_and_fills_gaps(t):
    life = act.partner_lifecycle(t["company"], t["conversation_counts"])
    weeks = act.weekly_cumulative_successes(life).orderBy("week_end").collect()
    assert len(weeks) == 52
    assert weeks[0].week_end == D("2023-01-09") and weeks[-1].week_end == D("2024-01-01")
    ones = [w.week_end for w in weeks if w.new_companies == 1]
    assert ones == [D("2023-01-09"), D("2023-03-13"), D("2024-01-01")]
    assert sum(w.new_companies for w in weeks) == 3 and weeks[-1].cumulative_companies == 3


def test_offsets_shift_then_year_filter(spark, t):
    life = act.partner_lifecycle(t["company"], t["conversation_counts"])
    offsets = spark.createDataFrame([(1, -9), (4, 5)], schemas.SUCCESS_OFFSETS)
    shifted = act.shift_success_dates(life, offsets)
    got = dict(rows(shifted, "company_id", "success_date"))
    assert got[1] == D("2022-12-31") and got[4] is None and got[2] == D("2023-03-07")
    weeks = act.weekly_cumulative_successes(shifted).orderBy("week_end").collect()
    assert len(weeks) == 43 and weeks[0].week_end == D("2023-03-13")


def test_repeated_offset_keys_never_multiply_rows(spark, t):
    life = act.partner_lifecycle(t["company"], t["conversation_counts"])
    offsets = spark.createDataFrame([(1, 2), (1, 3), (1, None), (99, 4)], schemas.SUCCESS_OFFSETS)
    shifted = act.shift_success_dates(life, offsets)
    assert shifted.count() == life.count()
    assert dict(rows(shifted, "company_id", "success_date"))[1] == D("2023-01-14")


def test_positional_offsets_by_company_order(t):
    life = act.partner_lifecycle(t["company"], t["conversation_counts"])
    got = rows(act.positional_success_offsets(life, life), "company_id", "position", "offset_days")
    assert got == [(1, 1, 0), (2, 2, -25), (3, 3, 65), (4, 4, 165), (7, None, 0)]


def _company_totals(t, combine="sum"):
    accounts = sr.company_accounts(sr.recently_closed(t["company"]), t["company_identifiers"])
    totals = sr.monthly_account_successes(t["conversation_counts"])
    return sr.monthly_company_successes(accounts, totals, combine)


@pytest.mark.parametrize("combine,expected", [
    ("sum", [(1, 2, 2, 100.0), (2, 1, 0, 0.0), (3, 1, 1, 100.0)]),
    ("last", [(1, 2, 1, 50.0), (2, 1, 0, 0.0), (3, 1, 1, 100.0)]),
])
def test_monthly_success_rate(t, combine, expected):
    rate = sr.monthly_success_rate(_company_totals(t, combine)).orderBy("month").collect()
    assert len(rate) == 8
    assert [(r.month.month, r.active_companies, r.successful_companies, r.success_pct)
            for r in rate[:3]] == expected
    assert all(r.active_companies == 0 and r.success_pct == 0.0 for r in rate[3:])
    assert rate[0].month_name == "January" and rate[7].month_name == "August"


def test_recently_closed_reaches_back_a_month(t):
    got = rows(sr.recently_closed(t["company"]), "month", "company_id")
    jan = [c for m, c in got if m == D("2023-01-01")]
    feb = [c for m, c in got if m == D("2023-02-01")]
    assert jan == [1, 2, 3] and feb == [2, 3, 4, 5]


def test_adjustments_touch_existing_rows_only(spark, t):
    adjustments = spark.createDataFrame(
        [(D("2023-02-01"), 4, 1001), (D("2023-01-01"), 3, 5000)], schemas.MONTHLY_ADJUSTMENTS)
    totals = _company_totals(t)
    adjusted = sr.adjust_monthly_totals(totals, adjustments)
    assert adjusted.count() == totals.count()
    rate = sr.monthly_success_rate(adjusted).orderBy("month").collect()
    assert rate[1].success_pct == 100.0 and rate[0].success_pct == 100.0
    assert rate[0].active_companies == 2


def test_rate_is_unrounded(spark):
    totals = spark.createDataFrame(
        [(D("2023-01-01"), i, 2000 if i == 0 else 10) for i in range(32)],
        "month date, company_id bigint, successful_total bigint")
    jan = sr.monthly_success_rate(totals).orderBy("month").first()
    assert jan.success_pct == 3.125


def test_zero_or_null_total_is_active_not_successful(spark):
    totals = spark.createDataFrame(
        [(D("2023-01-01"), 1, 0), (D("2023-01-01"), 2, None)],
        "month date, company_id bigint, successful_total bigint")
    jan = sr.monthly_success_rate(totals).orderBy("month").first()
    assert (jan.active_companies, jan.successful_companies) == (2, 0)


def _revenue(t, dedupe=False):
    ids = co.cohort_billing_ids(co.close_cohorts(t["company"]), t["company_identifiers"], dedupe)
    return co.cohort_revenue(co.billing_monthly_revenue(ids, t["billing_invoices"]))


@pytest.mark.parametrize("dedupe,first", [(False, Decimal("250.25")), (True, Decimal("150.25"))])
def test_cohort_revenue(t, dedupe, first):
    assert rows(_revenue(t, dedupe), "cohort", "invoice_month", "revenue") == [
        ("2023-01", 1, first), ("2023-01", 3, Decimal("50.00")), ("2023-02", 8, Decimal("40.00"))]


def test_cohort_grid_and_matrices(t):
    revenue = _revenue(t)
    by_age = co.cohort_revenue_by_age(revenue)
    assert by_age.count() == 64
    assert rows(by_age.where("revenue is not null"), "cohort", "month_index") == [
        ("2023-01", 1), ("2023-01", 3), ("2023-02", 7)]
    wide = {r.cohort: r for r in co.cohort_matrix(revenue).collect()}
    assert sorted(wide) == ["2023-01", "2023-02"]
    assert wide["2023-01"].m1 == Decimal("250.25") and wide["2023-01"].m2 is None
    assert wide["2023-02"].m8 == Decimal("40.00")
    cumulative = rows(co.cohort_cumulative_revenue(revenue), "cohort_month", "invoice_month",
                      "cumulative_revenue")
    assert cumulative[:3] == [(1, 1, Decimal("250.25")), (1, 2, Decimal("250.25")),
                              (1, 3, Decimal("300.25"))]
    assert cumulative[-1] == (2, 8, Decimal("40.00")) and len(cumulative) == 15


def test_pivot_averages_repeated_cells(spark):
    long = spark.createDataFrame([("x", 1, Decimal("10")), ("x", 1, Decimal("20"))],
                                 "cohort string, invoice_month int, revenue decimal(18,2)")
    assert co.cohort_matrix(long).first().m1 == Decimal("15.00")


def test_empty_inputs_give_empty_or_zero_results(spark, t):
    empty = {k: spark.createDataFrame([], v.schema) for k, v in t.items()}
    life = act.partner_lifecycle(empty["company"], empty["conversation_counts"])
    assert life.count() == 0 and act.weekly_cumulative_successes(life).count() == 0
    rate = sr.monthly_success_rate(_company_totals(empty)).collect()
    assert len(rate) == 8 and all(r.success_pct == 0.0 for r in rate)
    grid = co.cohort_revenue_by_age(_revenue(empty), Period())
    assert grid.count() == 64 and grid.where("revenue is not null").count() == 0


def test_same_day_correction_is_summed_before_the_running_total(spark):
    conv = spark.createDataFrame(
        [(8, D("2023-01-01"), 600, True, None, dt.datetime(2023, 1, 2)),
         (8, D("2023-01-01"), -200, True, None, dt.datetime(2023, 1, 2))],
        schemas.CONVERSATION_COUNTS)
    company = spark.createDataFrame([(8, "Hazel", "p9", D("2023-01-01"))], schemas.COMPANY)
    life = act.partner_lifecycle(company, conv).first()
    assert life.activation_date == D("2023-01-01")
    assert life.success_date is None and life.cum_total is None


def test_repeated_bridge_row_changes_nothing(spark, t):
    doubled = t["company_identifiers"].union(t["company_identifiers"])
    accounts = sr.company_accounts(sr.recently_closed(t["company"]), doubled)
    totals = sr.monthly_account_successes(t["conversation_counts"])
    again = sr.monthly_success_rate(sr.monthly_company_successes(accounts, totals)).collect()
    assert again == sr.monthly_success_rate(_company_totals(t)).collect()
