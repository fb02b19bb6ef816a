"""Physical plans: no Python in the hot path, no Cartesian joins, pushdown, one scan."""

import pytest

from lifecycle_analytics.plans import activation, cohorts, insights


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", [activation.success_dates, insights.activation_threshold_sweep,
                                 insights.partner_funnel, cohorts.cohort_usage_retention])
def test_conversation_table_is_scanned_once(spark, source, job):
    plan = plan_text(job(spark, source))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("conversation_counts" in line for line in scans) == 1


@pytest.mark.parametrize("job,column", [
    (cohorts.cohort_revenue, "sent_date"),
    (cohorts.close_cohorts, "close_date"),
    (cohorts.cohort_retention, "sent_date"),
    (cohorts.cohort_usage_retention, "date"),
])
def test_date_ranges_reach_the_scan(spark, source, job, column):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = plan_text(job(spark, source))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line[line.find("PushedFilters"):] for line in plan.splitlines()
              if "FileScan" in line and "PushedFilters" in line]
    assert any(f"GreaterThanOrEqual({column}," in p and f"LessThanOrEqual({column}," in p
               for p in pushed)


def test_success_dates_and_their_shifts_come_from_one_pass(spark, data_root):
    """Rolling total, first activation and running volume: three windows, not one set for each date column."""
    from lifecycle_analytics.operators import activation as act
    from lifecycle_analytics.sources.tables import Tables

    t = Tables(spark, f"{data_root}/sf0.001")
    shifted = act.shift_success_dates(act.partner_lifecycle(t.company, t.conversation_counts), t["success_offsets"],
                                      into="shifted_success_date")
    plan = shifted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 3
