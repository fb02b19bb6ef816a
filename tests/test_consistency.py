"""Different forms of one report agree with each other on the test tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lifecycle_analytics.plans import activation, cohorts


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.01"


def _total(df, cols):
    row = df.select(*[F.sum(c).alias(c) for c in cols]).first()
    return sum((row[c] or Decimal(0)) for c in cols)


def test_cohort_revenue_forms_hold_the_same_revenue(spark, source):
    long = _total(cohorts.cohort_revenue(spark, source), ["revenue"])
    by_age = _total(cohorts.cohort_revenue_by_age(spark, source), ["revenue"])
    matrix = _total(cohorts.cohort_matrix(spark, source), [f"m{k}" for k in range(1, 9)])
    ages = _total(cohorts.cohort_age_matrix(spark, source), [f"a{k}" for k in range(1, 9)])
    billing = _total(cohorts.billing_monthly_revenue(spark, source), ["total_amount"])
    assert long == by_age == matrix == ages == billing


def test_last_weekly_total_equals_the_years_successes(spark, source):
    weekly = activation.weekly_cumulative_successes(spark, source).collect()
    successes = (activation.success_dates(spark, source)
                 .where(F.year("success_date") == 2023).count())
    assert weekly[-1].cumulative_companies == successes == sum(w.new_companies for w in weekly)
