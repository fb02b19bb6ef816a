"""Properties of the activation search on small generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lifecycle_analytics import schemas
from lifecycle_analytics.operators import activation as act

DAY0 = dt.date(2023, 1, 1)
ROW = st.tuples(st.integers(1, 3), st.integers(0, 40), st.integers(0, 400), st.booleans())


def _frame(spark, rows):
    data = [(a, DAY0 + dt.timedelta(days=d), t, s, "chat", dt.datetime(2024, 1, 1))
            for a, d, t, s in rows]
    return spark.createDataFrame(data, schemas.CONVERSATION_COUNTS)


def _activation(spark, rows, threshold=350):
    daily = act.daily_totals(_frame(spark, rows))
    return {r.account_id: r.activation_date
            for r in act.first_activation(act.rolling_totals(daily), threshold).collect()}


SLOW = settings(max_examples=6, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(ROW, min_size=1, max_size=25))
def test_splitting_a_row_changes_nothing(spark, rows):
    split = []
    for a, d, t, s in rows:
        split += [(a, d, t // 2, s), (a, d, t - t // 2, s)]
    assert _activation(spark, rows) == _activation(spark, split)


@SLOW
@given(st.lists(ROW, min_size=1, max_size=25))
def test_higher_threshold_never_activates_earlier(spark, rows):
    low, high = _activation(spark, rows, 300), _activation(spark, rows, 600)
    assert set(high) <= set(low)
    assert all(high[a] >= low[a] for a in high)


@SLOW
@given(st.lists(ROW, min_size=1, max_size=25))
def test_row_order_and_partitioning_do_not_matter(spark, rows):
    shuffled = list(reversed(rows))
    frame = _frame(spark, shuffled).repartition(5)
    got = {r.account_id: r.activation_date for r in act.first_activation(
        act.rolling_totals(act.daily_totals(frame))).collect()}
    assert got == _activation(spark, rows)
