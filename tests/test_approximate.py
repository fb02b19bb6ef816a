"""Approximate queries stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from lifecycle_analytics.operators import activation as act
from lifecycle_analytics.operators import insights
from lifecycle_analytics.sources.tables import Tables


def test_monthly_active_accounts_within_five_percent(spark, data_root):
    conv = Tables(spark, f"{data_root}/sf0.01").conversation_counts
    approx = {r.month: r.accounts for r in insights.approx_monthly_active_accounts(conv).collect()}
    exact = {r.month: r.n for r in conv.where(F.col("successful") & F.col("date").isNotNull())
             .groupBy(F.trunc("date", "month").alias("month"))
             .agg(F.count_distinct("account_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_repeated_rows_never_change_the_estimate(spark, data_root):
    conv = Tables(spark, f"{data_root}/sf0.001").conversation_counts
    once = sorted(insights.approx_monthly_active_accounts(conv).collect())
    twice = sorted(insights.approx_monthly_active_accounts(conv.union(conv)).collect())
    assert once == twice


def test_delay_quantiles_are_values_near_the_exact_rank(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    life = act.partner_lifecycle(t.company, t.conversation_counts)
    delays = insights.activation_delay(life)
    values = {}
    for r in delays.select("associated_partner", "days_to_activation").collect():
        values.setdefault(r.associated_partner, []).append(r.days_to_activation)
    for r in insights.approx_activation_delay_quantiles(life).collect():
        vals = sorted(values[r.associated_partner])
        n = len(vals)
        assert r.companies == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            assert got in vals
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            target = q * n
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n) + 1
