"""Partner insight jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifecycle_analytics.operators import activation as act
from lifecycle_analytics.operators import forecast
from lifecycle_analytics.operators import insights as ins
from lifecycle_analytics.sources.tables import Tables


def _lifecycle(t: Tables) -> DataFrame:
    return act.partner_lifecycle(t.company, t.conversation_counts)


def partner_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Per partner: companies, activated, succeeded."""
    return ins.partner_funnel(_lifecycle(Tables(spark, source)))


def activation_delay(spark: SparkSession, source: str) -> DataFrame:
    """Days from close to activation per partner company."""
    return ins.activation_delay(_lifecycle(Tables(spark, source)))


def activation_to_success_days(spark: SparkSession, source: str) -> DataFrame:
    """Days from activation to success per successful partner company."""
    return ins.activation_to_success_days(_lifecycle(Tables(spark, source)))


def monthly_activations(spark: SparkSession, source: str) -> DataFrame:
    """Partner activations and successes per calendar month."""
    return ins.monthly_activations(_lifecycle(Tables(spark, source)))


def weekly_cumulative_activations(spark: SparkSession, source: str,
                                  year: int = act.REPORT_YEAR) -> DataFrame:
    """Weekly cumulative partner activations and successes in the year."""
    return ins.weekly_cumulative_activations(_lifecycle(Tables(spark, source)), year)


def top_partners_by_successes(spark: SparkSession, source: str) -> DataFrame:
    """The ten partners with the most successful companies."""
    return ins.top_partners_by_successes(_lifecycle(Tables(spark, source)))


def activation_threshold_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Activations and successes under several activation thresholds."""
    t = Tables(spark, source)
    return ins.activation_threshold_sweep(t.company, t.conversation_counts)


def approx_monthly_active_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Approximate distinct accounts with successful rows per month."""
    return ins.approx_monthly_active_accounts(Tables(spark, source).conversation_counts)


def approx_activation_delay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and 90th percentile of days to activation per partner."""
    return ins.approx_activation_delay_quantiles(_lifecycle(Tables(spark, source)))


def revenue_by_success_status(spark: SparkSession, source: str,
                              year: int = act.REPORT_YEAR) -> DataFrame:
    """Invoiced revenue of partner companies by success status."""
    t = Tables(spark, source)
    return ins.revenue_by_success_status(_lifecycle(t), t.company_identifiers,
                                         t.billing_invoices, year)


def cohort_success_rate(spark: SparkSession, source: str) -> DataFrame:
    """Activation and success of each 2023 close-month cohort."""
    t = Tables(spark, source)
    return ins.cohort_success_rate(t.company, t.conversation_counts)


def revenue_after_success(spark: SparkSession, source: str) -> DataFrame:
    """Revenue of succeeded partner companies by month relative to success."""
    t = Tables(spark, source)
    return ins.revenue_after_success(_lifecycle(t), t.company_identifiers, t.billing_invoices)


def partner_cohort_success(spark: SparkSession, source: str) -> DataFrame:
    """Success of each partner's companies per 2023 close-month cohort."""
    return ins.partner_cohort_success(_lifecycle(Tables(spark, source)))


def time_to_success_curve(spark: SparkSession, source: str) -> DataFrame:
    """The estimated share of activated companies that succeed within each number of days."""
    t = Tables(spark, source)
    return forecast.time_to_success_curve(t.company, t.conversation_counts)
