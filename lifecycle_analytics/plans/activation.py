"""Activation-and-success jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecycle_analytics.operators import activation as act
from lifecycle_analytics.sources.tables import Tables


def daily_totals(spark: SparkSession, source: str) -> DataFrame:
    """Conversation volume per account and day."""
    return act.daily_totals(Tables(spark, source).conversation_counts)


def rolling_totals(spark: SparkSession, source: str, days: int = act.ACTIVATION_DAYS) -> DataFrame:
    """Trailing three-calendar-day volume per account on each day with rows."""
    return act.rolling_totals(daily_totals(spark, source), days)


def first_activation(spark: SparkSession, source: str,
                     threshold: int = act.ACTIVATION_THRESHOLD) -> DataFrame:
    """First day each account's trailing volume reaches the threshold."""
    return act.first_activation(rolling_totals(spark, source), threshold)


def partner_activations(spark: SparkSession, source: str) -> DataFrame:
    """Every partner company with its activation date."""
    return (lifecycle(spark, source)
            .select("company_id", "company_name", "activation_date"))


def lifecycle(spark: SparkSession, source: str) -> DataFrame:
    """Activation and success dates of every partner company."""
    t = Tables(spark, source)
    return act.partner_lifecycle(t.company, t.conversation_counts)


def post_activation_cumulative(spark: SparkSession, source: str) -> DataFrame:
    """Running successful volume of activated partner companies over the horizon."""
    t = Tables(spark, source)
    marked = act.milestone_days(act.partner_days(t.company, t.conversation_counts))
    return (marked.where(F.col("counted"))
            .select(F.col("account_id").alias("company_id"), "date", "cum_total"))


def success_dates(spark: SparkSession, source: str) -> DataFrame:
    """Success date and peak post-activation volume of every partner company."""
    return lifecycle(spark, source).select("company_id", "success_date", "cum_total")


def shift_success_dates(spark: SparkSession, source: str) -> DataFrame:
    """Success dates moved by the per-company offsets table."""
    t = Tables(spark, source)
    return act.shift_success_dates(success_dates(spark, source), t.success_offsets)


def positional_success_offsets(spark: SparkSession, source: str) -> DataFrame:
    """Success dates shifted by a fixed list of offsets, taken by position."""
    return act.positional_success_offsets(success_dates(spark, source),
                                          act.partner_companies(Tables(spark, source).company))


def successful_companies(spark: SparkSession, source: str) -> DataFrame:
    """Partner companies that reached the success threshold."""
    return act.successful_companies(success_dates(spark, source))


def weekly_cumulative_successes(spark: SparkSession, source: str,
                                year: int = act.REPORT_YEAR) -> DataFrame:
    """Weekly cumulative count of partner successes in the year."""
    return act.weekly_cumulative_successes(success_dates(spark, source), year)
