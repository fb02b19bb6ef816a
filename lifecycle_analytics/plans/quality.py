"""Data-quality jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifecycle_analytics.operators import linking
from lifecycle_analytics.operators import quality as q
from lifecycle_analytics.sources.tables import Tables


def unmapped_closed_companies(spark: SparkSession, source: str) -> DataFrame:
    """Closed companies with no account or billing link."""
    t = Tables(spark, source)
    return q.unmapped_closed_companies(t.company, t.company_identifiers)


def orphan_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Invoices whose billing id matches no company link."""
    t = Tables(spark, source)
    return q.orphan_invoices(t.billing_invoices, t.company_identifiers)


def shared_billing_ids(spark: SparkSession, source: str) -> DataFrame:
    """Billing ids linked to more than one company."""
    return q.shared_billing_ids(Tables(spark, source).company_identifiers)


def duplicate_conversation_rows(spark: SparkSession, source: str) -> DataFrame:
    """Conversation rows delivered more than once."""
    return q.duplicate_conversation_rows(Tables(spark, source).conversation_counts)


def late_conversation_rows(spark: SparkSession, source: str) -> DataFrame:
    """Late arrivals per conversation day."""
    return q.late_conversation_rows(Tables(spark, source).conversation_counts)


def unknown_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Accounts with conversations that belong to no known company."""
    t = Tables(spark, source)
    return q.unknown_accounts(t.conversation_counts, t.company, t.company_identifiers)


def monthly_invoiced_totals(spark: SparkSession, source: str) -> DataFrame:
    """Invoiced amount, credits and invoice count per month."""
    return q.monthly_invoiced_totals(Tables(spark, source).billing_invoices)


def billing_linked_company_groups(spark: SparkSession, source: str) -> DataFrame:
    """Companies grouped by shared billing ids or accounts."""
    return linking.billing_linked_company_groups(Tables(spark, source).company_identifiers)


def distorted_activations(spark: SparkSession, source: str) -> DataFrame:
    """Partner companies whose activation rests on an implausible count."""
    t = Tables(spark, source)
    return q.distorted_activations(t.company, t.conversation_counts)
