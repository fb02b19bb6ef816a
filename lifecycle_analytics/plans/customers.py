"""Customer-history jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifecycle_analytics.operators import attribution, customers, early_warning, names, usage
from lifecycle_analytics.plans.loads import output_root
from lifecycle_analytics.sources.sinks import publish, read_published
from lifecycle_analytics.sources.tables import Tables


def usage_spells(spark: SparkSession, source: str) -> DataFrame:
    """Each account's spells of continuous use."""
    return customers.usage_spells(Tables(spark, source).conversation_counts)


def usage_billing_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Companies invoiced in a month without use, or using the product without an invoice."""
    t = Tables(spark, source)
    return customers.usage_billing_gaps(t.company, t.company_identifiers, t.conversation_counts,
                                        t.billing_invoices)


def success_early_warning(spark: SparkSession, source: str) -> DataFrame:
    """Newly activated companies with their chance of still reaching success."""
    t = Tables(spark, source)
    return early_warning.success_early_warning(t.company, t.conversation_counts)


def trailing_active_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Accounts in use per day and over the 28 days up to it."""
    return usage.trailing_active_accounts(Tables(spark, source).conversation_counts)


def usage_before_invoice(spark: SparkSession, source: str) -> DataFrame:
    """Each invoice with the customer's last day of use before it."""
    t = Tables(spark, source)
    return usage.usage_before_invoice(t.company_identifiers, t.conversation_counts, t.billing_invoices)


def account_level_shifts(spark: SparkSession, source: str) -> DataFrame:
    """Weeks in which an account's use moved to another level for good."""
    return usage.account_level_shifts(Tables(spark, source).conversation_counts)


def period_unique_accounts(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Estimated distinct accounts of every range of months, from the monthly summaries that it publishes."""
    root = output_root(spark, "period_unique_accounts", output)
    publish(usage.monthly_registers(Tables(spark, source).conversation_counts), f"{root}/summaries")
    return usage.period_unique_accounts(read_published(spark, f"{root}/summaries"))


def similar_company_names(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of company names one typing error apart."""
    return names.similar_company_names(Tables(spark, source).company)


def shared_billing_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Revenue per company, with shared billing ids divided among their companies by use."""
    t = Tables(spark, source)
    return attribution.shared_billing_attribution(t.company_identifiers, t.conversation_counts, t.billing_invoices)
