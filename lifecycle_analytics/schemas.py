"""Declared schemas of the source tables.

Tables are always read with these schemas, never with inference, so a file
whose column types drift fails loudly instead of changing results.
"""

from pyspark.sql import types as T

COMPANY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("associated_partner", T.StringType()),
    T.StructField("close_date", T.DateType()),
])

COMPANY_IDENTIFIERS = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("account_identifier", T.LongType()),
    T.StructField("stripe_company_ids", T.StringType()),
])

CONVERSATION_COUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("total", T.LongType()),
    T.StructField("successful", T.BooleanType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

BILLING_INVOICES = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("company_id", T.StringType()),
    T.StructField("sent_date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])

SUCCESS_OFFSETS = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("offset_days", T.IntegerType()),
])

MONTHLY_ADJUSTMENTS = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("delta", T.LongType()),
])

TABLES = {
    "company": COMPANY,
    "company_identifiers": COMPANY_IDENTIFIERS,
    "conversation_counts": CONVERSATION_COUNTS,
    "billing_invoices": BILLING_INVOICES,
    "success_offsets": SUCCESS_OFFSETS,
    "monthly_adjustments": MONTHLY_ADJUSTMENTS,
}

# Columns that must never be null; rows breaking this are quarantined on load.
REQUIRED = {
    "company": ("id",),
    "company_identifiers": ("company_id",),
    "conversation_counts": ("account_id", "ingested_at"),
    "billing_invoices": ("invoice_id",),
    "success_offsets": ("company_id",),
    "monthly_adjustments": ("month",),
}

# Money is summed as decimal; sums are widened to the largest precision.
MONEY = T.DecimalType(38, 2)
