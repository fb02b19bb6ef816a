"""Splitting a table into usable rows and quarantined rows with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_reason(rules: list[tuple[str, Column]]) -> Column:
    """The first failing rule's name, or null when every rule passes.

    ``rules`` pairs a reason with a condition that is true for a bad row.
    """
    expr = F.lit(None).cast("string")
    for reason, bad in reversed(rules):
        expr = F.when(bad, F.lit(reason)).otherwise(expr)
    return expr


def split_rows(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with a ``reason`` column).

    Both sides are plain predicates on the columns, so the clean side's
    null checks are pushed into the scan and the quarantine side can skip
    row groups whose statistics show no nulls.
    """
    any_bad = F.lit(False)
    for _, bad in rules:
        any_bad = any_bad | F.coalesce(bad, F.lit(False))
    clean = df.where(~any_bad)
    bad = df.where(any_bad).withColumn("reason", null_reason(rules))
    return clean, bad


def required_rules(columns) -> list[tuple[str, Column]]:
    """One rule per column that must not be null."""
    return [(f"null_{c}", F.col(c).isNull()) for c in columns]
