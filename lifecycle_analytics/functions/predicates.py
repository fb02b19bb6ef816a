"""Row predicates used across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_partner(column: str = "associated_partner") -> Column:
    """A partner-sourced company: the partner code is neither null nor empty.

    A value of only spaces counts as a partner; nothing is trimmed or folded.
    """
    c = F.col(column)
    return c.isNotNull() & (c != F.lit(""))
