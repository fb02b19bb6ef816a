"""Column expressions and small helpers shared by the operators."""

from lifecycle_analytics.functions.dates import (
    Period, cohort_label, month_name, month_start, week_end_monday,
)
from lifecycle_analytics.functions.joins import broadcast_if_small
from lifecycle_analytics.functions.predicates import is_partner

__all__ = [
    "Period", "broadcast_if_small", "cohort_label", "is_partner", "month_name",
    "month_start", "week_end_monday",
]
