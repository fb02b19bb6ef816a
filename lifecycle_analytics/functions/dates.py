"""Calendar expressions and the report period.

Date filters are written as ranges on the raw column (never as
``year(d) = y``) so that Spark can push them into the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """Report months ``first_month``..``last_month`` of ``year``."""

    year: int = 2023
    first_month: int = 1
    last_month: int = 8

    def __post_init__(self):
        if not 1 <= self.first_month <= self.last_month <= 12:
            raise ValueError(f"bad month range {self.first_month}..{self.last_month}")

    @property
    def start(self) -> dt.date:
        """First day of the first report month."""
        return dt.date(self.year, self.first_month, 1)

    @property
    def end(self) -> dt.date:
        """Last day of the last report month."""
        last = calendar.monthrange(self.year, self.last_month)[1]
        return dt.date(self.year, self.last_month, last)

    @property
    def last_month_start(self) -> dt.date:
        return dt.date(self.year, self.last_month, 1)

    @property
    def lookback_start(self) -> dt.date:
        """First day of the month before the first report month."""
        if self.first_month == 1:
            return dt.date(self.year - 1, 12, 1)
        return dt.date(self.year, self.first_month - 1, 1)

    @property
    def months(self) -> int:
        return self.last_month - self.first_month + 1

    def contains(self, c: Column) -> Column:
        """``c`` is a date inside the period (a pushable range test)."""
        return c.between(F.lit(self.start), F.lit(self.end))

    def month_spine(self, spark: SparkSession) -> DataFrame:
        """One row per report month: ``month`` (its first day)."""
        return spark.range(1).select(F.explode(F.sequence(
            F.lit(self.start), F.lit(self.last_month_start),
            F.expr("interval 1 month"))).alias("month"))


def month_start(c: Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(c, "month")


def month_key(c: Column) -> Column:
    """Year and month of a date as the integer ``yyyymm``; null for a null date."""
    return F.year(c) * 100 + F.month(c)


def month_key_of(day: dt.date) -> int:
    """``month_key`` of a Python date."""
    return day.year * 100 + day.month


def week_end_monday(c: Column) -> Column:
    """The Monday on or after a date: weeks run Tuesday to Monday and are
    labelled by their closing Monday."""
    return F.next_day(F.date_sub(c, 1), "Mon")


def month_name(c: Column) -> Column:
    """English month name of a date, such as January."""
    return F.date_format(c, "MMMM")


def cohort_label(year: int, month: Column) -> Column:
    """Zero-padded year-month label of a month number, such as 2023-01."""
    return F.date_format(F.make_date(F.lit(year), month, F.lit(1)), "yyyy-MM")


def year_range(year: int, c: Column) -> Column:
    """``c`` falls in calendar ``year`` (a pushable range test)."""
    return c.between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
