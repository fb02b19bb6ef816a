"""How accounts are used over time: who is active, when use changes for good, and use before invoices."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_analytics.functions.dates import month_start
from lifecycle_analytics.operators import activation as act
from lifecycle_analytics.operators.cohorts import company_billing_ids
from lifecycle_analytics.operators.quality import distinct_invoices
from lifecycle_analytics.operators.success_rate import bridge_accounts

SHORTEST_STRETCH = 4
EQUAL_COST = 1e-9
SERIES_AT_ONCE = 256
REGISTERS = 1 << 14


def days_of_use(conversations: DataFrame) -> DataFrame:
    """account_id and date of each day on which an account's totals sum to more than 0."""
    return act.daily_totals(conversations).where(F.col("daily_total") > 0).select("account_id", "date")


def trailing_active_accounts(conversations: DataFrame, days: int = 28) -> DataFrame:
    """Accounts in use on each day, and on any of the ``days`` days up to it.

    A day of use counts for itself and the days after it, less those that the
    account's day of use before it covers already.  So each adds an account on
    one date and takes it away on another, and running sums over these dates
    count every account once.  One row per calendar day from the first to the
    last day of use.
    """
    used = days_of_use(conversations)
    before = F.lag("date").over(Window.partitionBy("account_id").orderBy("date"))
    starts = F.greatest("date", F.date_add("before", days))
    changes = used.withColumn("before", before).select(F.inline(F.array(
        F.struct(F.col("date"), F.lit(1).alias("active"), F.lit(0).alias("change")),
        F.struct(starts.alias("date"), F.lit(0).alias("active"), F.lit(1).alias("change")),
        F.struct(F.date_add("date", days).alias("date"), F.lit(0).alias("active"), F.lit(-1).alias("change")))))
    dates = changes.groupBy("date").agg(F.sum("active").alias("active"), F.sum("change").alias("change"))
    span = used.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    # From here on there is a row for each calendar day.
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(dates, "date", "left")
            .select("date", F.coalesce("active", F.lit(0)).cast("long").alias("active_day"),
                    F.coalesce(F.sum("change").over(upto), F.lit(0)).cast("long").alias(f"active_{days}")))


def usage_before_invoice(identifiers: DataFrame, conversations: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each invoice with the last day of use before it on any account of the companies with its billing id.

    Each account is asked once for every billing id and date, and answers from
    its own days of use.  So neither a billing id with very many invoices nor a
    busy account has more rows there than the calendar has days.
    """
    links = company_billing_ids(identifiers)
    billed = (distinct_invoices(invoices).where(F.col("sent_date").isNotNull())
              .withColumnRenamed("company_id", "billing_id")
              .join(links.select("billing_id").distinct(), "billing_id", "left_semi"))
    accounts = links.join(bridge_accounts(identifiers), "company_id").select("billing_id", "account_id").distinct()
    # A given number of tasks, since dates take far more memory than their packed size tells.
    tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = (invoices.select(F.col("company_id").alias("billing_id"), F.col("sent_date").alias("date"))
             .where("billing_id is not null and date is not null").distinct()
             .repartition(tasks, "billing_id").join(accounts, "billing_id"))
    used = days_of_use(conversations.repartition(tasks, "account_id", "date")).withColumn("used", F.col("date"))
    earlier = (Window.partitionBy("account_id").orderBy(F.unix_date("date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    last = (used.unionByName(asked, allowMissingColumns=True).repartition(tasks, "account_id")
            .select("billing_id", F.col("date").alias("sent_date"), F.max("used").over(earlier).alias("last_use_date"))
            .where("billing_id is not null")
            .groupBy("billing_id", "sent_date").agg(F.max("last_use_date").alias("last_use_date")))
    return (billed.repartition(tasks, "billing_id", "sent_date").join(last, ["billing_id", "sent_date"], "left")
            .select("invoice_id", "billing_id", "sent_date", "amount", "last_use_date",
                    F.datediff("sent_date", "last_use_date").alias("days_since_use")))


def level_shifts(values: np.ndarray, shortest: int = SHORTEST_STRETCH) -> list[int]:
    """Where a series is best cut into stretches of constant level, of ``shortest`` values or more.

    The cost is the squared distance of all values from their stretch's mean,
    and a penalty for each cut that follows from how much neighbours differ.  Of
    cuts that cost the same, the fewest and then the earliest win.
    """
    return level_shifts_of_all([values], shortest)[0]


def level_shifts_of_all(series: list[np.ndarray], shortest: int = SHORTEST_STRETCH) -> list[list[int]]:
    """The :func:`level_shifts` of each series."""
    cuts: list[list[int]] = [[] for _ in series]
    long_enough = [i for i, values in enumerate(series) if len(values) >= 2 * shortest]
    # Series of similar length are cut together, since single steps over one series take mostly overhead.
    long_enough.sort(key=lambda i: len(series[i]))
    for first in range(0, len(long_enough), SERIES_AT_ONCE):
        block = long_enough[first:first + SERIES_AT_ONCE]
        for i, found in zip(block, _cut_together([series[i] for i in block], shortest)):
            cuts[i] = found
    return cuts


def _cut_together(series: list[np.ndarray], shortest: int) -> list[list[int]]:
    """The cuts of some series, which end at the same place of a matrix with a row for each."""
    lengths = [len(values) for values in series]
    n = max(lengths)
    centred, penalty = np.zeros((len(series), n)), np.empty((len(series), 1))
    for row, values in enumerate(series):
        centred[row, n - len(values):] = values - values.mean()
        penalty[row] = 3 * np.log(len(values)) * np.mean(np.diff(values) ** 2) / 2
    sums, squares = (np.pad(np.cumsum(x, 1), ((0, 0), (1, 0))) for x in (centred, centred ** 2))
    # For the values from each place on: the least cost, with how many cuts, and where the first stretch ends.
    # A cut's penalty is part of the cost behind it.
    behind, count = np.full((len(series), n + 1), np.inf), np.zeros((len(series), n + 1), int)
    end = np.zeros((len(series), n + 1), int)
    behind[:, n], count[:, n] = 0, -1
    rows, size = np.arange(len(series)), np.arange(n + 1)
    for i in range(n - shortest, -1, -1):
        j = i + shortest
        options = (squares[:, j:] - squares[:, i:i + 1] - (sums[:, j:] - sums[:, i:i + 1]) ** 2 / size[shortest:n + 1 - i]
                   + behind[:, j:])
        least = options.min(1, keepdims=True)
        end[:, i] = j + np.where(options <= least + EQUAL_COST, count[:, j:], n).argmin(1)
        behind[:, i:i + 1] = least + penalty
        count[:, i] = count[rows, end[:, i]] + 1
    found = []
    for ends, start in zip(end, (n - length for length in lengths)):
        cuts, at = [], int(ends[start])
        while at < n:
            cuts.append(at - start)
            at = int(ends[at])
        found.append(cuts)
    return found


def account_level_shifts(conversations: DataFrame) -> DataFrame:
    """The weeks in which an account's weekly volume moved to a lastingly higher or lower level.

    A series runs from an account's first week of use to the last week in which
    any account was used, in logarithms; it has a value for each calendar week,
    however busy the account is.
    """
    weekly = (conversations.where(F.col("date").isNotNull())
              .groupBy("account_id", F.trunc("date", "week").alias("week")).agg(F.sum("total").alias("volume"))
              .where("volume > 0"))
    last = weekly.agg(F.max("week")).scalar()

    def number(week):
        return F.floor(F.unix_date(week) / 7).cast("int")

    # A given number of tasks, since each series takes far more time than its size tells.
    tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    series = (weekly.repartition(tasks, "account_id").groupBy("account_id")
              .agg(F.min("week").alias("first"), F.collect_list(number(F.col("week"))).alias("weeks"),
                   F.collect_list("volume").alias("volumes"))
              .withColumn("behind", number(last) + 1))

    def shifts(batches):
        for rows in batches:
            found, series = [], []
            for weeks, volumes, behind in zip(rows["weeks"], rows["volumes"], rows["behind"]):
                volume = np.zeros(behind - weeks.min())
                volume[weeks - weeks.min()] = volumes
                series.append(volume)
            cuts = level_shifts_of_all([np.log1p(volume) for volume in series])
            for account, first, volume, own in zip(rows["account_id"], rows["first"], series, cuts):
                borders = [0, *own, len(volume)]
                means = [volume[i:j].mean() for i, j in zip(borders, borders[1:])] if own else []
                found += [(account, first + dt.timedelta(weeks=cut), before, after)
                          for cut, before, after in zip(borders[1:], means, means[1:])]
            yield pd.DataFrame(found, columns=["account_id", "shift_week", "volume_before", "volume_after"], dtype=object)

    return series.mapInPandas(shifts, "account_id long, shift_week date, volume_before double, volume_after double")


def monthly_registers(conversations: DataFrame, registers: int = REGISTERS) -> DataFrame:
    """A small summary of the accounts with successful conversations in each month (HyperLogLog).

    An account's hash chooses a register and a number that is rarely high; the
    register keeps the highest.  Repeats and the order of rows change nothing.
    One row per month with its registers above 0.
    """
    bits = registers.bit_length() - 1
    number = F.xxhash64("account_id")
    rest = F.shiftrightunsigned(number, bits)
    rank = 65 - bits - F.when(rest == 0, 0).otherwise(F.char_length(F.bin(rest)))
    return (conversations.where(F.col("successful") & F.col("date").isNotNull())
            .groupBy(month_start(F.col("date")).alias("month"), F.pmod(number, F.lit(registers)).cast("int").alias("register"))
            .agg(F.max(rank).cast("int").alias("rank"))
            .groupBy("month").agg(F.sort_array(F.collect_list(F.struct("register", "rank"))).alias("registers")))


def period_unique_accounts(summaries: DataFrame, registers: int = REGISTERS) -> DataFrame:
    """Estimated distinct accounts of every range of months, from :func:`monthly_registers` alone.

    The standard error is 1.04 divided by the square root of ``registers``.
    """
    months = sorted(row.month for row in summaries.select("month").collect())
    every = F.lit(months).cast("array<date>")
    highest = (summaries.select("month", F.inline("registers")).groupBy("register")
               .agg(F.map_from_entries(F.collect_list(F.struct("month", "rank"))).alias("ranks"))
               .select("register", "ranks", F.explode(every).alias("first_month"))
               .select("register", "ranks", "first_month", F.explode(every).alias("last_month"))
               .where("first_month <= last_month")
               .withColumn("rank", F.array_max(F.map_values(F.map_filter("ranks", lambda m, _: m.between(
                   F.col("first_month"), F.col("last_month"))))))
               .where("rank is not null"))
    sums = (highest.groupBy("first_month", "last_month")
            .agg(F.count(F.lit(1)).alias("filled"), F.sum(F.pow(F.lit(2.0), -F.col("rank"))).alias("total")))
    raw = 0.7213 / (1 + 1.079 / registers) * registers ** 2 / (F.col("total") + registers - F.col("filled"))
    few = registers * F.ln(registers / (registers - F.col("filled")))
    return sums.select("first_month", "last_month",
                       F.when((raw <= 2.5 * registers) & (F.col("filled") < registers), few).otherwise(raw).alias("accounts"))
