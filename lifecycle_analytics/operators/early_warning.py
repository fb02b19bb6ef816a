"""The chance of success of companies that activated two weeks ago.

A logistic regression (Spark ML) learns from companies that activated early
enough for their outcome to be known.  It sees only what is known on the last
observed day, for the companies it learns from as for those it scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecycle_analytics.operators import activation as act
from lifecycle_analytics.session import work_dir

OBSERVED_DAYS = 14
LEARN_UNTIL = dt.date(2023, 6, 30)
SCORE_FROM = dt.date(2023, 9, 1)


def early_usage(company: DataFrame, conversations: DataFrame,
                observed_days: int = OBSERVED_DAYS) -> DataFrame:
    """Activated companies without success in their first ``observed_days`` days, and their use in them.

    Columns: company_id, activation_date, succeeded (1.0 or 0.0) and
    ``features``: the logarithms of successful, other and earlier volume, and
    days of use, by week.
    """
    ids = company.select(F.col("id").alias("account_id"))
    days = act.milestone_days(act.account_days(conversations).join(ids, "account_id", "left_semi"))
    since = F.datediff("date", "activation_date")
    half = observed_days // 2
    parts = {"before": since < 0, "first": since.between(0, half - 1), "second": since.between(half, observed_days - 1)}
    reached = F.min(F.when(F.col("counted") & (F.col("cum_total") >= act.SUCCESS_THRESHOLD), since))

    def volume(column: str, part):
        return F.log1p(F.greatest(F.coalesce(F.sum(F.when(part, F.col(column))), F.lit(0)), F.lit(0)))

    names = {f"{kind}_{name}": volume(column, part) for name, part in parts.items()
             for kind, column in (("all", "daily_total"), ("successful", "successful_total"))}
    names |= {f"days_{name}": F.count_if(part & F.col("has_successful")).cast("double") for name, part in parts.items()}
    names["successful"] = volume("successful_total", since.between(0, observed_days - 1))
    usage = (days.where("activation_date is not null").groupBy("account_id", "activation_date")
             .agg(reached.alias("reached"), *[c.alias(n) for n, c in names.items()])
             .where(F.col("reached").isNull() | (F.col("reached") >= observed_days))
             .withColumn("succeeded", F.col("reached").isNotNull().cast("double"))
             .withColumnRenamed("account_id", "company_id"))
    return (VectorAssembler(inputCols=list(names), outputCol="features").transform(usage)
            .select("company_id", "activation_date", "succeeded", "features"))


def success_early_warning(company: DataFrame, conversations: DataFrame,
                          learn_until: dt.date = LEARN_UNTIL, score_from: dt.date = SCORE_FROM,
                          observed_days: int = OBSERVED_DAYS) -> DataFrame:
    """company_id, activation_date and score: the chance of still reaching success.

    Scores companies activated from ``score_from`` on, and learns from those
    activated up to ``learn_until``.  When these all had the same outcome,
    that outcome is the score; without any, it is 0.5.
    """
    work_dir(company.sparkSession)
    usage = early_usage(company, conversations, observed_days).checkpoint()
    known = usage.where(F.col("activation_date") <= F.lit(learn_until))
    scored = usage.where(F.col("activation_date") >= F.lit(score_from))
    low, high = known.agg(F.min("succeeded"), F.max("succeeded")).first()
    if low == high:
        return scored.select("company_id", "activation_date", F.lit(0.5 if low is None else low).alias("score"))
    model = LogisticRegression(labelCol="succeeded", regParam=0.01).fit(known)
    chance = vector_to_array("probability")[1]
    return model.transform(scored).select("company_id", "activation_date", chance.alias("score"))
