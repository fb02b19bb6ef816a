"""Customers over time: their whole lifecycle, spells of use, and billing against use.

Conversation rows are reduced per account and day or month, and invoices per
billing id, before they are joined with companies, so a busy account or
billing id costs a row per day or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_analytics.functions.dates import month_start
from lifecycle_analytics.operators import activation as act
from lifecycle_analytics.operators.cohorts import company_billing_ids
from lifecycle_analytics.operators.quality import distinct_invoices
from lifecycle_analytics.operators.success_rate import bridge_accounts
from lifecycle_analytics.schemas import MONEY

SPELL_GAP_DAYS = 30


def company_lifecycle(company: DataFrame, identifiers: DataFrame, conversations: DataFrame,
                      invoices: DataFrame) -> DataFrame:
    """One row per company with its milestones and all it was invoiced.

    Use, activation and success come from the account with the company's own
    id; ``last_usage_date`` is its latest day with a positive count.  Each
    distinct invoice on any of the company's billing ids counts once, dated or
    not.  A date is null where nothing qualifies; ``revenue`` is then 0.
    """
    milestones = act.account_milestones(act.account_days(conversations)).select(
        F.col("account_id").alias("company_id"), "activation_date", "success_date")
    usage = (conversations.where(F.col("total") > 0)
             .groupBy(F.col("account_id").alias("company_id"))
             .agg(F.max("date").alias("last_usage_date")))
    per_billing = (distinct_invoices(invoices).where(F.col("company_id").isNotNull())
                   .groupBy(F.col("company_id").alias("billing_id"))
                   .agg(F.min("sent_date").alias("first_sent"), F.sum("amount").alias("amount")))
    billed = (company_billing_ids(identifiers).join(per_billing, "billing_id")
              .groupBy("company_id").agg(F.min("first_sent").alias("first_invoice_date"),
                                         F.sum("amount").cast(MONEY).alias("revenue")))
    return (company.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"),
                           "associated_partner", "close_date")
            .join(usage, "company_id", "left").join(milestones, "company_id", "left")
            .join(billed, "company_id", "left")
            .select("company_id", "company_name", "associated_partner", "close_date",
                    "last_usage_date", "activation_date", "success_date", "first_invoice_date",
                    F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue")))


def usage_spells(conversations: DataFrame, gap_days: int = SPELL_GAP_DAYS) -> DataFrame:
    """Each account's spells of continuous use, numbered by date.

    A day counts when the account's totals on it sum to more than 0.  A pause
    of more than ``gap_days`` between such days starts a new spell.  ``ended``
    tells whether a spell's last day lies further back than that from the
    latest day of use of any account.
    """
    days = act.daily_totals(conversations).where(F.col("daily_total") > 0)
    by_date = Window.partitionBy("account_id").orderBy("date")
    pause = F.datediff("date", F.lag("date").over(by_date))
    latest = days.agg(F.max("date")).scalar()
    return (days.withColumn("starts", F.when(pause <= gap_days, 0).otherwise(1))
            .withColumn("spell", F.sum("starts").over(by_date).cast("int"))
            .groupBy("account_id", "spell")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("active_days"), F.sum("daily_total").alias("conversations"))
            .withColumn("ended", F.datediff(latest, F.col("last_date")) > gap_days))


def usage_billing_gaps(company: DataFrame, identifiers: DataFrame, conversations: DataFrame,
                       invoices: DataFrame) -> DataFrame:
    """Companies invoiced in a month without use (``unused``), or the reverse (``unbilled``).

    Only months in which both tables have dated rows are compared.  An
    account or billing id that companies share counts in full for each.
    """
    used = (conversations.where(F.col("date").isNotNull())
            .groupBy(month_start(F.col("date")).alias("month"), "account_id")
            .agg(F.sum("total").alias("conversations")))
    billed = (distinct_invoices(invoices).where(F.col("sent_date").isNotNull())
              .groupBy(month_start(F.col("sent_date")).alias("month"),
                       F.col("company_id").alias("billing_id"))
              .agg(F.sum("amount").alias("amount")))
    months = used.select("month").distinct().join(billed.select("month").distinct(), "month")
    use = (bridge_accounts(identifiers).join(used, "account_id")
           .groupBy("month", "company_id").agg(F.sum("conversations").alias("conversations")))
    revenue = (company_billing_ids(identifiers).join(billed, "billing_id")
               .groupBy("month", "company_id").agg(F.sum("amount").alias("amount")))
    conversations_, amount = (F.coalesce(c, F.lit(0)) for c in ("conversations", "amount"))
    return (use.join(revenue, ["month", "company_id"], "full")
            .select("month", "company_id", conversations_.alias("conversations"),
                    amount.cast(MONEY).alias("amount"))
            .where((F.col("conversations") > 0) != (F.col("amount") > 0))
            .join(months, "month", "left_semi")
            .join(company.select(F.col("id").alias("company_id"), F.col("name").alias("company_name")),
                  "company_id")
            .select("month", "company_id", "company_name",
                    F.when(F.col("amount") > 0, "unused").otherwise("unbilled").alias("gap"),
                    "conversations", "amount"))


def revenue_movements(invoices: DataFrame) -> DataFrame:
    """How customers changed invoiced revenue from each month to the next.

    ``invoices`` has one row per invoice with a billing id, a date and an
    amount; a customer is a billing id.  Returns month, movement (new,
    returned, grown, shrunk, unchanged or lost), customers and revenue_change.
    The changes of a month add up to the change of its total revenue.
    """
    monthly = (invoices.groupBy(F.col("company_id").alias("customer"),
                                month_start(F.col("sent_date")).alias("month"))
               .agg(F.sum("amount").cast(MONEY).alias("revenue")))
    by_month = Window.partitionBy("customer").orderBy("month")
    before, after = F.lag("month").over(by_month), F.lead("month").over(by_month)
    following = F.add_months("month", 1)
    stays = F.coalesce(F.add_months(before, 1) == F.col("month"), F.lit(False))
    change = F.col("revenue") - F.when(stays, F.lag("revenue").over(by_month)).otherwise(0)
    movement = (F.when(before.isNull(), "new").when(~stays, "returned").when(change > 0, "grown")
                .when(change < 0, "shrunk").otherwise("unchanged"))
    lost = F.coalesce(after != following, F.lit(True))
    moves = monthly.select(
        F.struct(F.col("month"), movement.alias("movement"), change.cast(MONEY).alias("change")).alias("own"),
        F.when(lost, F.struct(following.alias("month"), F.lit("lost").alias("movement"),
                              (-F.col("revenue")).cast(MONEY).alias("change"))).alias("next"))
    counts = (moves.select(F.explode(F.array("own", "next")).alias("move")).where("move is not null")
              .groupBy("move.month", "move.movement")
              .agg(F.count(F.lit(1)).alias("customers"),
                   F.sum("move.change").cast(MONEY).alias("revenue_change")))
    # Nobody is lost after the last month with a customer.  The window holds six rows a month at most.
    last = F.max(F.when(F.col("movement") != "lost", F.col("month"))).over(Window.partitionBy())
    return counts.withColumn("last", last).where("month <= last").drop("last")


def company_monthly_facts(company: DataFrame, identifiers: DataFrame, conversations: DataFrame,
                          invoices: DataFrame) -> DataFrame:
    """One row per company and calendar month with its use and invoiced revenue.

    The months of a company run from the first with its close date, a row on its
    accounts or an invoice, to the last month of either table.  Accounts and
    billing ids that companies share count in full for each.
    """
    days = act.account_days(conversations)
    links = bridge_accounts(identifiers)
    used = (links.join(days, "account_id").groupBy("company_id", "date")
            .agg(F.sum("daily_total").alias("total"), F.sum("successful_total").alias("successful"))
            .groupBy("company_id", month_start(F.col("date")).alias("month"))
            .agg(F.sum("total").alias("conversations"), F.sum("successful").alias("successful_conversations"),
                 F.count_if(F.col("total") > 0).alias("active_days")))
    billed = (distinct_invoices(invoices).where(F.col("sent_date").isNotNull())
              .groupBy(F.col("company_id").alias("billing_id"), month_start(F.col("sent_date")).alias("month"))
              .agg(F.sum("amount").alias("revenue")))
    billed = (company_billing_ids(identifiers).join(billed, "billing_id").groupBy("company_id", "month")
              .agg(F.sum("revenue").alias("revenue")))
    by_month = Window.partitionBy("company_id").orderBy("fact_month")
    facts = (used.join(billed, ["company_id", "month"], "full").withColumnRenamed("month", "fact_month")
             .withColumn("previous", F.lag("fact_month").over(by_month)).withColumn("next", F.lead("fact_month").over(by_month)))
    closed = company.select(F.col("id").alias("company_id"), month_start(F.col("close_date")).alias("close_month"))
    last = (conversations.agg(F.max("date").alias("day")).union(invoices.agg(F.max("sent_date")))
            .agg(month_start(F.max("day")))).scalar()
    # A month with facts stands for itself and the empty months up to the next one, the first also for those since the close date.
    since = F.when(F.col("previous").isNull(), F.least("fact_month", "close_month")).otherwise(F.col("fact_month"))
    months = (closed.join(facts, "company_id", "left").withColumn("last_month", last)
              .withColumn("since", since).withColumn("until", F.coalesce(F.add_months("next", -1), "last_month")).where("since <= until")
              .withColumn("month", F.explode(F.sequence("since", "until", F.expr("interval 1 month")))))

    def total(name: str, kind: str):
        return F.coalesce(F.when(F.col("month") == F.col("fact_month"), F.col(name)), F.lit(0)).cast(kind).alias(name)

    return months.select(
        "company_id", "month", F.months_between("month", "close_month").cast("int").alias("months_since_close"),
        total("conversations", "long"), total("successful_conversations", "long"), total("active_days", "long"),
        total("revenue", MONEY))
