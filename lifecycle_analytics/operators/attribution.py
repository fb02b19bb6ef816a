"""Revenue of billing ids that several companies share, divided among them by use.

Each id's amount goes to its companies so that revenue per use is as even as
the links allow: a company gets nothing from an id while another one of that id
has less revenue per use.  Only one division does that.

Most shared ids stand alone: their companies share no other id.  These are
filled up like a vessel, with running sums over the companies in order of what
they have already.  Ids that further companies tie together form a network, and
each network is divided exactly in a task of its own.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_analytics.operators.cohorts import company_billing_ids
from lifecycle_analytics.operators.linking import connected_labels
from lifecycle_analytics.operators.quality import distinct_invoices
from lifecycle_analytics.operators.success_rate import bridge_accounts
from lifecycle_analytics.schemas import MONEY


def _crowded(left: dict, room: dict, payees: dict) -> tuple[set, set]:
    """Ids whose companies together have too little room for them, and these companies.

    ``left`` is what each id has to pay and ``room`` what each company may
    get.  Money moves along the shortest way to free room, if need be by
    paying less to a company that another id then fills.
    """
    paid = defaultdict(lambda: defaultdict(int))
    while True:
        relieves = {i: None for i, amount in left.items() if amount}
        payer, waiting, goal = {}, deque(relieves), None
        while waiting and goal is None:
            i = waiting.popleft()
            for company in payees[i]:
                if company not in room or company in payer:
                    continue
                payer[company] = i
                if room[company]:
                    goal = company
                    break
                for other, amount in paid[company].items():
                    if amount and other not in relieves:
                        relieves[other] = company
                        waiting.append(other)
        if goal is None:
            return set(relieves), set(payer)
        more, less, company = [], [], goal
        while company is not None:
            i = payer[company]
            more.append((company, i))
            company = relieves[i]
            if company is not None:
                less.append((company, i))
        amount = min(room[goal], left[i], *(paid[c][k] for c, k in less))
        for company, k in more:
            paid[company][k] += amount
        for company, k in less:
            paid[company][k] -= amount
        left[i] -= amount
        room[goal] -= amount


def even_levels(amounts: dict, uses: dict, payees: dict) -> dict:
    """Revenue per use of each company in ``uses``, as even as its links allow.

    ``amounts`` has what each id pays, ``payees`` to which companies; all
    numbers are integers, so the division is exact.  If the same level for all
    leaves some ids without room, their companies end above it and get nothing
    from other ids; both parts are then divided alone.
    """
    levels, parts = {}, [(set(amounts), set(uses))]
    while parts:
        ids, companies = parts.pop()
        total, use = sum(amounts[i] for i in ids), sum(uses[c] for c in companies)
        above, reached = _crowded({i: amounts[i] * use for i in ids}, {c: uses[c] * total for c in companies}, payees)
        if above:
            parts += [(above, reached), (ids - above, companies - reached)]
        else:
            levels.update(dict.fromkeys(companies, total / use))
    return levels


def _network_levels(links: pd.DataFrame) -> pd.DataFrame:
    """``even_levels`` of one network; what a company has of its own counts as an id that pays only it."""
    amounts, uses, payees = {}, {}, defaultdict(list)
    for link in links.itertuples():
        amounts["shared", link.billing_id] = int(link.amount * 100)
        payees["shared", link.billing_id].append(link.node)
        uses[link.node] = int(link.use)
        if link.own:
            amounts["own", link.node] = int(link.own * 100)
            payees["own", link.node] = [link.node]
    levels = even_levels(amounts, uses, payees)
    return pd.DataFrame({"node": list(levels), "level": [level / 100 for level in levels.values()]})


def _alone(shared: DataFrame) -> DataFrame:
    """company_id and revenue where no company of an id shares another one."""
    own = F.col("own").cast("double")
    poorest = Window.partitionBy("billing_id").orderBy(own / F.col("use")).rowsBetween(Window.unboundedPreceding, 0)
    # Filling only some of the companies never gives a lower level than the right ones do.
    level = shared.select("billing_id", ((F.col("amount").cast("double") + F.sum(own).over(poorest))
                                         / F.sum("use").over(poorest)).alias("level"))
    levels = level.groupBy("billing_id").agg(F.min("level").alias("level"))
    return shared.join(levels, "billing_id").select(
        "company_id", F.greatest(own, F.col("level") * F.col("use")).alias("revenue"))


def _networks(shared: DataFrame) -> DataFrame:
    """company_id and revenue where companies with several shared ids tie these together."""
    ties = shared.where("shared_ids > 1").select("company_id", F.col("billing_id").alias("key"))
    labels = connected_labels(ties.select("company_id").distinct(), ties)
    networks = (ties.join(labels, "company_id").groupBy(F.col("key").alias("billing_id"))
                .agg(F.min("label").alias("network")))
    # Companies with nothing but one shared id all end at the same level, so they count as one.
    node = F.when((F.col("shared_ids") == 1) & (F.col("own") == 0), F.concat(F.lit("id "), "billing_id")).otherwise(
        F.concat(F.lit("company "), F.col("company_id").cast("string")))
    shared = shared.withColumn("node", node)
    levels = (shared.groupBy("billing_id", "node")
              .agg(F.first("amount").alias("amount"), F.sum("own").alias("own"), F.sum("use").alias("use"))
              .join(networks, "billing_id").groupBy("network").applyInPandas(_network_levels, "node string, level double"))
    return (shared.select("company_id", "node", "use").distinct().join(levels, "node")
            .select("company_id", (F.col("level") * F.col("use")).alias("revenue")))


def shared_billing_attribution(identifiers: DataFrame, conversations: DataFrame, invoices: DataFrame) -> DataFrame:
    """company_id, invoiced and revenue of each company with a billing id that was invoiced.

    ``invoiced`` sums the full amounts of the company's ids; ``revenue`` its
    parts of them, which add up to the ids' amounts over all companies.  An id
    counts if its distinct invoices sum to more than 0.  A company's use is 1
    plus the positive totals of its accounts.  Repeated rows of
    ``identifiers`` change nothing.  A task holds one network: its companies
    that share several ids or have revenue of their own, and one row an id for
    all others.
    """
    amounts = (distinct_invoices(invoices).groupBy(F.col("company_id").alias("billing_id"))
               .agg(F.sum("amount").cast(MONEY).alias("amount")).where("amount > 0"))
    links = company_billing_ids(identifiers).where(F.trim("billing_id") != "").join(amounts, "billing_id")
    sharing = links.groupBy("billing_id").agg((F.count(F.lit(1)) > 1).alias("is_shared"))
    links = links.join(sharing, "billing_id").checkpoint()
    totals = conversations.where("total > 0").groupBy("account_id").agg(F.sum("total").alias("total"))
    used = bridge_accounts(identifiers).join(totals, "account_id").groupBy("company_id").agg(F.sum("total").alias("total"))
    companies = (links.groupBy("company_id")
                 .agg(F.sum("amount").cast(MONEY).alias("invoiced"), F.count_if("is_shared").alias("shared_ids"),
                      F.sum(F.when(~F.col("is_shared"), F.col("amount")).otherwise(0)).cast(MONEY).alias("own"))
                 .join(used, "company_id", "left")
                 .withColumn("use", F.coalesce("total", F.lit(0)) + 1).checkpoint())
    shared = links.where("is_shared").join(companies.select("company_id", "own", "use", "shared_ids"), "company_id")
    tied = shared.groupBy("billing_id").agg((F.max("shared_ids") > 1).alias("tied"))
    shared = shared.join(tied, "billing_id").checkpoint()
    parts = _alone(shared.where("not tied")).union(_networks(shared.where("tied")))
    return (companies.join(parts, "company_id", "left")
            .select("company_id", "invoiced", F.coalesce("revenue", F.col("own").cast("double")).alias("revenue")))
