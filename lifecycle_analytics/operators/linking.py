"""Groups of companies linked through shared billing ids or accounts.

Two companies are linked when bridge rows of both carry the same billing id
(compared exactly; an empty or blank one is none) or the same non-null
account id; groups are the connected components of that relation.  They find
one customer recorded under several company records.

The components are found on Spark by min-label propagation over the
bipartite company-key graph: each round every key takes the smallest label
of its companies and every company the smallest label of its keys, then
labels jump to their label's label, which shortens long chains.  A label is
always a company of the same component and only ever decreases, so when a
round changes nothing every component carries its smallest company id.
Rounds continue until nothing changes; each round's labels, with each
company's label before the round, are checkpointed to the session's shared
checkpoint folder, which keeps the plan small, lets a lost executor
recompute one round instead of all of them, and lets the convergence test
read the checkpoint instead of joining two rounds.
A key shared by very many companies costs one partially aggregated row per
partition in the key step, and adaptive execution splits its join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecycle_analytics.session import work_dir


def company_links(identifiers: DataFrame) -> DataFrame:
    """Distinct (company_id, key) edges; a key is a tagged billing or account id."""
    rows = identifiers.where(F.col("company_id").isNotNull())
    billing = rows.where(F.trim("stripe_company_ids") != "").select(
        "company_id", F.concat(F.lit("b:"), F.col("stripe_company_ids")).alias("key"))
    account = rows.where(F.col("account_identifier").isNotNull()).select(
        "company_id", F.concat(F.lit("a:"), F.col("account_identifier").cast("string"))
        .alias("key"))
    return billing.union(account).distinct()


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """company_id, label: the smallest company id of each node's component.

    ``nodes`` has one row per company_id; ``edges`` has (company_id, key).
    """
    spark = nodes.sparkSession
    work_dir(spark)
    labels = nodes.select("company_id", F.col("company_id").alias("label")).checkpoint()
    edges = edges.checkpoint()
    while True:
        key_label = (edges.join(labels, "company_id")
                     .groupBy("key").agg(F.min("label").alias("key_label")))
        via_keys = (edges.join(key_label, "key")
                    .groupBy("company_id").agg(F.min("key_label").alias("via")))
        hooked = (labels.join(via_keys, "company_id", "left")
                  .select("company_id", F.col("label").alias("old"),
                          F.least("label", F.coalesce("via", "label")).alias("label")))
        parent = hooked.select(F.col("company_id").alias("label"),
                               F.col("label").alias("parent"))
        jumped = (hooked.join(parent, "label", "left")
                  .select("company_id", "old",
                          F.least("label", F.coalesce("parent", "label")).alias("label"))
                  .checkpoint())
        changed = jumped.where(F.col("label") < F.col("old")).limit(1).count()
        labels = jumped.select("company_id", "label")
        if changed == 0:
            return labels


def billing_linked_company_groups(identifiers: DataFrame) -> DataFrame:
    """company_id, group_id (smallest company id of its group), group_size.

    One row per distinct company_id of the bridge; a company linked to none
    forms its own group of one.  A key of a single company links nothing and
    takes no part in the search.
    """
    nodes = identifiers.where(F.col("company_id").isNotNull()).select("company_id").distinct()
    links = company_links(identifiers)
    shared = links.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    edges = links.join(shared, "key", "left_semi").select("company_id", "key")
    grouped = connected_labels(edges.select("company_id").distinct(), edges)
    labels = (nodes.join(grouped, "company_id", "left")
              .select("company_id", F.coalesce("label", "company_id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select("company_id", F.col("label").alias("group_id"), "group_size"))
