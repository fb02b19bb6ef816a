"""A Merkle tree over a dataset, to prove single rows and to find tampered ones.

Each row is a leaf: the SHA-256 digest of its columns.  The leaves of a source
stand in order of their id, and every run of ``RUN`` neighbouring nodes has a
parent, the digest of them all, until one node remains; the sources' nodes lead
to the dataset's root in the same way.

The tree is cut into aligned blocks.  A block's nodes are made in one task; the
nodes above the blocks are few and made level by level on Spark.  A changed leaf
is a new version of its block that copies the nodes above the leaf and shares
all others, and it goes on to the root along the path above the block.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lifecycle_analytics.llm.workspace import Workspace

RUN = 16
BLOCK_LEVELS = 3

_PATH = "array<struct<left:string,right:string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row: of each value its length in bytes, a colon and its text; ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


class Version(NamedTuple):
    """A version of a block's tree: the first version's levels, leaves first, and the nodes copied since."""

    levels: list[list[str]]
    copied: dict[tuple[int, int], str] = {}

    @classmethod
    def of(cls, leaves: list[str], height: int) -> Version:
        levels = [leaves]
        for _ in range(height):
            below = levels[-1]
            levels.append([digest(below[i:i + RUN]) for i in range(0, len(below), RUN)])
        return cls(levels)

    @property
    def root(self) -> str:
        return self.copied.get((len(self.levels) - 1, 0), self.levels[-1][0])

    def run(self, level: int, index: int) -> list[str]:
        """The run of neighbouring nodes that node ``index`` belongs to."""
        first = index - index % RUN
        nodes = self.levels[level][first:first + RUN]
        if self.copied:
            nodes = [self.copied.get((level, first + i), node) for i, node in enumerate(nodes)]
        return nodes

    def with_leaf(self, index: int, leaf: str) -> Version:
        """The version with another leaf; only the nodes above it are copied."""
        copied, node = {(0, index): leaf}, leaf
        for level in range(len(self.levels) - 1):
            nodes = self.run(level, index)
            nodes[index % RUN] = node
            index //= RUN
            node = copied[level + 1, index] = digest(nodes)
        return Version(self.levels, self.copied | copied)

    def siblings(self, index: int) -> list[str]:
        """What proves a leaf: the other nodes of each run on its way up."""
        found = []
        for level in range(len(self.levels) - 1):
            nodes = self.run(level, index)
            del nodes[index % RUN]
            found += nodes
            index //= RUN
        return found


def height(leaves: int, most: int) -> int:
    """Levels above so many leaves, ``most`` at most."""
    levels = 0
    while leaves > 1 and levels < most:
        leaves, levels = -(-leaves // RUN), levels + 1
    return levels


def numbered(space: Workspace, rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their ``position`` in their tree, from 0, and the tree's number of ``members``.

    Rows are sorted over all tasks, whatever the size of a tree; each task
    counts its own rows, and only these counts meet.
    """
    placed = space.write(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("at", F.monotonically_increasing_id())
                         .withColumn("part", F.shiftright("at", 33)), name)
    whole = Window.partitionBy("tree")
    parts = (placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
             .select("tree", "part", "first", F.sum("n").over(whole).alias("members"),
                     (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before")))
    return (placed.join(parts, ["tree", "part"])
            .withColumn("position", F.col("before") + F.col("at") - F.col("first"))
            .select(*rows.columns, "position", "members"))


def climb(space: Workspace, nodes: DataFrame, name: str) -> DataFrame:
    """The tops of many trees, and the way to them from each of their ``nodes`` (tree, node, members, digest).

    Columns: tree, node, ``path`` with the digests left and right of the way in
    each run, lowest first, and ``top``.
    """
    levels, most = [], nodes.agg(F.max("members")).first()[0] or 0
    while most > 1:
        runs = (nodes.where("members > 1")
                .groupBy("tree", "members", F.floor(F.col("node") / RUN).alias("parent"))
                .agg(F.sort_array(F.collect_list(F.struct("node", "digest"))).alias("run"))
                .withColumn("digest", F.sha2(F.array_join("run.digest", ""), 256)))
        levels.append((nodes, space.write(runs, f"{name}{len(levels)}")))
        nodes = levels[-1][1].select("tree", F.col("parent").alias("node"),
                                     F.ceil(F.col("members") / RUN).alias("members"), "digest")
        most = -(-most // RUN)

    def tops(nodes: DataFrame) -> DataFrame:
        return nodes.where("members = 1").select("tree", "node", F.array().cast(_PATH).alias("path"),
                                                 F.col("digest").alias("top"))

    ways = tops(nodes)
    for nodes, runs in reversed(levels):
        above = ways.withColumnRenamed("node", "parent")
        below = runs.join(above, ["tree", "parent"]).select("tree", "run", "path", "top", F.explode("run").alias("own"))
        left, right = (F.array_join(F.transform(F.filter("run", side), lambda x: x.digest), "")
                       for side in (lambda x: x.node < F.col("own.node"), lambda x: x.node > F.col("own.node")))
        step = F.array(F.struct(left.alias("left"), right.alias("right")))
        ways = tops(nodes).union(below.select("tree", "own.node", F.concat(step, "path"), "top"))
    return ways


def _sorted_block(table: pa.Table, most: int) -> tuple[pa.Table, Version]:
    table = table.sort_by("position")
    return table, Version.of(table["leaf"].to_pylist(), height(table["members"][0].as_py(), most))


def _block_root(most: int):
    def run(table: pa.Table) -> pa.Table:
        table, block = _sorted_block(table, most)
        return pa.table({"tree": table["tree"][:1], "node": table["block"][:1], "members": table["members"][:1],
                         "digest": [block.root]})
    return run


def _prove(most: int):
    """Proofs and folded roots of a block's leaves, given the way from the block to the root."""
    def run(table: pa.Table, ways: pa.Table) -> pa.Table:
        table, block = _sorted_block(table, most)
        way = ways.to_pylist()[0]
        above = "".join(step["left"] + step["right"] for step in way["path"])
        proofs, folded = [], []
        for i, (leaf, received) in enumerate(zip(table["leaf"].to_pylist(), table["received"].to_pylist())):
            node = block.with_leaf(i, received).root
            for step in way["path"]:
                node = digest([step["left"], node, step["right"]])
            proofs.append(digest([*block.siblings(i), above]))
            folded.append(node)
        same = {name: pa.repeat(way[name], len(table)) for name in ("subroot", "root")}
        return pa.table({"id": table["id"], "leaf": table["leaf"], **same, "proof_sha256": proofs,
                         "folded_root": folded, "verified": [node == way["root"] for node in folded]})
    return run


def verify_rows(docs: DataFrame, columns: list[str], received: dict[str, Column] | None = None,
                id_col: str = "doc_id", source_col: str = "source", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Proof of each row, and whether the row as received still leads to the dataset's root.

    A leaf covers ``columns``.  ``received`` gives the columns that may differ
    from the original, as expressions over ``docs``.  Returns the id, ``leaf``,
    ``subroot`` of its source, ``root``, ``proof_sha256`` over all siblings on
    the way up, the ``folded_root`` that the received row and these siblings
    give, and ``verified`` if that is the root.

    A null source comes first and is one of its own.  Null ids come first in
    their source; rows that repeat an id stand in order of their leaves.
    Columns outside ``columns`` are ignored, and an empty table gives no rows.
    """
    space = Workspace(docs.sparkSession, "manifest")
    copy = {name: F.col(name) for name in columns} | (received or {})
    rows = docs.select(F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("tree"),
                       F.col(id_col).alias("id"), leaf_digest(*(F.col(c) for c in columns)).alias("leaf"),
                       leaf_digest(*(copy[c] for c in columns)).alias("received"))
    kind = rows.schema["id"].dataType.simpleString()
    leaves = numbered(space, space.write(rows, "leaves"), ["id", "leaf", "received"], "ordered")
    leaves = leaves.withColumn("block", F.floor(F.col("position") / RUN ** block_levels))
    blocks = space.write(leaves.groupBy("tree", "block").applyInArrow(
        _block_root(block_levels), "tree string, node long, members long, digest string"), "blocks")
    inner = climb(space, blocks.withColumn("members", F.ceil(F.col("members") / RUN ** block_levels)), "inner")
    inner = space.write(inner, "inner-ways")
    subroots = numbered(space, inner.where("node = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"),
                                                              F.col("top").alias("digest")), ["source"], "subroots")
    outer = climb(space, subroots.withColumnRenamed("position", "node"), "outer")
    outer = (subroots.join(outer.select(F.col("node").alias("position"), F.col("path").alias("rest"),
                                        F.col("top").alias("root")), "position").select("source", "rest", "root"))
    ways = inner.join(outer, F.col("tree") == F.col("source")).select(
        "tree", F.col("node").alias("block"), F.concat("path", "rest").alias("path"), F.col("top").alias("subroot"), "root")
    proofs = leaves.groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInArrow(
        _prove(block_levels), f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, "
                              "folded_root string, verified boolean")
    return proofs.withColumnRenamed("id", id_col)
