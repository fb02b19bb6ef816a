"""Documents whose sets of word n-grams are alike, grouped into components.

Every pair of documents with a Jaccard similarity of at least the threshold is
a link, and documents that links connect, directly or not, form a component.
No pair is missed and no pair is written out:

1. Equal sets collapse: a set stands for all documents that have it.
2. The n-grams of all sets meet in buckets.  Only n-grams that two sets share
   go on; a set with too few of them for any link ends here.
3. The remaining n-grams are ordered, rarest first.  Two linked sets share one
   within the first quarter of their order, which joins them to a group.
4. Within a group a prefix tree finds the links (``prefix_tree``).

A group beyond ``GROUP_LIMIT`` sets is cut into blocks.  A first block meets
every other one, which joins nearly all of a group of near copies; the sets
still apart then take their turns as that first block until none is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecycle_analytics.llm.exchange import bucket_count, bucket_of, by_bucket, joined, pack, runs
from lifecycle_analytics.llm.prefix_tree import link_sets
from lifecycle_analytics.llm.words import SPACED, mix, ngram_hashes, split_words, text_blocks
from lifecycle_analytics.llm.workspace import Workspace
from lifecycle_analytics.operators.linking import connected_labels

GROUP_LIMIT = 5000

_PACKED = "bucket int, sets binary, sizes binary, counts binary, grams binary"
_SHARED = _PACKED + ", often binary"


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values.

    For the few hundred n-grams of a usual text this takes a sixth of the time
    of ``np.unique``, which hashes the values before it sorts them.
    """
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def ngram_sets(texts: pa.Array, words: int) -> Iterator[list[np.ndarray]]:
    """The sorted distinct n-gram hashes of each text, a list for each few megabytes.

    A text of fewer words than ``words`` has its whole word sequence as its
    only n-gram; one without words has none.
    """
    for _, data, offsets in text_blocks(texts):
        found = split_words(data, offsets, SPACED)
        grams = ngram_hashes(found.hashes, words)
        sets = []
        for a, b in zip(found.first, found.first[1:]):
            length = min(words, b - a)
            own = grams[a:b - words + 1] if length == words else found.hashes[a:b]
            sets.append(distinct(own if length == words or not length else ngram_hashes(own, length)))
        yield sets


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key of each set: equal for equal sets, -1 for empty ones."""
    sizes = np.array([len(s) for s in sets], np.int64)
    sums = np.zeros(sizes.sum() + 1, np.uint64)
    np.cumsum(mix(np.concatenate(sets)), out=sums[1:])
    ends = np.cumsum(sizes)
    keys = (sums[ends] - sums[ends - sizes]) & np.uint64((1 << 63) - 1)
    return np.where(sizes > 0, keys.astype(np.int64), -1)


def document_sets(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """id, n_shingles and set_key of each document."""
    def run(batches):
        for batch in batches:
            sizes, keys = [], []
            for sets in ngram_sets(batch.column(1), words):
                sizes += map(len, sets)
                keys += set_keys(sets).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                names=["id", "n_shingles", "set_key"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_shingles long, set_key long")


def _pack_grams(words: int, buckets: int):
    def run(batches):
        for batch in batches:
            for sets in ngram_sets(batch.column(0), words):
                keys, first = np.unique(set_keys(sets), return_index=True)
                kept = [sets[i] for k, i in zip(keys, first) if k >= 0]
                if not kept:
                    continue
                keys, sizes = keys[keys >= 0], np.array([len(s) for s in kept], np.int32)
                grams, owner = np.concatenate(kept), np.repeat(np.arange(len(kept)), sizes)
                order, parts = by_bucket(bucket_of(grams, buckets), buckets)
                grams, owner = grams[order], owner[order]
                yield _rows([(b, keys[o], sizes[o], n.astype(np.int32), grams[i:j])
                             for b, i, j in parts for s, n in [runs(owner[i:j])] for o in [owner[i:j][s]]])
    return run


def _rows(parts: list[tuple], names: tuple = ("sets", "sizes", "counts", "grams", "often")) -> pa.RecordBatch:
    columns = [pa.array([p[0] for p in parts], pa.int32())]
    columns += [pa.array([pack(p[i]) for p in parts], pa.binary()) for i in range(1, len(parts[0]))]
    return pa.RecordBatch.from_arrays(columns, names=["bucket", *names[:len(columns) - 1]])


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set key, set size and n-gram of every entry."""
    counts = joined(table["counts"], np.int32)
    return (np.repeat(joined(table["sets"], np.int64), counts),
            np.repeat(joined(table["sizes"], np.int32), counts), joined(table["grams"], np.uint64))


def _shared_grams(buckets: int):
    """Of a bucket's n-grams, those of two sets or more, packed by set."""
    def run(table: pa.Table) -> pa.Table:
        keys, grams = joined(table["sets"], np.int64), joined(table["grams"], np.uint64)
        sizes, counts = joined(table["sizes"], np.int32), joined(table["counts"], np.int32)
        # A set of several documents may come more than once, each time with the same n-grams.
        once = np.zeros(len(keys), bool)
        once[np.unique(keys, return_index=True)[1]] = True
        grams = grams[np.repeat(once, counts)]
        keys, sizes, counts = keys[once], sizes[once], counts[once]
        order = np.argsort(grams)
        _, lengths = runs(grams[order])
        often = np.empty(len(grams), np.int32)
        often[order] = np.repeat(lengths, lengths)
        shared = often > 1
        if not shared.any():
            return pa.Table.from_batches([], _arrow(_SHARED))
        owner = np.repeat(np.arange(len(keys)), counts)[shared]
        grams, often = grams[shared], often[shared]
        order, parts = by_bucket(bucket_of(keys.astype(np.uint64), buckets)[owner], buckets)
        owner, grams, often = owner[order], grams[order], often[order]
        result = []
        for b, i, j in parts:
            start, n = runs(owner[i:j])
            own = owner[i:j][start]
            result.append((b, keys[own], sizes[own], n.astype(np.int32), grams[i:j], often[i:j]))
        return pa.Table.from_batches([_rows(result)])
    return run


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))])


_CANDIDATES = "set_key long, size int, grams binary, leading array<long>"


def _candidates(percent: int):
    """Sets that share enough n-grams for a link, with those n-grams and the leading ones.

    In the order from rare to frequent, the n-grams that a set shares with
    none come first.  Of the first ``size - least + 1`` n-grams, linked sets
    have one in common, where ``least`` is the smallest overlap of any link.
    """
    def run(table: pa.Table) -> pa.Table:
        sets, sizes, grams = _unpack(table)
        often = joined(table["often"], np.int32)
        order = np.lexsort((grams, often, sets))
        starts, lengths = runs(sets[order])
        size = sizes[order[starts]].astype(np.int64)
        least = -(-percent * size // 100)
        out = []
        for k in np.flatnonzero(lengths >= least):
            own = grams[order[starts[k]:starts[k] + lengths[k]]]
            leading = own[:lengths[k] - least[k] + 1]
            out.append((int(sets[order[starts[k]]]), int(size[k]), own.tobytes(), leading.astype(np.int64)))
        return pa.Table.from_arrays([pa.array(c, kind) for c, kind in
                                     zip(zip(*out) if out else [[]] * 4, _arrow(_CANDIDATES).types)],
                                    schema=_arrow(_CANDIDATES))
    return run


def _link_group(percent: int):
    def run(table: pa.Table) -> pa.Table:
        grams = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["grams"]]
        keys = table["set_key"].to_numpy()
        component = link_sets(grams, table["size"].to_numpy(), percent)
        least = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(least, component, keys)
        return pa.table({"set_key": keys, "root": least[component]})
    return run


def _components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """set_key and root, the smallest set_key that the (set_key, key) edges connect it with."""
    labels = connected_labels(sets.select(F.col("set_key").alias("company_id")),
                              edges.select(F.col("set_key").alias("company_id"), "key"))
    return labels.select(F.col("company_id").alias("set_key"), F.col("label").alias("root"))


def _link_candidates(space: Workspace, sets: DataFrame, percent: int, limit: int) -> DataFrame:
    """set_key and root of each candidate set: the smallest set_key of its component."""
    leading = sets.select("set_key", F.explode("leading").alias("gram"))
    hubs = leading.groupBy("gram").agg(F.min("set_key").alias("key"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = leading.join(hubs, "gram").select("set_key", "key").distinct()
    edges = space.write(edges.union(edges.select(F.col("key").alias("set_key"), "key")).distinct(), "edges")
    groups = _components(sets.select("set_key"), edges).withColumnRenamed("root", "group")
    counts = groups.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    grouped = space.write(groups.join(counts, "group").withColumn("blocks", F.ceil(F.col("n") / limit)), "groups")
    members = sets.select("set_key", "size", "grams").join(grouped, "set_key")
    roots = (members.where("blocks = 1").groupBy("group")
             .applyInArrow(_link_group(percent), "set_key long, root long"))
    if grouped.where("blocks > 1").limit(1).count():
        roots = roots.union(_link_large(space, members.where("blocks > 1"), percent, limit))
    return roots


def _link_large(space: Workspace, members: DataFrame, percent: int, limit: int) -> DataFrame:
    """Roots of groups too large for one task.

    In each turn some sets of a group, ``limit`` at most on average, meet all
    others, block by block.  In the first turn these are any; the root of one
    of them is the group's anchor.  Later turns take sets that are not yet
    connected with the anchor.  At the end each set has met all others or is
    connected with the anchor, so no link is left out.
    """
    members = space.write(members.withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks")), "large")
    anchors = members.groupBy("group").agg(F.min(F.struct("block", "set_key")).getField("set_key").alias("anchor"))
    links, turn = None, 0
    waiting = members.select("set_key", "group", F.col("blocks").alias("turns"))
    served = None
    while True:
        first = waiting.where(F.pmod(F.xxhash64("set_key", F.lit(turn)), "turns") == 0) if turn else \
            members.join(anchors, "group").where("block = 0 or set_key = anchor").select("set_key", "group")
        first = space.write(first.select("set_key", "group"), f"first{turn}")
        copies = (members.join(first.select("set_key"), "set_key")
                  .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
        others = members.join(first.select("set_key"), "set_key", "left_anti")
        found = (others.union(copies.select(others.columns)).groupBy("group", "block")
                 .applyInArrow(_link_group(percent), "set_key long, root long").distinct())
        found = space.write(found.select("set_key", F.col("root").alias("key")), f"links{turn}")
        links = found if links is None else links.union(found)
        served = first if served is None else served.union(first)
        roots = space.write(_components(members.select("set_key"), links), f"roots{turn}")
        anchored = (anchors.join(roots, F.col("anchor") == F.col("set_key"))
                    .select("group", F.col("root").alias("anchor_root")))
        apart = (members.join(roots, "set_key").join(anchored, "group").where("root != anchor_root")
                 .join(served.select("set_key"), "set_key", "left_anti").select("set_key", "group"))
        turns = apart.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / limit).alias("turns"))
        turn += 1
        waiting = space.write(apart.join(turns, "group").select("set_key", "group", "turns"), f"waiting{turn}")
        if not waiting.limit(1).count():
            return roots


def ngram_components(docs: DataFrame, words: int = 5, percent: int = 75, id_col: str = "doc_id",
                     text_col: str = "text", group_limit: int = GROUP_LIMIT) -> DataFrame:
    """id, n_shingles and component_id of every document.

    Words are split at ASCII white space and compared without regard to the
    case of A-Z.  component_id is the smallest id of the documents that links
    connect with this one.  A document without words, or with a null text,
    links with none and is its own component.  Rows that repeat an id are
    documents of their own; a null id is never the smallest, unless a
    component has no other.  Further columns of ``docs`` are ignored.
    """
    space = Workspace(docs.sparkSession, "ngram-join")
    buckets = bucket_count(docs, text_col)
    documents = space.write(document_sets(docs, words, id_col, text_col), "documents")
    packed = docs.select(text_col).mapInArrow(_pack_grams(words, buckets), _PACKED)
    shared = packed.groupBy("bucket").applyInArrow(_shared_grams(buckets), _SHARED)
    sets = space.write(shared.groupBy("bucket").applyInArrow(_candidates(percent), _CANDIDATES), "sets")
    roots = space.write(_link_candidates(space, sets, percent, group_limit), "roots")
    space.remove("sets")
    per_set = (documents.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("id"))
               .join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key")))
    per_root = per_set.groupBy("root").agg(F.min("id").alias("component_id"))
    component = per_set.join(per_root, "root").select("set_key", "component_id")
    return (documents.join(component, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
