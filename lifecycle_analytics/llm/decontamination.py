"""Training documents that repeat passages of a benchmark, found by winnowing.

Of the k-gram hashes in each run of neighbouring words, only the smallest is
kept as a fingerprint.  With k-grams of ``window // 2`` words and runs as long
as a window, a window that a document shares with a benchmark item always
yields the same fingerprint on both sides.  A document's fingerprints are
looked up among those of the benchmark, and each hit is extended to the
windows around it, which must be equal to a window of an item as a whole.

The benchmark is read in blocks of at most ``BLOCK_BYTES`` of text, each sent
to all tasks for one pass over the documents, so a benchmark of any size runs
in bounded memory.  The documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecycle_analytics.llm.exchange import runs
from lifecycle_analytics.llm.words import ALPHANUMERIC, ngram_hashes, row_hashes, split_words, text_blocks
from lifecycle_analytics.llm.workspace import Workspace

BLOCK_BYTES = 16 << 20

_HITS = "n_words long, hit_from array<int>, hit_to array<int>, item_ids array<string>"


class Windows(NamedTuple):
    """Distinct windows of one length; those of hash i occur in items[borders[i]:borders[i + 1]]."""

    length: int
    hashes: np.ndarray
    borders: np.ndarray
    items: np.ndarray
    fingerprints: np.ndarray


def winnow(grams: np.ndarray, run: int) -> np.ndarray:
    """Positions of the smallest hash of every ``run`` neighbours, the last of equal ones."""
    if len(grams) < run:
        return np.zeros(0, np.int64)
    size = len(grams) - run + 1
    least, at = grams[run - 1:].copy(), np.full(size, run - 1, np.int8)
    for i in range(run - 2, -1, -1):
        smaller = grams[i:i + size] < least
        np.copyto(least, grams[i:i + size], where=smaller)
        at[smaller] = i
    chosen = np.zeros(len(grams), bool)
    chosen[np.arange(size) + at] = True
    return np.flatnonzero(chosen)


def build_index(texts: list[str], window: int) -> list[Windows]:
    """The benchmark's windows by length: ``window``, and the lengths of shorter items."""
    found: dict[int, list[tuple[np.ndarray, int]]] = {}
    prints = []
    part = window // 2
    for first, data, offsets in text_blocks(pa.array(texts, pa.large_string())):
        words = split_words(data, offsets, ALPHANUMERIC)
        for k, (a, b) in enumerate(zip(words.first, words.first[1:])):
            if b > a:
                own = words.hashes[a:b]
                length = min(window, b - a)
                found.setdefault(int(length), []).append((np.unique(ngram_hashes(own, length)), first + k))
                if length == window:
                    grams = ngram_hashes(own, part)
                    prints.append(grams[winnow(grams, window - part + 1)])
    result = []
    for length, sets in found.items():
        hashes = np.concatenate([h for h, _ in sets])
        items = np.repeat([k for _, k in sets], [len(h) for h, _ in sets])
        order = np.argsort(hashes, kind="stable")
        starts, _ = runs(hashes[order])
        fingerprints = np.unique(np.concatenate(prints)) if length == window else hashes[:0]
        result.append(Windows(length, hashes[order][starts], np.append(starts, len(order)), items[order],
                              fingerprints))
    return result


def member(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)
    return sorted_set[at] == values


def find_windows(hashes: np.ndarray, index: Windows, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a window of the index starts, and its number there."""
    if len(hashes) < index.length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    if index.length == window:
        part = window // 2
        grams = ngram_hashes(hashes, part)
        at = winnow(grams, window - part + 1)
        at = at[member(grams[at], index.fingerprints)]
        starts = np.unique((at[:, None] - np.arange(window - part + 1)).ravel())
        starts = starts[(starts >= 0) & (starts <= len(hashes) - window)]
        whole = row_hashes([hashes[starts + i] for i in range(window)])
    else:
        starts, whole = np.arange(len(hashes) - index.length + 1), ngram_hashes(hashes, index.length)
    hit = member(whole, index.hashes)
    return starts[hit], np.searchsorted(index.hashes, whole[hit])


def _find(shared, window: int, text_col: str, kept: list[str]):
    def hits(batch: pa.RecordBatch, index: list[Windows], ids: list[str]) -> Iterator[tuple]:
        old = batch.select(["hit_from", "hit_to", "item_ids"]).to_pylist()
        for first, data, offsets in text_blocks(batch[text_col]):
            words = split_words(data, offsets, ALPHANUMERIC)
            change = np.zeros(len(words.hashes) + 1, np.int32)
            places, found = [], []
            for windows in index:
                starts, number = find_windows(words.hashes, windows, window)
                doc = np.searchsorted(words.first, starts, "right") - 1
                inside = starts + windows.length <= words.first[doc + 1]
                starts, number, doc = starts[inside], number[inside], doc[inside]
                np.add.at(change, starts, 1)
                np.add.at(change, starts + windows.length, -1)
                places.append(doc)
                found += [windows.items[windows.borders[n]:windows.borders[n + 1]] for n in number]
            places = np.concatenate(places) if places else np.zeros(0, np.int64)
            covered = np.cumsum(change[:-1]) > 0
            items: dict[int, set] = {}
            for doc, own in zip(places.tolist(), found):
                items.setdefault(doc, set()).update(own.tolist())
            for k, (a, b) in enumerate(zip(words.first.tolist(), words.first[1:].tolist())):
                before = old[first + k]
                if k not in items:
                    yield b - a, before["hit_from"], before["hit_to"], before["item_ids"]
                    continue
                hit = np.zeros(b - a + 2, np.int8)
                hit[1:-1] = covered[a:b]
                for x, y in zip(before["hit_from"], before["hit_to"]):
                    hit[x + 1:y + 1] = 1
                step = np.diff(hit)
                yield (b - a, np.flatnonzero(step == 1), np.flatnonzero(step == -1),
                       sorted({*before["item_ids"], *(ids[i] for i in items[k])}))

    def run(batches):
        index, ids = shared.value
        for batch in batches:
            rows = list(hits(batch, index, ids))
            columns = [pa.array(c, kind) for c, kind in zip(
                zip(*rows) if rows else [[]] * 4,
                (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.string())))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *columns],
                                             names=[*kept, "n_words", "hit_from", "hit_to", "item_ids"])
    return run


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[tuple[list[str], list[str]]]:
    """Ids and texts of the benchmark in blocks of about ``limit`` bytes."""
    ids, texts, size = [], [], 0
    for row in benchmark.toLocalIterator():
        ids.append(str(row[0]))
        texts.append(row[1])
        size += 4 * len(row[1])
        if size > limit:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def _search(rows: DataFrame, text_col: str, kept: list[str], items: DataFrame, window: int,
            block_bytes: int) -> DataFrame:
    """The ``kept`` columns of ``rows`` with n_words, hit_from, hit_to and item_ids of each text."""
    spark = rows.sparkSession
    ints = F.array().cast("array<int>")
    found = rows.select("*", F.lit(0).cast("long").alias("n_words"), ints.alias("hit_from"), ints.alias("hit_to"),
                        F.array().cast("array<string>").alias("item_ids"))
    blocks = _blocks(items.dropna(), block_bytes)
    block, space, count = next(blocks), None, 0
    while block:
        following = next(blocks, None)
        shared = spark.sparkContext.broadcast((build_index(block[1], window), block[0]))
        names = rows.columns if following else kept
        schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names)
        found = found.mapInArrow(_find(shared, window, text_col, names), f"{schema}, {_HITS}")
        if following:
            space = space or Workspace(spark, "decontamination")
            found = space.write(found, f"pass{count}")
            count += 1
        block = following
    return found


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: id, n_words, hit word ranges (hit_from, hit_to) and item_ids.

    Words are runs of digits, letters and characters beyond ASCII, without
    regard to the case of A-Z.  A document word is hit if it lies in a run of
    ``window`` words that some item has too, or in a whole item of fewer
    words.  Null and empty texts have no words; items without words or
    without an id hit nothing.  Each row is a document of its own, repeated
    ids included.  Further columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = _search(rows, "text", ["id"], benchmark.select(item_id_col, item_text_col), window, block_bytes)
    return found.withColumnRenamed("id", id_col)


def remove_overlapping(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs``, with all columns, that no benchmark item hits (see ``find_overlaps``)."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    text = names[docs.columns.index(text_col)]
    found = _search(docs.toDF(*names), text, names, benchmark.select(item_id_col, item_text_col), window, block_bytes)
    return found.where(F.size("hit_from") == 0).select(names).toDF(*docs.columns)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 and contaminated of every document.

    items_sha256 is the digest of the hit items' ids, sorted as strings and
    joined by commas.
    """
    hit = F.aggregate(F.arrays_zip("hit_from", "hit_to"), F.lit(0).cast("long"),
                      lambda n, x: n + x["hit_to"] - x["hit_from"])
    return (find_overlaps(docs, benchmark, window).withColumn("n_hit", hit)
            .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                    F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
