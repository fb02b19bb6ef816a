"""Links between the tokens of two tokenizers over the same texts, counted over a corpus.

Tokenizer A is a byte-level BPE of the ``tokenizers`` library, B a BPE of
``sentencepiece``.  Where a token of A and one of B end at the same byte, both
begin anew; what lies between two such places is a group, and each token of A is
linked with each of B in its group.

A first pass counts in how many documents each pair of ids is linked.  The
distinct pairs meet in buckets of the A ids.  Each bucket gives its pairs the
numbers 0, 1, 2 ... by a minimal perfect hash, and their counts are arrays in
that order, which are summed up in a tree of tasks.  A second pass aligns the
texts again and looks up the counts.

Texts repeat stretches between spaces far more often than they bring new ones.
Tokens never cross the border before such a stretch, so each distinct one is
encoded and aligned once for every few megabytes of text.
"""

from __future__ import annotations

import functools
import os
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lifecycle_analytics.llm.exchange import bucket_of, by_bucket, joined, pack, runs
from lifecycle_analytics.llm.tokens import spread
from lifecycle_analytics.llm.words import mix, split_words, text_blocks
from lifecycle_analytics.llm.workspace import Workspace

#: Tasks whose counts are added up in one step.
FAN_IN = 32

#: A lookup table beyond so many pairs is used part by part, with a pass over the texts for each.
TABLE_PAIRS = 16_000_000

_BUCKETS = 64
_COUNTS = "bucket int, part long, pairs binary, counts binary"
_RESULT = ("n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")

_TEXT_BYTES = 4 << 20

#: Stretches are encoded so many at a time, since the libraries' results take far more memory than the ids.
_BATCH = 1 << 14

#: So many usual words are encoded as one text, which saves most of the libraries' cost for each text.
_JOINED = 64

#: Bytes of printable ASCII characters and of the letters from U+00C0 to U+00FF.
_USUAL = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0x80, 0xC0), 0xC3])

#: White space beyond ASCII, in UTF-8: tokenizer A joins it with spaces behind it.
_WIDE_SPACES = [int.from_bytes(chr(c).encode(), "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                                                                 0x202F, 0x205F, 0x3000)]


class PerfectHash(NamedTuple):
    """Numbers 0, 1, 2 ... for a set of 64-bit keys, in about three bits a key.

    Every level has a bit for each key that exactly one key of that level hits;
    keys that meet go on to the next level.  A key's number is how many bits are
    set before its own.
    """

    sizes: list[int]
    bits: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = -(-len(keys) * 5 // 4 // 64) * 64 + 64
            at = cls._places(keys, len(sizes), size)
            once = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(once, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[~once[at]]
        bits = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        counts = np.bitwise_count(bits).astype(np.int64)
        return cls(sizes, bits, np.cumsum(counts) - counts)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level << 40)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; any number or -1 for a key outside the set."""
        found, open_, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = self._places(keys[open_], level, size) + first
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            hit = (self.bits[word] >> bit & np.uint64(1)).astype(bool)
            below = self.bits[word[hit]] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[open_[hit]] = self.before[word[hit]] + np.bitwise_count(below)
            open_, first = open_[~hit], first + size
        return found


class Flat(NamedTuple):
    """Many byte strings behind one another."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Flat:
        lengths = np.array([len(t) for t in texts], np.int64)
        return cls(np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths)

    def take(self, numbers: np.ndarray) -> np.ndarray:
        """The bytes of the strings with these numbers behind one another."""
        return self.data[spread(self.starts[numbers], self.lengths[numbers])]


class Links(NamedTuple):
    """The aligned stretches of some texts.

    ``stretch`` has the number of each distinct stretch, text by text; those of
    text i are ``first[i]:first[i + 1]``.  ``sizes`` holds each distinct
    stretch's tokens of A and B, groups and links, ``pairs`` its links behind
    one another, ``names`` its groups as text, and ``same`` tells whether both
    tokenizers give its bytes back.
    """

    stretch: np.ndarray
    first: np.ndarray
    sizes: np.ndarray
    pairs: np.ndarray
    names: Flat
    same: np.ndarray


def _vocabulary_a(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every id.  Byte-level vocabularies write bytes that don't print as the characters from 256 on."""
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in printing]
    byte = {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(other)}
    found = [b""] * tokenizer.get_vocab_size()
    for piece, number in tokenizer.get_vocab().items():
        found[number] = bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
    return found


def _vocabulary_b(model: SentencePieceProcessor) -> list[bytes]:
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]


class Aligner:
    """Both tokenizers, with the bytes of their ids."""

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        self.bytes = Flat.of(_vocabulary_a(self.a)), Flat.of(_vocabulary_b(self.b))
        self.digits = Flat.of([b"%d," % i for i in range(max(len(v.starts) for v in self.bytes))])

    def align(self, data: np.ndarray, offsets: np.ndarray, named: bool = True) -> Links:
        """Links within the texts ``data[offsets[i]:offsets[i + 1]]``, each of which begins with an added space.

        Without ``named`` the groups are not written as text.
        """
        stretches = split_words(data, offsets, np.ones(256, bool), _borders(data), cased=True)
        _, example, number = np.unique(stretches.hashes, return_index=True, return_inverse=True)
        starts, lengths = stretches.starts[example], (stretches.ends - stretches.starts)[example]
        first = stretches.first
        del stretches, example
        ends = np.cumsum(lengths)
        return Links(number, first, *self._pairs(Flat(data[spread(starts, lengths)], ends - lengths, lengths), named))

    def _encode(self, texts: Flat) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of all texts under A and B, and each id's text."""
        usual = _usual(texts)
        parts = [part for which, joined_texts in ((~usual, 1), (usual, _JOINED))
                 for part in self._encode_some(texts, np.flatnonzero(which), joined_texts)]
        ids, owners = [], []
        for found in zip(*parts) if parts else [[(np.zeros(0, np.int32), np.zeros(0, np.int64))]] * 2:
            owner = np.concatenate([o for _, o in found])
            order = np.argsort(owner, kind="stable")
            ids.append(np.concatenate([i for i, _ in found])[order])
            owners.append(owner[order])
        return ids, owners

    def _encode_some(self, texts: Flat, which: np.ndarray, joined_texts: int):
        """Ids and their texts under A and under B, for a batch at a time; so many texts are encoded as one."""
        for first in range(0, len(which), _BATCH):
            own = which[first:first + _BATCH]
            raw, ends = texts.take(own).tobytes(), np.cumsum(texts.lengths[own])
            cuts = [0, *ends[joined_texts - 1:-1:joined_texts].tolist(), len(raw)]
            plain = [raw[i:j].decode("utf-8", "replace") for i, j in zip(cuts, cuts[1:])]
            found = ([e.ids for e in self.a.encode_batch_fast(plain, add_special_tokens=False)],
                     self.b.encode([t[1:] for t in plain], num_threads=1))
            ids = [np.array(list(chain.from_iterable(tokens)), np.int32) for tokens in found]
            if joined_texts == 1:
                yield [(i, np.repeat(own, [len(t) for t in tokens])) for i, tokens in zip(ids, found)]
                continue
            reached = [np.cumsum(vocabulary.lengths[i]) for i, vocabulary in zip(ids, self.bytes)]
            if all(len(r) and r[-1] == ends[-1] and np.isin(ends, r).all() for r in reached):
                yield [(i, own[np.searchsorted(ends, r)]) for i, r in zip(ids, reached)]
            else:
                yield from self._encode_some(texts, own, 1)

    def _pairs(self, texts: Flat, named: bool):
        (ids, owners), count = self._encode(texts), len(texts.starts)
        same = np.ones(count, bool)
        for tokens, owner, vocabulary in zip(ids, owners, self.bytes):
            same &= _gives_back(tokens, owner, vocabulary, texts)
        kept = [same[owner] for owner in owners]
        ids, owners = [x[k] for x, k in zip(ids, kept)], [x[k] for x, k in zip(owners, kept)]
        # All kept stretches behind one another: a token ends where its bytes and those before it do.
        ends = [np.cumsum(vocabulary.lengths[tokens]) for tokens, vocabulary in zip(ids, self.bytes)]
        border = np.intersect1d(*ends, assume_unique=True)
        groups = [np.searchsorted(border, e) for e in ends]
        size_a, size_b = (np.bincount(g, minlength=len(border)) for g in groups)
        links = size_b[groups[0]]
        pairs = (np.repeat(ids[0], links).astype(np.uint64) << np.uint64(32)
                 | ids[1][spread((np.cumsum(size_b) - size_b)[groups[0]], links)].astype(np.uint64))
        of_group = owners[0][np.cumsum(size_a) - 1]
        sizes = [np.bincount(x, minlength=count) for x in (*owners, of_group, np.repeat(owners[0], links))]
        names = self._names(ids, owners, groups, size_a, size_b, count) if named else Flat.of([])
        return np.stack(sizes, 1), pairs, names, same

    def _names(self, ids, owners, groups, size_a: np.ndarray, size_b: np.ndarray, count: int) -> Flat:
        """Each stretch's groups as text, ``a1,a2|b1;a3|b2,b3;``."""
        places = (np.arange(len(ids[0])) + (np.cumsum(size_b) - size_b)[groups[0]],
                  np.arange(len(ids[1])) + np.cumsum(size_a)[groups[1]])
        tokens, owner = np.empty((2, len(ids[0]) + len(ids[1])), np.int64)
        for place, own, of in zip(places, ids, owners):
            tokens[place], owner[place] = own, of
        data, length = self.digits.take(tokens), self.digits.lengths[tokens]
        ends = np.cumsum(length) - 1
        data[ends[places[0][np.cumsum(size_a) - 1]]] = ord("|")
        data[ends[places[1][np.cumsum(size_b) - 1]]] = ord(";")
        lengths = np.bincount(owner, length, count).astype(np.int64)
        return Flat(data, np.cumsum(lengths) - lengths, lengths)


def _gives_back(tokens: np.ndarray, owner: np.ndarray, vocabulary: Flat, texts: Flat) -> np.ndarray:
    """Which texts the joined bytes of their tokens are equal to."""
    same = np.bincount(owner, vocabulary.lengths[tokens], len(texts.starts)) == texts.lengths
    kept = np.flatnonzero(same)
    different = vocabulary.take(tokens[same[owner]]) != texts.take(kept)
    same[kept[np.unique(np.searchsorted(np.cumsum(texts.lengths[kept]), np.flatnonzero(different), "right"))]] = False
    return same


def _usual(texts: Flat) -> np.ndarray:
    """Which texts are a space and then only ASCII characters or Latin letters, so that no token joins two of them."""
    odd = np.concatenate(([0], np.cumsum(~_USUAL[texts.data])))
    inside = odd[texts.starts + texts.lengths] - odd[np.minimum(texts.starts + 1, len(texts.data))]
    return (texts.lengths > 1) & (inside == 0) & (texts.data[np.minimum(texts.starts, len(texts.data) - 1)] == 0x20)


def _borders(data: np.ndarray) -> np.ndarray:
    """Single spaces between other characters than white space and control characters: no token crosses these."""
    solid = data > 0x20
    solid[0x7F == data] = False
    at = np.flatnonzero(data[1:-1] == 0x20) + 1
    at = at[solid[at - 1] & solid[at + 1]]
    padded = np.concatenate((np.zeros(3, np.uint8), data, np.zeros(3, np.uint8))).astype(np.int32)
    wide = np.zeros(len(at), bool)
    for size in (2, 3):
        for first in (at + 3 - size, at + 4):
            wide |= np.isin(sum(padded[first + i] << 8 * (size - 1 - i) for i in range(size)), _WIDE_SPACES)
    return at[~wide]


@functools.cache
def _aligner(path_a: str, path_b: str) -> Aligner:
    """The tokenizers of a Python worker; they hold no texts."""
    return Aligner(path_a, path_b)


def _aligned(texts: pa.Array, paths: tuple[str, str], named: bool = True):
    """Links of a few megabytes of texts at a time, and the index of the first text.  Null and empty texts have none."""
    for first, data, offsets in text_blocks(texts, _TEXT_BYTES):
        empty = offsets[1:] == offsets[:-1]
        spaced = np.insert(data, offsets[:-1][~empty], 0x20)
        borders = offsets + np.concatenate(([0], np.cumsum(~empty)))
        yield first, _aligner(*paths).align(spaced, borders, named)


def _whole(links: Links) -> np.ndarray:
    """Whether both tokenizers give back the whole of each text."""
    broken = np.concatenate(([0], np.cumsum(~links.same[links.stretch])))
    return broken[links.first[1:]] == broken[links.first[:-1]]


def _text_links(links: Links) -> tuple[np.ndarray, np.ndarray]:
    """Text and place in ``links.pairs`` of every link of every whole text."""
    whole = np.repeat(_whole(links), np.diff(links.first))
    stretch, text = links.stretch[whole], np.repeat(np.arange(len(links.first) - 1), np.diff(links.first))[whole]
    count = links.sizes[:, 3]
    return np.repeat(text, count[stretch]), spread((np.cumsum(count) - count)[stretch], count[stretch])


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each run ``first[i]:first[i + 1]`` of rows."""
    total = np.concatenate((np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, 0)))
    return total[first[1:]] - total[first[:-1]]


def _added(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in order, with the sums of their counts."""
    order = np.argsort(pairs, kind="stable")
    starts, _ = runs(pairs[order])
    return pairs[order][starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def _count_pairs(paths: tuple[str, str]):
    """In how many texts of a task each pair is linked, packed by bucket."""
    def run(batches):
        pairs, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for _, links in _aligned(batch.column(0), paths, named=False):
                kinds, kind = np.unique(links.pairs, return_inverse=True)
                text, at = _text_links(links)
                linked = np.unique(text * len(kinds) + kind[at]) % max(len(kinds), 1)
                own = np.bincount(linked, minlength=len(kinds))
                pairs, counts = _added(np.concatenate((pairs, kinds[own > 0])), np.concatenate((counts, own[own > 0])))
        order, parts = by_bucket(bucket_of(mix(pairs >> np.uint64(32)), _BUCKETS), _BUCKETS)
        yield pa.RecordBatch.from_arrays(
            [pa.array([b for b, _, _ in parts], pa.int32()),
             pa.array([TaskContext.get().partitionId()] * len(parts), pa.int64()),
             pa.array([pack(pairs[order[i:j]]) for _, i, j in parts], pa.binary()),
             pa.array([pack(counts[order[i:j]]) for _, i, j in parts], pa.binary())],
            names=["bucket", "part", "pairs", "counts"])
    return run


def in_tree(space: Workspace, rows: DataFrame, parts: int, merge, name: str) -> DataFrame:
    """Merge all parts of each bucket, ``FAN_IN`` in a task, until each bucket has one row."""
    step = 0
    while parts > 1 or not step:
        rows = space.write(rows.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("bucket", "part")
                           .applyInArrow(merge, rows.schema), f"{name}{step}")
        parts, step = -(-parts // FAN_IN), step + 1
    return rows


def _row(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table({"bucket": table["bucket"][:1], "part": table["part"][:1],
                     **{name: pa.array([pack(values)], pa.binary()) for name, values in columns.items()}})


def _distinct_pairs(table: pa.Table) -> pa.Table:
    """The pairs of some tasks, each once, in the order of their perfect hash."""
    pairs = np.unique(joined(table["pairs"], np.uint64))
    ordered = np.empty_like(pairs)
    ordered[PerfectHash.of(pairs).numbers(pairs)] = pairs
    return _row(table, pairs=ordered)


def _dense_counts(table: pa.Table, known: pa.Table) -> pa.Table:
    """The counts of some tasks as one array, in the order of the perfect hash of the bucket's pairs."""
    pairs = joined(known["pairs"], np.uint64)
    total = np.zeros(len(pairs), np.int64)
    number = PerfectHash.of(pairs).numbers
    for own, counts in zip(table["pairs"], table["counts"]):
        total[number(np.frombuffer(own.as_buffer(), np.uint64))] += np.frombuffer(counts.as_buffer(), np.int64)
    return _row(table, counts=total)


def _add_counts(table: pa.Table) -> pa.Table:
    return _row(table, counts=sum(np.frombuffer(x.as_buffer(), np.int64) for x in table["counts"]))


class Lookup(NamedTuple):
    """Counts of pairs, found by perfect hash; ``keys`` verifies that a pair is one of them."""

    hash: PerfectHash
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    @classmethod
    def of(cls, pairs: np.ndarray, counts: np.ndarray) -> Lookup:
        """``pairs`` with all pairs of their A ids."""
        found = PerfectHash.of(pairs)
        at = found.numbers(pairs)
        first = (pairs >> np.uint64(32)).astype(np.int64)
        highest = np.zeros(first.max(initial=-1) + 1, np.int64)
        np.maximum.at(highest, first, counts)
        keys, ordered, best = np.empty_like(pairs), np.empty_like(counts), np.empty(len(pairs), bool)
        keys[at], ordered[at], best[at] = pairs, counts, counts == highest[first]
        return cls(found, keys, ordered, best)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """Count and whether it is the A id's highest, for each pair; zeros for pairs outside."""
        result = np.zeros((len(pairs), 2), np.int64)
        at = self.hash.numbers(pairs)
        inside = np.flatnonzero(at >= 0)
        inside = inside[self.keys[at[inside]] == pairs[inside]]
        result[inside, 0], result[inside, 1] = self.counts[at[inside]], self.best[at[inside]]
        return result


def _digests(links: Links, whole: np.ndarray) -> list[str]:
    found = []
    for i, j, ok in zip(links.first.tolist(), links.first[1:].tolist(), whole.tolist()):
        groups = links.names.take(links.stretch[i:j]) if ok else ()
        found.append(sha256(groups[:-1]).hexdigest() if len(groups) else "")
    return found


def _look_up(shared, paths: tuple[str, str], last: bool):
    """Align texts again and add up what the shared part of the counts says of their links."""
    def run(batches):
        for batch in batches:
            for first, links in _aligned(batch["text"], paths, named=last):
                rows = batch.slice(first, len(links.first) - 1)
                whole = _whole(links)
                starts = np.concatenate(([0], np.cumsum(links.sizes[:, 3])))
                found = _sums(_sums(shared.value.find(links.pairs), starts)[links.stretch], links.first) * whole[:, None]
                columns = {"id": rows["id"]}
                if last:
                    sizes = _sums(links.sizes[links.stretch], links.first) * whole[:, None]
                    columns |= dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, sizes.T.copy())))
                else:
                    columns["text"] = rows["text"]
                for name, values in zip(("n_best", "count_sum"), found.T[::-1]):
                    columns[name] = pa.array(values + rows[name].to_numpy())
                if last:
                    columns["groups_sha256"] = pa.array(_digests(links, whole))
                yield pa.RecordBatch.from_pydict(columns)
    return run


def tokenizer_links(docs: DataFrame, path_a: str | None = None, path_b: str | None = None, id_col: str = "doc_id",
                    text_col: str = "text", table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers cover each text, and how usual their links are in the corpus.

    Both encode a space and then the text.  Columns: the id; ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links``; ``n_best``, the links whose pair of ids is
    linked in as many documents as any pair of their A id; ``count_sum``, the
    sum of these numbers of documents over all links; and ``groups_sha256`` of
    the groups' ids, written ``a1,a2|b1;a3|b2``.

    A text that is null or empty, or that a tokenizer does not give back byte by
    byte, has no tokens: zeros and an empty digest.  Rows that repeat an id are
    documents of their own.  Further columns are ignored.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "alignment")
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = (path_a or os.path.join(folder, "byte_bpe_50k.json"), path_b or os.path.join(folder, "piece_bpe_32k.model"))
    counted = space.write(docs.select(text_col).mapInArrow(_count_pairs(paths), _COUNTS), "counted")
    tasks = (counted.agg(F.max("part")).first()[0] or 0) + 1
    pairs = in_tree(space, counted.select("bucket", "part", "pairs"), tasks, _distinct_pairs, "pairs")
    groups = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(-(-tasks // FAN_IN) - 1).cast("long")))
    vectors = (counted.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("bucket", "part")
               .cogroup(pairs.select("bucket", groups.alias("part"), "pairs").groupBy("bucket", "part"))
               .applyInArrow(_dense_counts, "bucket int, part long, counts binary"))
    counts = in_tree(space, space.write(vectors, "vectors"), -(-tasks // FAN_IN), _add_counts, "counts")
    table = pairs.select("bucket", "pairs").join(counts.select("bucket", "counts"), "bucket")

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_best"),
                       F.lit(0).cast("long").alias("count_sum"))
    sizes = sorted(tuple(r) for r in table.select("bucket", F.octet_length("pairs") / 8).collect())
    buckets = _parts(sizes, table_pairs)
    for number, part in enumerate(buckets):
        last = number + 1 == len(buckets)
        found = table.where(F.col("bucket").isin(part)).toArrow()
        keys = [joined(found["pairs"], np.uint64), joined(found["counts"], np.int64)]
        kind = rows.schema["id"].dataType.simpleString()
        schema = f"id {kind}, {_RESULT}" if last else rows.schema
        rows = rows.mapInArrow(_look_up(spark.sparkContext.broadcast(Lookup.of(*keys)), paths, last), schema)
        rows = rows if last else space.write(rows, f"rows{number}")
    return rows.withColumnRenamed("id", id_col)


def _parts(sizes: list[tuple[int, float]], most: int) -> list[list[int]]:
    """Buckets in parts of at most ``most`` pairs, or of a single bucket."""
    parts, free = [[]], most
    for bucket, size in sizes:
        if size > free and parts[-1]:
            parts.append([])
            free = most
        parts[-1].append(bucket)
        free -= size
    return parts
