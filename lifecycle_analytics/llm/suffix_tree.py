"""Log probabilities of texts under a probabilistic suffix tree over words.

The states of the tree are contexts whose next-word distribution diverges from
that of their own longest suffix.  Each distribution is smoothed towards that
suffix's, down to the plain word frequencies at the root.  A word is scored in
the longest state that its preceding words end with.  States name the common
words among their next words; all others share the rest of the probability by
their frequency.

The tree is kept in two parts.  Its frequent contexts make up at least
``STATE_SHARE`` of all training positions each, so they are few and sent to all
tasks.  All other contexts of up to ``depth`` words are kept however rare, if
they foretell the next word, so they grow with the corpus.  Each position whose
context goes beyond the frequent ones is sent to the bucket of the first context
that does, packed in arrays (``exchange``); all longer contexts with that suffix
meet there and are learnt and applied in one go.  The word frequencies are kept
in buckets likewise.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifecycle_analytics.llm.exchange import (add_slices, bucket_count, bucket_of, by_bucket, joined, pack, runs,
                                              slices, squeeze, squeeze_repeating, stretched)
from lifecycle_analytics.llm.words import SPACED, mix, split_words, text_blocks
from lifecycle_analytics.llm.workspace import Workspace

STATE_SHARE = 1 / 2000
COMMON_SHARE = 1e-5
LEAST_DIVERGENCE = 0.01
SMOOTHING = 50.0
_BUCKET_TEXT = 64 << 20

#: A bucket's contexts are learnt in so many parts, one after the other, to save memory.
_PARTS = 8

#: A rarer context and its next word are one number: the leading bits of the context's hash, then in this many bits
#: the next word's place among the common ones.
_NEXT_BITS = np.uint64(17)

#: The filter of repeated words takes this many bits for each, but no more than the second number in all.
_FILTER_BITS, _MOST_FILTER_BITS = 8, 1 << 29
_SLICE = 1 << 16

#: The hash that stands for the end of a text.
END = mix(np.array([0x656E64], np.uint64))[0]

_VOCABULARY = "bucket int, words binary, counts binary"
_BY_CONTEXT = "bucket int, texts binary, runs binary, trained binary, known binary, words binary"
_BY_TEXT = "bucket int, texts binary, runs binary, words binary"


class Tree(NamedTuple):
    """``symbols`` are the frequent words' hashes in order; symbol 0 is any other word.

    ``steps[d]`` leads from a context of d + 1 words and a next symbol to the
    context one word longer, or to 0.  ``gains[d]`` holds, for each context of
    d + 1 words and next common word's place, the log10 ratio to the plain
    frequency.
    """

    symbols: np.ndarray
    steps: list[np.ndarray]
    gains: list[np.ndarray]


def _tokens(texts: pa.Array):
    """Word hashes of a few megabytes of texts, each text closed by END, and the texts' borders."""
    for first, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, SPACED)
        yield first, np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(offsets))


def lookup(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """One more than each value's place in ``ordered``, or 0."""
    if not len(ordered):
        return np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at + 1, 0)


def contexts(tokens: np.ndarray, tree: Tree) -> list[np.ndarray]:
    """The frequent contexts of each length that precede each token (0: none)."""
    symbol = lookup(tokens, tree.symbols)
    end = lookup(np.array([END]), tree.symbols)[0]
    before = np.concatenate(([end], symbol[:-1]))
    found = [before]
    for step in tree.steps:
        longer = step[np.concatenate(([0], found[-1][:-1])), before]
        longer[before == end] = 0
        found.append(longer)
    return found


def _count_words(buckets: int):
    def run(batches):
        for batch in batches:
            trained = batch["trained"].to_numpy(zero_copy_only=False)
            words, counts = [], []
            for first, tokens, borders in _tokens(batch["text"]):
                kept = np.repeat(trained[first:first + len(borders) - 1], np.diff(borders))
                found = np.unique(tokens[kept], return_counts=True)
                words.append(found[0])
                counts.append(found[1])
            if words:
                yield _packed(*_summed(np.concatenate(words), np.concatenate(counts)), buckets)
    return run


def _summed(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(words, kind="stable")
    starts, _ = runs(words[order])
    return words[order][starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def _packed(words: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    order, parts = by_bucket(bucket_of(words, buckets), buckets)
    return pa.RecordBatch.from_arrays(
        [pa.array([b for b, _, _ in parts], pa.int32()),
         pa.array([pack(words[order[i:j]]) for _, i, j in parts], pa.binary()),
         pa.array([pack(counts[order[i:j]].astype(np.int64)) for _, i, j in parts], pa.binary())],
        names=["bucket", "words", "counts"])


def _add_words(table: pa.Table) -> pa.Table:
    words, counts = _summed(joined(table["words"], np.uint64), joined(table["counts"], np.int64))
    return pa.table({"bucket": table["bucket"][:1], "words": pa.array([pack(words)], pa.binary()),
                     "counts": pa.array([pack(counts)], pa.binary())})


def _common(vocabulary: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Words counted at least ``least`` times, in order of their hashes, with their counts."""
    def run(batches):
        for batch in batches:
            for words, counts in zip(batch["words"], batch["counts"]):
                words, counts = np.frombuffer(words.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([pack(words[counts >= least])], pa.binary()),
                                                  pa.array([pack(counts[counts >= least])], pa.binary())],
                                                 names=["words", "counts"])

    found = vocabulary.mapInArrow(run, "words binary, counts binary").toArrow()
    return _summed(joined(found["words"], np.uint64), joined(found["counts"], np.int64))


def _count_next(shared, sizes: tuple[int, int]):
    """How often each common word follows each of the longest contexts that ``shared`` knows."""
    def run(batches):
        tree, common = shared.value
        total = np.zeros(sizes[0] * sizes[1], np.int64)
        for batch in batches:
            trained = batch["trained"].to_numpy(zero_copy_only=False)
            for first, tokens, borders in _tokens(batch["text"]):
                state = contexts(tokens, tree)[-1]
                kept = np.repeat(trained[first:first + len(borders) - 1], np.diff(borders)) & (state > 0)
                np.add.at(total, state[kept] * sizes[1] + lookup(tokens[kept], common), 1)
        yield slices(total)
    return run


def grow(docs: DataFrame, symbols: np.ndarray, common: np.ndarray, plain: np.ndarray, total: int, depth: int) -> Tree:
    """The frequent contexts of ``docs`` (text, trained).

    ``plain`` has the probability of each ``common`` word, behind that of all others.
    """
    context = docs.sparkSession.sparkContext
    width = len(symbols) + 1
    end = int(lookup(np.array([END]), symbols)[0])
    places = lookup(symbols, common)
    tree = Tree(symbols, [], [])
    parents = [plain] * width
    suffix = np.zeros(width, np.int64)
    for level in range(depth):
        count = len(parents)
        follow = add_slices(docs.mapInArrow(_count_next(context.broadcast((tree, common)), (count, len(plain))),
                                            "slice int, counts binary"))
        follow = follow.reshape(count, -1) if len(follow) else np.zeros((count, len(plain)), np.int64)
        gains, chances = np.zeros((count, len(plain)), np.float32), [plain] * count
        for i in range(1, count):
            often, number = follow[i], follow[i].sum()
            chance = (often + SMOOTHING * parents[i]) / (number + SMOOTHING)
            seen = often > 0
            apart = (often[seen] - 1 + SMOOTHING * parents[i][seen]) / (number - 1 + SMOOTHING) / parents[i][seen]
            if np.sum(often[seen] * np.log2(apart)) < LEAST_DIVERGENCE * number:
                chance = parents[i]
            chances[i] = chance
            gains[i] = np.log10(chance / plain)
        tree.gains.append(gains)
        frequent = np.zeros((count, width), bool)
        frequent[:, 1:] = follow[:, places] >= STATE_SHARE * total
        frequent[:, [0, end]] = False
        frequent[0] = False
        if level + 1 == depth or not frequent.any():
            break
        step = np.zeros((count, width), np.int64)
        step[frequent] = np.arange(1, frequent.sum() + 1)
        tree.steps.append(step)
        # The longest suffix of context i and then symbol s is that of i, and then s.
        heads, lasts = np.nonzero(frequent)
        shorter = lasts if level == 0 else tree.steps[level - 1][suffix[heads], lasts]
        parents = [plain, *(chances[k] for k in shorter)]
        suffix = np.concatenate(([0], shorter))
    return tree


def frequent_gains(found: list[np.ndarray], place: np.ndarray, tree: Tree) -> np.ndarray:
    """What the longest frequent context says of each next word, by its place among the common ones."""
    gain = np.zeros(len(place), np.float32)
    for state, gains in zip(found, tree.gains):
        at = np.flatnonzero(state)
        gain[at] = gains[state[at], place[at]]
    return gain


def _score_common(shared):
    """Per text: its tokens, and what the tree and the common words' counts say of it."""
    def run(batches):
        tree, common, counts, _ = shared.value
        logs = np.concatenate(([0.0], np.log10(counts + 0.5)))
        for batch in batches:
            columns = [[], [], [], []]
            for _, tokens, borders in _tokens(batch["text"]):
                place = lookup(tokens, common)
                gain = frequent_gains(contexts(tokens, tree), place, tree)
                starts = borders[:-1]
                for column, values in zip(columns, (np.ones(len(tokens), np.int64), (place > 0).astype(np.int64),
                                                    logs[place], gain)):
                    column.append(np.add.reduceat(values, starts))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["key"], *(pa.array(np.concatenate(c or [np.zeros(0)]), kind) for c, kind in
                                              zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64())))],
                names=["id", "key", "n_tokens", "n_known", "logs", "gain"])
    return run


def repeated_words(vocabulary: DataFrame) -> np.ndarray:
    """A filter of the words that occur more than once in training, as packed bits.

    It takes in other words by chance, and more of them once its size is at its
    bound; they only cost room in the shuffle.
    """
    repeated = vocabulary.mapInArrow(_count_repeated, "n long").agg(F.sum("n")).first()[0] or 0
    size = min(max(_FILTER_BITS * repeated, 1 << 16), _MOST_FILTER_BITS)
    size = 1 << (size - 1).bit_length()
    parts = (vocabulary.mapInArrow(_filter_places(size), "slice int, places binary").groupBy("slice")
             .applyInArrow(_filter_slice(size), "slice int, bits binary").collect())
    bits = np.zeros(size >> 3, np.uint8)
    for number, part in parts:
        bits[number * (_SLICE >> 3):][:len(part)] = np.frombuffer(part, np.uint8)
    return bits


def _words_repeated(batch) -> np.ndarray:
    words, counts = joined(batch["words"], np.uint64), joined(batch["counts"], np.int64)
    return words[counts > 1]


def _count_repeated(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"n": [len(_words_repeated(batch))]})


def _filter_places(size: int):
    def run(batches):
        for batch in batches:
            places = np.sort(_filter_place(_words_repeated(batch), size))
            starts, count = runs(places // _SLICE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(places[starts] // _SLICE, pa.int32()),
                 pa.array([pack(places[i:i + n].astype(np.uint32)) for i, n in zip(starts, count)], pa.binary())],
                names=["slice", "places"])
    return run


def _filter_slice(size: int):
    def run(table: pa.Table) -> pa.Table:
        bits = np.zeros(min(size, _SLICE), bool)
        bits[joined(table["places"], np.uint32) % _SLICE] = True
        return pa.table({"slice": table["slice"][:1], "bits": pa.array([pack(np.packbits(bits))], pa.binary())})
    return run


def _filter_place(words: np.ndarray, size: int) -> np.ndarray:
    return (mix(words) & np.uint64(size - 1)).astype(np.int64)


def may_repeat(words: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """False only for words that occur once in training or not at all."""
    place = _filter_place(words, 8 * len(bits))
    return (bits[place >> 3] << (place & 7) & 128) > 0


def longer_contexts(tokens: np.ndarray, borders: np.ndarray, tree: Tree, common: np.ndarray, repeated: np.ndarray,
                    depth: int):
    """Positions whose context goes beyond the frequent ones and may occur more than once.

    Returns where they are; a hash of the shortest context that is not frequent;
    the length of the longest frequent one; and the words as codes, the next one
    first and then backwards.  A common word's code is its place.  0 stands for
    any other next word, and where the context ends: at the text's start, which
    itself counts as a word, or before a word that is not among the ``repeated``
    ones, since no context with it can be kept.
    """
    place, found = lookup(tokens, common), contexts(tokens, tree)
    known = sum((state > 0).astype(np.uint8) for state in found)
    ahead = np.arange(len(tokens)) - np.repeat(borders[:-1], np.diff(borders)) + 1
    at = np.flatnonzero(known < np.minimum(ahead, depth))
    codes = np.where(place > 0, place.astype(np.uint32), (tokens >> np.uint64(32)).astype(np.uint32) | np.uint32(1 << 31))
    codes[(place == 0) & ~may_repeat(tokens, repeated) & (tokens != END)] = 0
    words = np.zeros((len(at), depth + 1), np.uint32)
    words[:, 0] = place[at]
    for back in range(1, depth + 1):
        inside = np.flatnonzero((ahead[at] >= back) & ((words[:, back - 1] > 0) if back > 1 else True))
        words[inside, back] = codes[np.maximum(at[inside] - back, -1)]
    kept = words[np.arange(len(at)), known[at].astype(np.int64) + 1] > 0
    at, words = at[kept], words[kept]
    backwards = [np.maximum(at - back, -1) for back in range(1, depth + 1)]
    return at, _shortest([tokens[i] for i in backwards], known[at]), known[at], words


def known_gains(known: np.ndarray, words: np.ndarray, tree: Tree, symbol: np.ndarray) -> np.ndarray:
    """What the frequent contexts say of the positions of ``longer_contexts``; ``symbol`` has that of each common word."""
    gain = np.zeros(len(known), np.float32)
    for length, gains in enumerate(tree.gains, 1):
        at = np.flatnonzero(known == length)
        state = symbol[words[at, length]]
        for back in range(length - 1, 0, -1):
            state = tree.steps[length - 1 - back][state, symbol[words[at, back]]]
        gain[at] = gains[state, words[at, 0]]
    return gain


def _shortest(backwards: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    """A hash of the last ``known`` + 1 words before each position."""
    context = np.zeros(len(known), np.uint64)
    for back, words in enumerate(backwards):
        inside = np.flatnonzero(known >= back)
        context[inside] = mix(context[inside] + words[inside].astype(np.uint64))
    return context


def _with_next(context: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (context >> _NEXT_BITS << _NEXT_BITS) | place.astype(np.uint64)


def context_gains(known: np.ndarray, gains: np.ndarray, words: np.ndarray, trained: np.ndarray,
                  plain: np.ndarray) -> np.ndarray:
    """What contexts beyond the frequent ones add to the log10 ratio of each position.

    The arguments are columns of ``longer_contexts`` for all positions of some
    contexts, and whether each belongs to training.  Contexts grow by one word a
    step.  One is kept if it foretells each of its next words, learnt from its
    other occurrences only, better by ``LEAST_DIVERGENCE`` bits on average than
    its longest suffix does.  One that occurs less than twice in training cannot
    be, nor can any that ends with it.
    """
    ratio = 10.0 ** gains.astype(np.float64)
    apart = ratio.copy()
    active, depth = np.arange(len(words)), words.shape[1] - 1
    pairs = _with_next(_shortest(list(words.T[1:]), known), words[:, 0])
    for longer in range(2, depth + 2):
        if not len(active):
            break
        order = np.argsort(pairs)
        active, pairs = active[order], pairs[order]
        starts, lengths = runs(pairs)
        firsts, kinds = runs(pairs[starts] >> _NEXT_BITS)
        often = np.add.reduceat(trained[active].astype(np.int64), starts)
        total = np.add.reduceat(often, firsts)
        number = np.repeat(total, kinds) + SMOOTHING
        chance = plain[(pairs[starts] & np.uint64((1 << int(_NEXT_BITS)) - 1)).astype(np.int64)]
        before, apart_before = ratio[active[starts]], apart[active[starts]]
        left = (np.maximum(often - 1, 0) / chance + SMOOTHING * apart_before) / (number - 1)
        kept = (np.add.reduceat(often * np.log2(left / apart_before), firsts) >= LEAST_DIVERGENCE * total) & (total > 1)
        each = np.repeat(kept, kinds)
        ratio[active] = np.repeat(np.where(each, (often / chance + SMOOTHING * before) / number, before), lengths)
        apart[active] = np.repeat(np.where(each, left, apart_before), lengths)
        back = known[active].astype(np.int64) + longer
        word = np.where(back <= depth, words[active, np.minimum(back, depth)], 0)
        goes_on = np.repeat(np.repeat(total > 1, kinds), lengths) & (word > 0)
        active, context = active[goes_on], pairs[goes_on] >> _NEXT_BITS << _NEXT_BITS
        pairs = _with_next(mix(context + word[goes_on].astype(np.uint64)), words[active, 0])
    return np.log10(ratio) - gains


def _send_contexts(shared, buckets: int, depth: int):
    """The positions of ``longer_contexts``, packed by bucket."""
    def run(batches):
        tree, common, _, repeated = shared.value
        for batch in batches:
            keys, trained = batch["key"].to_numpy(), batch["trained"].to_numpy(zero_copy_only=False)
            for first, tokens, borders in _tokens(batch["text"]):
                at, context, *columns = longer_contexts(tokens, borders, tree, common, repeated, depth)
                owner = np.searchsorted(borders, at, "right") - 1 + first
                order, parts = by_bucket(bucket_of(context, buckets), buckets)
                owner, columns = owner[order], [c[order] for c in columns]
                rows = []
                for bucket, i, j in parts:
                    starts, lengths = runs(owner[i:j])
                    texts = owner[i:j][starts]
                    known, words = (c[i:j] for c in columns)
                    rows.append((bucket, pack(keys[texts]), squeeze(lengths.astype(np.int32)), squeeze(trained[texts]),
                                 squeeze(known), squeeze_repeating(words)))
                names = [c.split()[0] for c in _BY_CONTEXT.split(", ")]
                kinds = [pa.int32()] + [pa.binary()] * (len(names) - 1)
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                                 names=names)
    return run


def _score_contexts(shared, buckets: int, depth: int):
    """What the contexts of one bucket add to each text, packed by buckets of texts."""
    def run(table: pa.Table) -> pa.Table:
        tree, plain, symbol = shared.value
        lengths = stretched(table["runs"], np.int32).astype(np.int64)
        known, words = stretched(table["known"], np.uint8), stretched(table["words"], np.uint32, depth + 1, repeating=True)
        columns = (known, known_gains(known, words, tree, symbol), words, np.repeat(stretched(table["trained"], bool), lengths))
        part = (_shortest(list(columns[2].T[1:]), columns[0]) % np.uint64(_PARTS)).astype(np.uint8)
        gain = np.zeros(len(part))
        for number in range(_PARTS):
            at = np.flatnonzero(part == number)
            gain[at] = context_gains(*(c[at] for c in columns), plain)
        sums = np.add.reduceat(gain, np.cumsum(lengths) - lengths) if len(lengths) else gain
        keys, sums = joined(table["texts"], np.int64)[sums != 0], sums[sums != 0]
        order, parts = by_bucket(bucket_of(keys.view(np.uint64), buckets), buckets)
        return pa.table({"bucket": pa.array([b for b, _, _ in parts], pa.int32()),
                         "texts": pa.array([pack(keys[order[i:j]]) for _, i, j in parts], pa.binary()),
                         "gains": pa.array([pack(sums[order[i:j]]) for _, i, j in parts], pa.binary())})
    return run


def _add_gains(table: pa.Table) -> pa.Table:
    keys, gains = _summed(joined(table["texts"], np.int64), joined(table["gains"], np.float64))
    return pa.table({"key": keys, "gain": gains})


def _send_rare(shared, buckets: int):
    """The words of each text that are not common, packed by bucket."""
    def run(batches):
        _, common, _, _ = shared.value
        for batch in batches:
            keys = batch["key"].to_numpy()
            for first, tokens, borders in _tokens(batch["text"]):
                at = np.flatnonzero(lookup(tokens, common) == 0)
                words = tokens[at]
                owner = np.searchsorted(borders, at, "right") - 1 + first
                order, parts = by_bucket(bucket_of(words, buckets), buckets)
                owner, words = owner[order], words[order]
                rows = [(b, owner[i:j][s], n, words[i:j]) for b, i, j in parts for s, n in [runs(owner[i:j])]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int32()), pa.array([pack(keys[r[1]]) for r in rows], pa.binary()),
                     pa.array([squeeze(r[2].astype(np.int32)) for r in rows], pa.binary()),
                     pa.array([squeeze_repeating(r[3]) for r in rows], pa.binary())], names=["bucket", "texts", "runs", "words"])
    return run


def _score_rare(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
    words, counts = joined(vocabulary["words"], np.uint64), joined(vocabulary["counts"], np.int64)
    place = lookup(stretched(texts["words"], np.uint64, repeating=True), words)
    logs = np.log10(np.concatenate(([0], counts)) + 0.5)[place]
    lengths = stretched(texts["runs"], np.int32).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    return pa.table({"key": joined(texts["texts"], np.int64),
                     "n_known": np.add.reduceat((place > 0).astype(np.int64), starts) if len(starts) else starts,
                     "logs": np.add.reduceat(logs, starts) if len(starts) else logs})


def text_scores(docs: DataFrame, trained: Column, depth: int = 3, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probabilities of all whole texts, learnt from those that ``trained`` marks.

    Tokens are the words between ASCII white space, A-Z in lower case, and one
    end per text.  Columns: the id, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` from the plain frequencies and
    ``score`` from the suffix tree, whose contexts have up to ``depth``
    words.  A null text is empty.  Rows that repeat an id are scored together,
    as one document of several texts.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "suffix-tree")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("key"), F.col(text_col).alias("text"),
                       F.coalesce(trained, F.lit(False)).alias("trained"))
    learning = rows.where("trained").select("text", "trained")
    buckets = bucket_count(docs, text_col, _BUCKET_TEXT)
    vocabulary = space.write(learning.mapInArrow(_count_words(buckets), _VOCABULARY).groupBy("bucket")
                             .applyInArrow(_add_words, _VOCABULARY), "vocabulary")
    known, total = 0, 0
    for words, number in vocabulary.mapInArrow(_totals, "words long, tokens long").collect():
        known, total = known + words, total + number
    common, counts = _common(vocabulary, max(1.0, COMMON_SHARE * total))
    scale = total + 0.5 * (known + 1)
    frequent = counts >= STATE_SHARE * total
    chances = (counts + 0.5) / scale
    plain = np.concatenate(([1 - chances.sum()], chances))
    tree = grow(learning, common[frequent], common, plain, total, depth)
    shared = spark.sparkContext.broadcast((tree, common, counts, repeated_words(vocabulary)))
    kind = rows.schema["id"].dataType.simpleString()
    whole = rows.select("id", "key", "text").mapInArrow(
        _score_common(shared), f"id {kind}, key long, n_tokens long, n_known long, logs double, gain double")
    rare = (rows.select("key", "text").mapInArrow(_send_rare(shared, buckets), _BY_TEXT)
            .groupBy("bucket").cogroup(vocabulary.groupBy("bucket"))
            .applyInArrow(_score_rare, "key long, n_known long, logs double"))
    symbol = np.concatenate(([0], lookup(common, tree.symbols)))
    buckets *= 4
    added = (rows.select("key", "text", "trained").mapInArrow(_send_contexts(shared, buckets, depth), _BY_CONTEXT)
             .groupBy("bucket").applyInArrow(_score_contexts(spark.sparkContext.broadcast((tree, plain, symbol)), buckets, depth),
                                             "bucket int, texts binary, gains binary")
             .groupBy("bucket").applyInArrow(_add_gains, "key long, gain double"))
    parts = whole.unionByName(rare, allowMissingColumns=True).unionByName(added, allowMissingColumns=True)
    sums = parts.groupBy("key").agg(F.max("id").alias(id_col),
                                    *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "logs", "gain")))
    base = F.col("logs") - F.col("n_tokens") * float(np.log10(scale))
    return sums.select(id_col, "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
                       base.alias("base_score"), (base + F.col("gain")).alias("score"))


def _totals(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict(
            {"words": [len(x.as_buffer()) // 8 for x in batch["words"]],
             "tokens": [int(np.frombuffer(x.as_buffer(), np.int64).sum()) for x in batch["counts"]]})
