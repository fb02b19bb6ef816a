"""Removes text that repeats byte for byte, wherever it stands in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts earlier.
Strings that are equal contain the same ``_GRAM`` bytes with the smallest hash,
their anchor, at the same place.  The hashes of all anchors are counted first.
Each that occurs again then takes along a fragment: the bytes of all strings that
it anchors.  Equal strings meet in the anchor's bucket and in the same columns of
their fragments.

A shard, a few megabytes of texts, sends its fragments to each bucket as a
positional Burrows-Wheeler transform: column by column, each in the order of what
stands before it.  A bucket merges the transforms of all shards without sorting
texts again.  It keeps which shard each place of the merged order belongs to, and
refines this interleave by one column at a time.  How many bytes neighbours have
in common follows from the step before, and neighbours with ``length`` bytes in
common are an interval of repeated strings, of which the earliest stays.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecycle_analytics.llm.exchange import bucket_count, bucket_of, by_bucket, joined, pack, runs, squeeze, stretched
from lifecycle_analytics.llm.tokens import spread
from lifecycle_analytics.llm.words import row_hashes, text_blocks

_GRAM = 20
_SHARD_BYTES = 4 << 20
_NONE = np.iinfo(np.int32).max

#: ``texts`` has id and key of texts, ``runs`` how many fragments each has, ``places`` where a fragment's columns
#: begin in its text, ``windows`` its first and last string, and ``found`` strings that repeat within the shard.
_FRAGMENTS = "bucket int, texts binary, runs binary, places binary, windows binary, columns binary, found binary"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``_GRAM`` bytes from each place on that has as many."""
    four = data.astype(np.uint64)
    four[:-1] |= four[1:] << np.uint64(8)
    four[:-2] |= four[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    size = len(data) - _GRAM + 1
    return row_hashes([eight[:size], eight[8:size + 8], four[16:size + 16] & np.uint64(0xFFFFFFFF)])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each string of ``length`` bytes within a text begins, where its anchor is, and the anchor's hash.

    The anchor is the first of the string's grams with the smallest hash.
    """
    width, own = length - _GRAM + 1, np.uint64(16)
    anchor, found = np.empty((2, max(len(data) - length + 1, 0)), np.int64)
    found = found.view(np.uint64)
    # Short pieces stay in the processor's cache.
    for i in range(0, len(anchor), 1 << 15):
        hashes = gram_hashes(data[i:i + (1 << 15) + length - 1])
        least, span = hashes >> own << own | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        least = np.minimum(least[:len(hashes) - width + 1], least[width - span:])
        at = (least & np.uint64(0xFFFF)).astype(np.int64)
        anchor[i:i + len(at)], found[i:i + len(at)] = at + i, hashes[at]
    long = np.maximum(np.diff(offsets) - length + 1, 0)
    begin = spread(offsets[:-1], long)
    return begin, anchor[begin], found[begin]


def _periodic(data: np.ndarray, begin: np.ndarray, anchor: np.ndarray, hashes: np.ndarray, length: int) -> np.ndarray:
    """Whether the strings at ``begin`` repeat the one a few bytes before, as in long lines of one character.

    Such texts have an anchor at every few bytes; without this they would send
    many times their size.  A few such places do no harm and are left to ``merge``.
    """
    found, allowed = np.zeros((2, len(data)), bool)
    new = np.flatnonzero(np.diff(anchor))
    near = anchor[new + 1] - anchor[new]
    near = near[(near > 0) & (near < _GRAM) & (hashes[new + 1] == hashes[new])]
    allowed[begin] = True
    for period in np.flatnonzero(np.bincount(near) > len(new) // 1000).tolist():
        different = np.concatenate(([0], np.cumsum(data[period:] != data[:-period], dtype=np.int32)))
        same = np.flatnonzero(different[length:] == different[:-length])
        found[same[allowed[same] & allowed[same + period]] + period] = True
    return found[begin]


def _equal_before(columns: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which fragments to send, and which repeat one of those; fragments stand in the order of their texts."""
    content = first.astype(np.uint64) << np.uint64(8) | last.astype(np.uint64)
    for column in columns:
        content *= np.uint64(0x9E3779B97F4A7C1D)
        content += column
    _, earliest, number = np.unique(content, return_index=True, return_inverse=True)
    sent = np.zeros(len(content), bool)
    sent[earliest] = True
    return sent, earliest[number]


def transform(columns: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """The positional Burrows-Wheeler transform of each bucket's fragments, side by side.

    ``columns[c]`` has byte c of all fragments, sorted by bucket.  Each result
    column stands in the order of the columns before it, the nearest first.
    """
    result, order = np.empty_like(columns), np.arange(columns.shape[1])
    small = bucket.astype(np.uint16) if bucket.max(initial=0) < 1 << 16 else bucket
    for c, column in enumerate(columns):
        now = column[order]
        result[c] = now[np.argsort(small[order], kind="stable")]
        order = order[np.argsort(now, kind="stable")]
    return result


def merge(columns: np.ndarray, shard: np.ndarray, rank: np.ndarray, first: np.ndarray, last: np.ndarray,
          length: int) -> np.ndarray:
    """Strings that start earlier elsewhere, from the transforms of some shards.

    ``columns`` has the shards' transforms side by side; the other arguments
    describe their fragments: shard, order among all texts, first and last
    string.  Returns whether string s of fragment f is repeated, at ``[s, f]``.
    """
    size = columns.shape[1]
    strings = len(columns) - length + 1
    repeated = np.zeros((strings, size), bool)
    owner = shard.astype(np.uint8 if shard.max(initial=0) < 256 else np.uint16 if shard.max() < 1 << 16 else np.int64)
    fragment, common = np.arange(size), np.zeros(size + 1, np.uint8)
    now = np.empty(size, np.uint8)
    for c, column in enumerate(columns):
        now[np.argsort(owner, kind="stable")] = column
        step = np.argsort(now, kind="stable")
        # Neighbours of the new order have in common what all neighbours between them had, and this byte.
        shared = np.minimum.reduceat(common, step + 1)[:-1] if size else common[:0]
        now_sorted = now[step]
        common[1:-1] = np.where(now_sorted[1:] == now_sorted[:-1], shared + 1, 0)
        common[0] = common[-1] = 0
        owner, fragment = owner[step], fragment[step]
        s = c - length + 1
        if s < 0:
            continue
        follows = common >= length
        at = np.flatnonzero(follows[:-1] | follows[1:])
        if len(at):
            own = fragment[at]
            order = np.where((first[own] <= s) & (s <= last[own]), rank[own], _NONE)
            starts = np.flatnonzero(~follows[at])
            earliest = np.repeat(np.minimum.reduceat(order, starts), np.diff(np.append(starts, len(at))))
            repeated[s, own[(order > earliest) & (order < _NONE)]] = True
    return repeated


def _ranges(marked: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of marked places that don't cross a border: the part between borders, the first place and the end."""
    edge = np.zeros(len(marked) + 1, bool)
    edge[1:-1] = marked[1:] != marked[:-1]
    edge[borders] = True
    edge = np.flatnonzero(edge)
    kept = marked[edge[:-1]]
    starts, ends = edge[:-1][kept], edge[1:][kept]
    return np.searchsorted(borders, starts, "right") - 1, starts, ends


def _sorted_blocks(table: pa.Table):
    """The texts of a bucket in order: id and key of each, bytes and borders, some megabytes at a time."""
    table = table.sort_by([("id", "ascending"), ("key", "ascending")])
    keys = np.stack([table["id"].to_numpy(), table["key"].to_numpy()], 1)
    for number, data, offsets in text_blocks(table["text"].cast(pa.large_string()).combine_chunks(), _SHARD_BYTES):
        yield keys[number:number + len(offsets) - 1], data, offsets


def _hashes(length: int, buckets: int):
    """The distinct anchors of a bucket of texts, packed by bucket, and whether each occurs again within it."""
    def run(table: pa.Table) -> pa.Table:
        found = []
        for _, data, offsets in _sorted_blocks(table):
            _, anchor, hashes = anchors(data, offsets, length)
            found.append(hashes[np.flatnonzero(np.diff(anchor, prepend=-1))])
        found, count = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
        order, parts = by_bucket(bucket_of(found, buckets), buckets)
        found, again = found[order], count[order] > 1
        return pa.table({"target": pa.array([b for b, _, _ in parts], pa.int32()),
                         "bucket": pa.repeat(table["bucket"][0], len(parts)),
                         "hashes": pa.array([pack(found[i:j]) for _, i, j in parts], pa.binary()),
                         "again": pa.array([pack(again[i:j]) for _, i, j in parts], pa.binary())})
    return run


def _repeated_hashes(table: pa.Table) -> pa.Table:
    """For each bucket of texts, which of its anchors occur again anywhere."""
    hashes = joined(table["hashes"], np.uint64)
    order = np.argsort(hashes)
    starts, count = runs(hashes[order])
    again = np.empty(len(hashes), bool)
    again[order] = np.repeat(count > 1, count)
    again |= joined(table["again"], bool)
    ends = np.cumsum([len(x.as_buffer()) // 8 for x in table["hashes"]]).tolist()
    return pa.table({"bucket": table["bucket"], "hashes": pa.array(
        [pack(hashes[i:j][again[i:j]]) for i, j in zip([0, *ends], ends)], pa.binary())})


def _send_fragments(length: int, buckets: int):
    """The fragments around the repeated anchors of a bucket of texts."""
    def run(table: pa.Table, repeated: pa.Table) -> pa.Table:
        known, rows = np.sort(joined(repeated["hashes"], np.uint64)), []
        for own, data, offsets in _sorted_blocks(table):
            rows += _shard(own, data, offsets, known, length, buckets)
        names = [c.split()[0] for c in _FRAGMENTS.split(", ")]
        return pa.table({name: pa.array([row[n] for row in rows], pa.binary() if n else pa.int32())
                         for n, name in enumerate(names)})
    return run


def _shard(own: np.ndarray, data: np.ndarray, offsets: np.ndarray, known: np.ndarray, length: int,
           buckets: int) -> list[tuple]:
    begin, anchor, hashes = anchors(data, offsets, length)
    kept = np.zeros(len(begin), bool)
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    if len(known):
        at = np.minimum(np.searchsorted(known, hashes[new]), len(known) - 1)
        kept = np.repeat(known[at] == hashes[new], np.diff(np.append(new, len(begin))))
    begin, anchor, hashes = begin[kept], anchor[kept], hashes[kept]
    if not len(begin):
        return []
    repeated = np.zeros(len(data), bool)
    periodic = _periodic(data, begin, anchor, hashes, length)
    repeated[begin[periodic]] = True
    begin, anchor, hashes = begin[~periodic], anchor[~periodic], hashes[~periodic]

    starts = np.flatnonzero(np.concatenate(([True], (np.diff(anchor) != 0) | (np.diff(begin) != 1))))
    base = anchor[starts] - (length - _GRAM)
    first = (begin[starts] - base).astype(np.uint8)
    last = (begin[np.append(starts[1:], len(begin)) - 1] - base).astype(np.uint8)
    owner = np.searchsorted(offsets, anchor[starts], "right") - 1
    place = base - offsets[owner]
    width = 2 * length - _GRAM
    columns = np.empty((width, len(base)), np.uint8)
    padded = np.concatenate((np.zeros(width, np.uint8), data, np.zeros(width, np.uint8)))
    behind = last.astype(np.int64) + length
    for c in range(width):
        columns[c] = padded[base + (width + c)] * ((first <= c) & (c < behind))

    sent, earliest = _equal_before(columns, first, last)
    copy = ~sent & ((own[owner] != own[owner[earliest]]).any(1) | (place != place[earliest]))
    repeated[spread(begin[starts][copy], (last[copy] - first[copy]).astype(np.int64) + 1)] = True
    text, i, j = _ranges(repeated, offsets)
    found = np.column_stack((own[text], i - offsets[text], j - offsets[text]))

    at = np.flatnonzero(sent)
    bucket = bucket_of(hashes[starts][at], buckets)
    order, parts = by_bucket(bucket, buckets)
    at = at[order]
    columns = transform(columns[:, at], bucket[order])
    chosen, rows = int(own[0].sum()) % len(parts), []
    for k, (b, i, j) in enumerate(parts):
        f = at[i:j]
        texts, count = runs(owner[f])
        rows.append((b, squeeze(own[owner[f][texts]]), pack(count.astype(np.int32)), squeeze(place[f].astype(np.int32)),
                     squeeze(np.column_stack((first[f], last[f]))),
                     pa.compress(columns[:, i:j].tobytes(), "zstd", asbytes=True),
                     squeeze(found if k == chosen else found[:0])))
    return rows


_FOUND = "bucket int, found binary"


def _merge_bucket(length: int, buckets: int):
    """The repeated strings of one bucket, packed by buckets of texts: id, key, first start and the one behind the last."""
    def run(table: pa.Table) -> pa.Table:
        count = joined(table["runs"], np.int32)
        texts = np.repeat(stretched(table["texts"], np.int64, 2), count, 0)
        place, windows = stretched(table["places"], np.int32), stretched(table["windows"], np.uint8, 2)
        width = 2 * length - _GRAM
        sizes = [int(np.frombuffer(x.as_buffer(), np.int32).sum()) for x in table["runs"]]
        columns = np.concatenate([np.frombuffer(pa.decompress(x.as_buffer(), width * n, "zstd"), np.uint8)
                                  .reshape(width, n) for x, n in zip(table["columns"], sizes)], 1)
        order = np.lexsort((place, texts[:, 1], texts[:, 0]))
        ordered = np.column_stack((texts, place))[order]
        rank = np.empty(len(order), np.int32)
        rank[order] = np.cumsum(np.concatenate(([False], (ordered[1:] != ordered[:-1]).any(1))))
        repeated = merge(columns, np.repeat(np.arange(len(sizes)), sizes), rank, windows[:, 0], windows[:, 1], length)
        strings = len(repeated)
        fragment, i, j = _ranges(repeated.T.ravel(), np.arange(len(order) + 1) * strings)
        shift = place[fragment] - fragment * strings
        found = np.concatenate((stretched(table["found"], np.int64, 4),
                                np.column_stack((texts[fragment], i + shift, j + shift))))
        order, parts = by_bucket(np.mod(found[:, 0] ^ found[:, 1], buckets), buckets)
        return pa.table({"bucket": pa.array([b for b, _, _ in parts], pa.int32()),
                         "found": pa.array([squeeze(found[order[i:j]]) for _, i, j in parts], pa.binary())})
    return run


def _remove(length: int):
    """Cut the repeated strings out of the texts of one bucket."""
    def run(docs: pa.Table, table: pa.Table) -> pa.Table:
        found = stretched(table["found"], np.int64, 4)
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        starts, sizes = runs(found[:, 0])
        of_id = {i: (a, a + n) for i, a, n in zip(found[starts, 0].tolist(), starts.tolist(), sizes.tolist())}
        columns = [[], [], [], [], []]
        for i, key, text in zip(docs["id"].to_pylist(), docs["key"].to_pylist(), docs["text"]):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
            own = found[slice(*of_id.get(i, (0, 0)))]
            own = own[own[:, 1] == key]
            # Spans of repeated bytes: strings that overlap or touch run together.
            ends = np.maximum.accumulate(own[:, 3] - 1 + length)
            new = np.concatenate(([True], own[1:, 2] > ends[:-1])) if len(own) else np.zeros(0, bool)
            spans = list(zip(own[new, 2].tolist(), ends[np.append(new[1:], True)].tolist() if len(own) else []))
            kept, at = [], 0
            for a, b in spans:
                kept.append(data[at:a])
                at = b
            kept = b"".join([x.tobytes() for x in [*kept, data[at:]]])
            for column, value in zip(columns, (len(data), len(data) - len(kept), len(spans), sha256(kept).hexdigest(),
                                               [x for span in spans for x in span])):
                column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()))
        names = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "spans")
        return pa.table({"id": docs["given"], **{n: pa.array(c, kind) for n, c, kind in zip(names, columns, kinds)}})
    return run


def repeated_spans(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What of each text repeats an earlier one, in strings of ``length`` bytes (24 to 127).

    A string is earlier in the text with the smaller id, or nearer the start of
    the same text.  Columns: the id, ``n_bytes`` of the text in UTF-8,
    ``n_removed`` and ``n_spans`` (bytes and runs of bytes that such strings
    cover), ``kept_sha256`` of the others, and ``spans``, the runs' starts and
    ends in bytes.

    The id is an integer; null ones come first.  Different texts with one id
    stand in the order of a hash; rows equal in id and text are one text and have
    the same result.  A null text is empty.  Further columns are ignored.
    """
    buckets = bucket_count(docs, text_col)
    rows = docs.select(F.col(id_col).alias("given"), F.coalesce(F.col(id_col).cast("long"), F.lit(-1 << 63)).alias("id"),
                       F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    # All three steps group the texts in the same way, so Spark shuffles them once.
    texts = rows.withColumn("bucket", F.pmod(F.col("id").bitwiseXOR(F.col("key")), F.lit(buckets)).cast("int")).groupBy("bucket")
    repeated = (texts.applyInArrow(_hashes(length, buckets), "target int, bucket int, hashes binary, again binary")
                .groupBy("target").applyInArrow(_repeated_hashes, "bucket int, hashes binary"))
    found = (texts.cogroup(repeated.groupBy("bucket")).applyInArrow(_send_fragments(length, buckets), _FRAGMENTS)
             .groupBy("bucket").applyInArrow(_merge_bucket(length, buckets), _FOUND))
    kind = rows.schema["given"].dataType.simpleString()
    return (texts.cogroup(found.groupBy("bucket"))
            .applyInArrow(_remove(length), f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                                           "spans array<long>").withColumnRenamed("id", id_col))
