"""Sending very many small values through a Spark shuffle as packed arrays.

A corpus has far more word n-grams than Spark should handle as rows.  The
operators that must meet equal n-grams of all documents pack the 64-bit
hashes of a few megabytes of text into one row per bucket of the hash range;
Spark shuffles and groups these rows, and each bucket is then worked on with
whole-array operations.  The number of buckets follows the size of the input,
so a bucket stays a few tens of megabytes at any scale.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_TEXT_BYTES = 16 << 20


def bucket_count(docs: DataFrame, text_col: str, text_bytes: int = BUCKET_TEXT_BYTES, least: int = 12) -> int:
    """Buckets for the values of all texts, one for each ``text_bytes`` of text."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(least, -(-int(total) // text_bytes))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)


def pack(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()


def joined(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """All packed arrays of a binary column behind one another."""
    parts = [np.frombuffer(x.as_buffer(), dtype) for x in column if x.is_valid]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def squeeze(array: np.ndarray) -> bytes:
    """An array of one or two dimensions packed smaller: all first bytes of its values, all second ones and so on, compressed."""
    width = array.itemsize * int(np.prod(array.shape[1:]))
    data = np.ascontiguousarray(array).view(np.uint8).reshape(len(array), width).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def squeeze_repeating(array: np.ndarray) -> bytes:
    """``squeeze`` for arrays whose values repeat: the distinct ones, most frequent first, and each entry's place among them."""
    values, place, often = np.unique(array, return_inverse=True, return_counts=True)
    order = np.argsort(-often, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    distinct = squeeze(values[order])
    return len(distinct).to_bytes(8, "little") + distinct + squeeze(rank[place.reshape(array.shape)])


def _length(data: pa.Buffer) -> int:
    return int.from_bytes(data.slice(0, 8).to_pybytes(), "little")


def _unsqueezed(data: pa.Buffer, dtype, width: int) -> np.ndarray:
    size = np.dtype(dtype).itemsize * max(width, 1)
    planes = np.frombuffer(pa.decompress(data.slice(8), _length(data), "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(dtype)


def stretched(column: pa.ChunkedArray, dtype, width: int = 0, repeating: bool = False) -> np.ndarray:
    """All arrays of a column that ``squeeze`` packed, behind one another; of ``width`` columns, if given.

    ``repeating``: ``squeeze_repeating`` packed them.
    """
    parts = [np.zeros((0, max(width, 1)), dtype)]
    for packed in column:
        data = packed.as_buffer()
        if repeating:
            border = 8 + _length(data)
            values = _unsqueezed(data.slice(8, border - 8), dtype, 1).ravel()
            parts.append(values[_unsqueezed(data.slice(border), np.uint32, width)])
        else:
            parts.append(_unsqueezed(data, dtype, width))
    values = np.concatenate(parts)
    return values if width else values.ravel()


def by_bucket(buckets_of_rows: np.ndarray, buckets: int):
    """The order that sorts rows by bucket, and (bucket, from, to) of those that have rows."""
    small = buckets_of_rows.astype(np.uint16) if buckets <= 1 << 16 else buckets_of_rows
    order = np.argsort(small, kind="stable")
    borders = np.searchsorted(buckets_of_rows[order], np.arange(buckets + 1))
    return order, [(int(b), int(borders[b]), int(borders[b + 1]))
                   for b in np.flatnonzero(np.diff(borders))]


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal neighbours start, and how long they are."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return starts, np.diff(np.append(starts, len(keys)))


def add_slices(counts: DataFrame) -> np.ndarray:
    """Sum arrays of equal shape over all tasks; each row has a ``slice`` and its packed 32-bit ``counts``."""
    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.int32).astype(np.int64) for x in table["counts"])
        return pa.table({"slice": table["slice"][:1], "counts": pa.array([pack(total)], pa.binary())})

    parts = counts.groupBy("slice").applyInArrow(add, "slice int, counts binary").collect()
    return np.concatenate([np.frombuffer(p[1], np.int64) for p in sorted(parts)] or [np.zeros(0, np.int64)])


def slices(counts: np.ndarray, size: int = 1 << 17) -> pa.RecordBatch:
    """The rows that ``add_slices`` sums, for one task's array."""
    flat = counts.astype(np.int32).ravel()
    parts = [pack(flat[i:i + size]) for i in range(0, len(flat), size)]
    return pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                      names=["slice", "counts"])
