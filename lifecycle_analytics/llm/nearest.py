"""Nearest vectors by several shifted Hilbert curves.

Each curve orders all vectors by the Hilbert index of a few random projections,
shifted by an offset of its own, so that neighbours which one curve tears apart
stay together on another.  The order is cut into cells of about equal size.  A
query meets the rows in its own cell and in those up to a window's reach on
either side, on every curve; the nearest of each are merged and ranked by
their true distance.

The reach is fitted, not guessed: for ``SAMPLED_QUERIES`` queries the true
neighbours are found against all rows, and the reach is the smallest with
which the curves would have found the wanted share of them.  Clustered vectors
need few cells; for vectors without any structure it grows towards all rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURVES = 6
PROJECTIONS = 6
BITS = 5
SAMPLE_ROWS = 20_000
SAMPLED_QUERIES = 100
CELL_ROWS = 2000
MOST_CELLS = 4096

_FOUND = "query_id long, vec_id long, score double"


class Curves(NamedTuple):
    """Projections and their offsets for each curve, the range of values, and the borders of the cells."""

    axes: np.ndarray
    shifts: np.ndarray
    low: np.ndarray
    width: np.ndarray
    borders: np.ndarray


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of coordinates below ``2**bits``.

    From the highest bit down, each coordinate's bit tells how the part of the
    cube it selects is turned: the lower bits of the first coordinate are
    inverted, or swapped with those of this one.  The bits left over, as a Gray
    code, are the digits of the index.
    """
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in x:
            inverted = (axis >> bit) & 1 == 1
            swapped = np.where(inverted, 0, (x[0] ^ axis) & lower)
            x[0] ^= np.where(inverted, lower, swapped)
            axis ^= swapped
    index = np.zeros(x.shape[1], np.int64)
    parity = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            parity ^= (axis >> bit) & 1
            index = index << 1 | parity
    return index


def fit_curves(sample: np.ndarray, cells: int, seed: int = 7) -> Curves:
    """Curves whose cells hold equal shares of the sample."""
    random = np.random.default_rng(seed)
    axes = random.normal(size=(CURVES, sample.shape[1], PROJECTIONS))
    values = np.einsum("nd,cdp->cnp", sample, axes)
    low, high = values.min(1), values.max(1)
    width = np.maximum(high - low, 1e-12) * 1.5
    shifts = np.linspace(0, 1 / 3, CURVES, endpoint=False)[:, None] * np.ones(PROJECTIONS)
    curves = Curves(axes, shifts, low, width, np.zeros((CURVES, 0)))
    keys = curve_keys(sample, curves)
    return curves._replace(borders=np.quantile(keys, np.arange(1, cells) / cells, axis=1).T)


def curve_keys(vectors: np.ndarray, curves: Curves) -> np.ndarray:
    """The Hilbert index of each vector on each curve."""
    keys = []
    for axes, shift, low, width in zip(curves.axes, curves.shifts, curves.low, curves.width):
        share = (vectors @ axes - low) / width + shift
        keys.append(hilbert_index(np.clip(share * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64), BITS))
    return np.array(keys)


def cells_of(vectors: np.ndarray, curves: Curves) -> np.ndarray:
    """The cell of each vector on each curve, a row per vector."""
    return np.array([np.searchsorted(b, k, "right") for b, k in zip(curves.borders, curve_keys(vectors, curves))]).T


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.Table:
    """The ``k`` nearest rows of each query but itself, ties to smaller ids.

    A product of matrices picks the candidates; all that might tie with the
    last one are then measured exactly.
    """
    found: list[tuple] = []
    squares = (vectors ** 2).sum(1)
    for first in range(0, len(queries), 64):
        part = queries[first:first + 64]
        near = squares - 2 * part @ vectors.T
        for own, query, row in zip(query_ids[first:first + 64], part, near):
            row[ids == own] = np.inf
            last = np.partition(row, min(k, len(row)) - 1)[min(k, len(row)) - 1]
            slack = 1e-9 * (query @ query + squares.max())
            at = np.flatnonzero((row <= last + slack) & (row < np.inf))
            score = np.sqrt(((vectors[at] - query) ** 2).sum(1))
            best = np.lexsort((ids[at], score))[:k]
            found.append((np.full(len(best), own), ids[at][best], score[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                    ["query_id", "vec_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each query's distinct finds, as an array in order."""
    pairs = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ordered = F.array_sort(F.collect_list(F.struct("score", "vec_id")))
    return pairs.groupBy("query_id").agg(F.slice(ordered, 1, k).alias("near"))


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _fit_reach(rows: DataFrame, queries: DataFrame, curves: Curves, cells: int, k: int, recall: float) -> int:
    """The reach with which the wanted share of true neighbours lies in some curve's window."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_QUERIES).toArrow()
    ids, vectors = sample["vec_id"].to_numpy(), _matrix(sample["vector"])
    if not len(ids):
        return 0
    shared = rows.sparkSession.sparkContext.broadcast((ids, vectors, curves))

    def run(batches):
        query_ids, query_vectors, curves = shared.value
        own = dict(zip(query_ids.tolist(), cells_of(query_vectors, curves)))
        for batch in batches:
            row_ids, row_vectors = batch["vec_id"].to_numpy(), _matrix(batch["vector"])
            if len(row_ids):
                table = nearest(query_ids, query_vectors, row_ids, row_vectors, k)
                cell = dict(zip(row_ids.tolist(), cells_of(row_vectors, curves)))
                reach = [int(np.abs(own[q] - cell[v]).min()) for q, v in zip(table["query_id"].to_pylist(),
                                                                            table["vec_id"].to_pylist())]
                yield from table.append_column("reach", pa.array(reach, pa.int32())).to_batches()

    found = rows.select("vec_id", "vector").mapInArrow(run, _FOUND + ", reach int")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id", "reach"))),
                                                 1, k).alias("near"))
    reaches = [r[0] for r in best.select(F.explode("near").alias("row")).select("row.reach").collect()]
    return int(np.quantile(reaches, recall, method="higher")) if reaches else cells


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.97, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest rows found for each query row.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id, and a query is no neighbour of its own.  Vectors that are
    null, zero, or hold null or non-finite components take no part, nor do
    those whose length is not the most common one.  Rows that repeat an id
    count once.  ``recall`` is the share of true neighbours that the curves'
    reach is fitted to.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").collect()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, count = lengths[0]
    rows = rows.where(F.size("vector") == size)
    cells = int(min(MOST_CELLS, max(16, -(-count // CELL_ROWS))))
    sample = _matrix(rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"])
    curves = fit_curves(sample, cells)
    queries = rows.where("is_query")
    reach = _fit_reach(rows, queries, curves, cells, k, recall)
    shared = vectors.sparkSession.sparkContext.broadcast(curves)

    def place(batches):
        for batch in batches:
            found = cells_of(_matrix(batch["vector"]), shared.value) if len(batch) else np.zeros((0, CURVES))
            yield batch.append_column("cells", pa.array(list(found.astype(np.int32)), pa.list_(pa.int32())))

    kind = rows.schema["vector"].dataType.simpleString()
    placed = rows.mapInArrow(place, f"vec_id long, vector {kind}, is_query boolean, cells array<int>")
    placed = placed.select("vec_id", "vector", "is_query", F.posexplode("cells").alias("curve", "cell"))
    # Equal vectors share a cell, so a cell may hold many rows: parts of it are searched apart.
    parts = {(r.curve, r.cell): -(-r["count"] // (4 * CELL_ROWS)) for r in placed.groupBy("curve", "cell").count()
             .where(F.col("count") > 4 * CELL_ROWS).collect()}
    split = F.lit(1)
    if parts:
        known = F.create_map(*(F.lit(x) for (a, b), n in parts.items() for x in (a * MOST_CELLS + b, n)))
        split = F.coalesce(F.element_at(known, F.col("curve") * MOST_CELLS + F.col("cell")), F.lit(1))
    held = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), split)).drop("is_query")
    asked = (placed.where("is_query").drop("is_query")
             .withColumn("cell", F.explode(F.sequence(F.greatest(F.col("cell") - reach, F.lit(0)),
                                                      F.least(F.col("cell") + reach, F.lit(cells - 1)))))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), split.cast("long") - 1))))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(rows) or not len(queries):
            return nearest(np.zeros(0), np.zeros((0, size)), np.zeros(0), np.zeros((0, size)), k)
        return nearest(queries["vec_id"].to_numpy(), _matrix(queries["vector"]), rows["vec_id"].to_numpy(),
                       _matrix(rows["vector"]), k)

    keys = ("curve", "cell", "part")
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, _FOUND)
    return (_best(found, k).select("query_id", F.posexplode("near").alias("place", "near"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score"))
