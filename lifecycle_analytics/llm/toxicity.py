"""A linear classifier of toxic texts over character n-grams.

Each feature says whether a text has an n-gram of 4 to 6 characters, hashed to
one of 2**20 places, and is scaled by its naive Bayes log-count ratio: how
much more often toxic texts have it than others.  A logistic regression over
the scaled features gives the score.  Features whose ratio is within the noise
of their counts are left out.

The classifier learns from at most ``SAMPLE_ROWS`` labelled texts, drawn by a
hash of their id; scoring then reads every text once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifecycle_analytics.llm.exchange import add_slices, slices
from lifecycle_analytics.llm.words import BLOCK, mix, text_blocks

SAMPLE_ROWS = 20_000
KEPT_FEATURES = 2048
LENGTHS = (4, 5, 6)
PLACES = 1 << 20
_SAMPLE_TASKS = 16
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    """Places of the kept features in order, their weights, and the score of a text without any."""

    places: np.ndarray
    weights: np.ndarray
    bias: float


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a run of texts, A-Z as a-z, and the texts' borders among them."""
    try:
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).copy()
        before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        borders = before[offsets]
    except UnicodeDecodeError:
        texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])]
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).copy()
        borders = np.cumsum([0, *map(len, texts)])
    codes[(codes >= 0x41) & (codes <= 0x5A)] += 0x20
    return codes, borders


def feature_places(codes: np.ndarray, borders: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, the place of the n-gram at each character; 0 beyond a text's end."""
    values = mix(codes.astype(np.uint64) + np.uint64(1))
    total = np.zeros(len(codes), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        size = len(codes) - n + 1
        if size <= 0:
            return
        total = total[:size] * _STEP + values[n - 1:]
        if n in LENGTHS:
            places = (total >> np.uint64(44)).astype(np.int32)
            over = (borders[1:, None] - np.arange(1, n)).ravel()
            places[over[(over >= 0) & (over < size)]] = 0
            yield places


def text_features(texts: pa.Array, kept: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The distinct feature places of each text, of the ``kept`` ones or of all."""
    wanted = np.ones(PLACES, bool)
    if kept is not None:
        wanted[:] = False
        wanted[kept] = True
    wanted[0] = False
    for _, data, offsets in text_blocks(texts, BLOCK):
        codes, borders = characters(data, offsets)
        text, place = [], []
        for places in feature_places(codes, borders):
            at = np.flatnonzero(wanted[places])
            text.append(np.searchsorted(borders, at, "right") - 1)
            place.append(places[at])
        if not text:
            yield from [np.zeros(0, np.int64)] * (len(offsets) - 1)
            continue
        both = np.unique(np.concatenate(text) * PLACES + np.concatenate(place))
        ends = np.searchsorted(both, np.arange(1, len(offsets)) * PLACES)
        yield from np.split(both % PLACES, ends[:-1])


def _count(batches):
    """How many texts of either label have each feature."""
    counts = np.zeros((2, PLACES), np.int32)
    for batch in batches:
        for label, places in zip(batch["label"].to_pylist(), text_features(batch["text"])):
            counts[label, places] += 1
    yield slices(counts)


def _keep(kept: np.ndarray):
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array([x.astype(np.int32) for x in text_features(batch["text"], kept)],
                                          pa.list_(pa.int32()))], names=["label", "places"])
    return run


def log_count_ratios(counts: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log ratio of each feature's share of toxic and of other texts, and its standard error."""
    negative, positive = counts + 0.5
    ratio = np.log(positive / (texts[1] + 1)) - np.log(negative / (texts[0] + 1))
    return ratio, np.sqrt(1 / positive + 1 / negative)


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, penalty: float = 2.0,
                steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression over sparse 0/1 features times ``scale``, by accelerated gradient steps."""
    text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate(rows).astype(np.int64)
    scale = np.append(scale, 1.0)
    text, feature = np.append(text, np.arange(len(rows))), np.append(feature, np.full(len(rows), len(scale) - 1))
    value, ridge = scale[feature], np.full(len(scale), penalty)
    ridge[-1] = 0
    weights = np.zeros(len(scale))
    mean, spread = np.zeros(len(scale)), np.zeros(len(scale))
    for step in range(1, steps + 1):
        chance = 1 / (1 + np.exp(-np.bincount(text, value * weights[feature], len(rows))))
        slope = np.bincount(feature, value * (chance - labels)[text], len(scale)) + ridge * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        rate = 0.05 * (1 - step / (steps + 1))
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return (weights * scale)[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit the classifier to the texts that ``labels`` marks 0 or 1.

    ``usable`` is a condition on the label rows that may be learnt from.  Rows
    with a null or other label are ignored.  Without texts of both labels,
    every score is the share of toxic ones (0 without any).
    """
    rows = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    rows = rows if usable is None else rows.where(usable)
    chosen = (rows.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(chosen), "id").select("label", "text").repartition(_SAMPLE_TASKS).persist())
    try:
        texts = np.zeros(2)
        for row in sample.groupBy("label").count().collect():
            texts[row[0]] = row[1]
        if not texts.all():
            return Model(np.zeros(0, np.int64), np.zeros(0), float("inf") if texts[1] else float("-inf"))
        counts = add_slices(sample.mapInArrow(_count, "slice int, counts binary")).reshape(2, -1)
        ratio, error = log_count_ratios(counts, texts)
        kept = np.sort(np.argsort(-np.abs(ratio) / error, kind="stable")[:KEPT_FEATURES])
        found = sample.mapInArrow(_keep(kept), "label int, places array<int>").toArrow()
    finally:
        sample.unpersist()
    places = [np.asarray(p, np.int64) for p in found["places"].to_pylist()]
    weights, bias = fit_weights([np.searchsorted(kept, p) for p in places], found["label"].to_numpy(), ratio[kept])
    return Model(kept, weights, bias)


def _scores(model: Model, texts: pa.Array) -> np.ndarray:
    sums = [model.bias + float(model.weights[np.searchsorted(model.places, own)].sum())
            for own in text_features(texts, model.places)]
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-np.array(sums, float)))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` of every row: how likely its whole text is toxic.

    A null text is scored like an empty one.  Further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(_scores(shared.value, batch["text"]))],
                                             names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def remove_toxic(docs: DataFrame, model: Model, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, that score below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(shared.value, batch.column(place)) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a document's id puts it into the fold that nothing is learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` on) of every document."""
    scored = score(docs, train(docs, labels, ~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
