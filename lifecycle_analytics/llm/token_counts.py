"""Token totals for every context limit, from one exact histogram of lengths.

Documents are counted by their encoded length.  That histogram has a row per
distinct length, however many documents there are, and its running sums answer
every question about a limit: how many documents fit, how many tokens remain
when longer ones are cut there, and which length a quantile has.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_analytics.llm.tokens import WordEncoder, encode_all, tokenizer_path

_BLOCK = 1024

#: Limits that are answered even if no document has just this length.
CONTEXT_LIMITS = tuple(1 << bits for bits in range(9, 18))


def length_histogram(docs: DataFrame, tokenizer: str | None = None, text_col: str = "text") -> DataFrame:
    """length and documents: how many whole texts have each encoded length.  A null text has length 0."""
    path = tokenizer or tokenizer_path()

    def run(batches):
        encoder = WordEncoder(path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(x) for x in encode_all(batch.column(0), encoder)], pa.int64())], names=["length"])

    return docs.select(text_col).mapInArrow(run, "length long").groupBy("length").agg(
        F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame, limits: tuple[int, ...] = CONTEXT_LIMITS) -> DataFrame:
    """One row per context limit: each of ``limits``, and each length that occurs.

    An empty histogram gives no rows.

    Columns: ``context_limit``; ``documents`` of just this length; ``longer``,
    the documents beyond it; ``fitting_tokens``, all tokens of the documents
    that fit; ``truncated_tokens``, all tokens when longer documents are cut
    at the limit; ``quantile``, the share of documents that fit.  The sums run
    within blocks of lengths first and then over one row per block.
    """
    asked = (histogram.agg(F.max("length").alias("longest")).where("longest is not null")
             .select(F.explode(F.lit(list(limits)).cast("array<long>")).alias("length"), F.lit(0).cast("long").alias("documents")))
    histogram = histogram.unionByName(asked).groupBy("length").agg(F.sum("documents").alias("documents"))
    rows = (histogram.withColumn("tokens", F.col("length") * F.col("documents"))
            .withColumn("block", F.floor(F.col("length") / _BLOCK)))
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum("tokens").alias("block_tokens"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    sums = blocks.select("block", F.coalesce(F.sum("block_tokens").over(before), F.lit(0)).alias("tokens_before"),
                         F.coalesce(F.sum("block_documents").over(before), F.lit(0)).alias("documents_before"),
                         F.coalesce(F.sum("block_documents").over(after), F.lit(0)).alias("documents_after"))
    upto = Window.partitionBy("block").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    beyond = Window.partitionBy("block").orderBy("length").rowsBetween(1, Window.unboundedFollowing)
    return (rows.join(sums, "block")
            .withColumn("longer", F.col("documents_after") + F.coalesce(F.sum("documents").over(beyond), F.lit(0)))
            .withColumn("fitting", F.col("documents_before") + F.sum("documents").over(upto))
            .withColumn("fitting_tokens", F.col("tokens_before") + F.sum("tokens").over(upto))
            .select(F.col("length").alias("context_limit"), "documents", "longer", "fitting_tokens",
                    (F.col("fitting_tokens") + F.col("longer") * F.col("length")).alias("truncated_tokens"),
                    (F.col("fitting") / (F.col("fitting") + F.col("longer"))).alias("quantile")))
