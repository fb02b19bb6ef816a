"""Clean a corpus and pack it for training, stage by stage.

Each stage takes what its predecessor kept, in the columns of ``documents``,
and its decisions take effect: toxic documents go, one document of each group
of near duplicates stays, documents that repeat benchmark passages go, secrets
are replaced by a mark, and what remains is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecycle_analytics.llm import decontamination, ngram_join, packing, secret_scan, toxicity
from lifecycle_analytics.llm.workspace import Workspace
from lifecycle_analytics.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not find toxic; it learns from the labelled ones among them."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.remove_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id.

    Rows that repeat an id are one document and stay or go together.
    """
    groups = ngram_join.ngram_components(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return decontamination.remove_overlapping(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` to match."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is a table before the next stage reads it."""
    space = Workspace(spark, "corpus-pipeline")
    docs, written = spark.read.parquet(table_path(sf_dir, "documents")), None
    for name, stage in STAGES:
        docs = space.write(stage(spark, docs, sf_dir), name)
        if written:
            space.remove(written)
        written = name
    return docs
