"""The operators applied to whole tables: each job takes a session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecycle_analytics.llm import alignment, decontamination, nearest, ngram_join, packing, repeats, secret_scan
from lifecycle_analytics.llm import suffix_tree, token_counts, toxicity, warc
from lifecycle_analytics.llm.workspace import Workspace
from lifecycle_analytics.sources.tables import table_path


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the size of its five-word set and its group of near duplicates."""
    return ngram_join.ngram_components(spark.read.parquet(table_path(source, "documents")))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Every document with how much of it repeats benchmark items, and which."""
    return decontamination.contamination(spark.read.parquet(table_path(source, "documents")),
                                         spark.read.parquet(table_path(source, "benchmark")))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Every document with its toxicity score, learnt from the labelled ones."""
    return toxicity.toxicity(spark.read.parquet(table_path(source, "documents")),
                             spark.read.parquet(table_path(source, "labels")))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Every piece of every document in training sequences of at most 4096 tokens."""
    return packing.pack_documents(spark.read.parquet(table_path(source, "documents")))


def token_budget(spark: SparkSession, source: str) -> DataFrame:
    """Documents and tokens that every context limit keeps."""
    lengths = token_counts.length_histogram(spark.read.parquet(table_path(source, "documents")))
    return token_counts.context_limits(Workspace(spark, "token-counts").write(lengths, "lengths"))


def text_likelihood(spark: SparkSession, source: str) -> DataFrame:
    """Every document's log probability; one fold in five is held out of learning."""
    apart = toxicity.held_out(folds=5, fold=1)
    scores = suffix_tree.text_scores(spark.read.parquet(table_path(source, "documents")), ~apart)
    return scores.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secrets(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the places of secrets in its text."""
    return secret_scan.secret_report(spark.read.parquet(table_path(source, "documents")))


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest.nearest_vectors(spark.read.parquet(table_path(source, "embeddings")), F.col("vec_id") % 100 == 0)


def archive_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archive all pages in the cluster's shared folder and list the records read back."""
    return warc.archive_catalogue(spark.read.parquet(table_path(source, "pages")), Workspace(spark, "warc").path("pages"))


def tokenizer_alignment(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the links between its tokens under two tokenizers, and how usual these are."""
    return alignment.tokenizer_links(spark.read.parquet(table_path(source, "documents")))


def repeated_text(spark: SparkSession, source: str) -> DataFrame:
    """Every document with how much of it repeats earlier text in strings of 100 bytes, and a digest of the rest."""
    found = repeats.repeated_spans(spark.read.parquet(table_path(source, "documents")))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
