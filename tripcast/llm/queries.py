"""Queries that run the corpus operators with production settings, given a session and data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
)

from tripcast.llm import (
    bpe,
    near_duplicates,
    packing,
    quality_neighbors,
    quality_rules,
    substring_dedup,
    toxicity,
)
from tripcast.llm.jaccard_join import JaccardJoin
from tripcast.llm.minhash import MinHash
from tripcast.llm.shingles import SimilarityConfig

TOKENIZER_FILE = "word_bpe_49k.json"
POSITIVE_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids belong to no fold."""
    doc_fold = crc32(col("doc_id").cast("string")) % num_folds
    return doc_fold.eqNullSafe(fold).alias("held_out")


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", col(label_col).alias("label"))


def _predicted_label() -> Column:
    return (col("score") >= POSITIVE_THRESHOLD).cast("int").alias("predicted")


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split (two thirds) of the toxicity labels."""
    return _training_labels(spark, data_dir, "toxic", _in_fold(1, 3))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it with both fixed and per-language thresholds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = toxicity_labels(spark, data_dir)
    return toxicity.classify(docs, labels, toxicity.fit(docs, labels)).select(
        "doc_id",
        _in_fold(1, 3),
        "score",
        _predicted_label(),
        "lang",
        "threshold",
        "rejected",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with k-NN, holding out a quarter of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = quality_neighbors.fit(
        docs, _training_labels(spark, data_dir, "quality", held_out)
    )
    scored = quality_neighbors.with_quality_score(docs, model)
    return scored.select("doc_id", held_out, "score", _predicted_label())


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, bpe.Tokenizer.from_file(path)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, failed rules, and whether it passes the quality filter."""
    base_rules = lit([rule.name for rule in quality_rules.BASE_RULES])
    return quality_rules.assess_quality(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and passages from each document and report the removed spans."""
    deduplicated = substring_dedup.find_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    removed_chars = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return deduplicated.withColumn("removed_chars", removed_chars)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 90% on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.groups(
        docs, JaccardJoin(SimilarityConfig(width=3, percent=90))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-word sequences, keeping near duplicates in separate sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicates.groups(docs, MinHash())
    clusters = groups.groupBy("doc_id").agg(F.min("component_id").alias("cluster"))
    return packing.pack_words(docs, clusters)
