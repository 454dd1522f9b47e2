"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from tripcast.llm import (
    near_duplicates,
    packing,
    quality_rules,
    substring_dedup,
    toxicity,
)
from tripcast.llm.jaccard_join import JaccardJoin
from tripcast.llm.queries import read_corpus_table, toxicity_labels
from tripcast.sources.storage import materialize, scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that reach their language's toxicity threshold. No-op without toxic labels."""
    labels = toxicity_labels(spark, sf_dir)
    return toxicity.remove_toxic(docs, labels, toxicity.fit(docs, labels))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality_rules.filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest ID) per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return near_duplicates.deduplicate_by_component(docs, JaccardJoin())


def remove_repeated_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and substrings, and drop any documents left empty."""
    deduplicated_df = substring_dedup.remove_duplicate_substrings(docs)
    return deduplicated_df.withColumn("n_chars", char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of all documents into sequences, returning one row per document chunk."""
    return packing.pack_words(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_repeated_text),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_folder(spark) as scratch_dir:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
