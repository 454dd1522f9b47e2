"""Label validation and size-limited sampling of training data for the classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the number and total text size of labelled documents collected for training.

    Texts larger than ``max_text_bytes`` are excluded, which bounds the memory of a training step.
    """

    max_rows: int = 8_000
    max_bytes: int = 48 << 20
    max_text_bytes: int = 256 << 10


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, invalid values and conflicts."""
    return (
        labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def _sample_ids_by_hash(labels: DataFrame, max_rows: int, balanced: bool) -> DataFrame:
    """Sample the rows with the lowest ``draw``, a hash scaled so about ``max_rows`` are below 1."""
    class_counts = dict(labels.groupBy("label").count().collect())
    total = max(sum(class_counts.values()), 1)

    def inverse_sampling_rate(label: int) -> float:
        count = class_counts.get(label, 0)
        return (
            count / max(max_rows / 2, max_rows - (total - count))
            if balanced
            else total / max_rows
        )

    uniform = xxhash64("doc_id") / 2.0**64 + 0.5
    scored = labels.withColumn(
        "draw",
        uniform
        * lit([inverse_sampling_rate(0), inverse_sampling_rate(1)])[col("label")],
    )
    return scored.filter(col("draw") < 4).orderBy("draw").limit(max_rows)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, balanced: bool = False
) -> DataFrame:
    """Sample distinct, untruncated texts with a ``label``, deterministically by a hash of the id.

    If ``balanced``, the minority class gets up to half of the rows. Identical texts are
    deduplicated and assigned their majority label.
    """
    sampled_ids = _sample_ids_by_hash(
        get_valid_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi"),
        limits.max_rows,
        balanced,
    )
    cumulative_bytes = F.sum(octet_length("text")).over(Window.orderBy("draw", "text"))
    return (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_ids), "doc_id")
        .filter(octet_length("text") <= limits.max_text_bytes)
        .groupBy("text")
        .agg(F.min("draw").alias("draw"), F.round(avg("label")).alias("label"))
        .orderBy("draw", "text")
        .limit(limits.max_rows)
        .withColumn("bytes_so_far", cumulative_bytes)
        .filter(col("bytes_so_far") <= limits.max_bytes)
        .select("text", "label")
    )


def texts_and_labels(sample: pa.Table) -> tuple[pa.Array, np.ndarray]:
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(
        np.float32
    )
