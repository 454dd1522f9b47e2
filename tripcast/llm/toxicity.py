"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tripcast.llm.frames import (
    broadcast_if_small,
    broadcast_model,
    row_key,
    make_text_udf,
    row_struct,
)
from tripcast.llm.labelled import (
    SampleLimits,
    sample_labelled_docs,
    texts_and_labels,
    get_valid_labels,
)
from tripcast.llm.text_cnn import CnnSettings, TextCnn, train
from tripcast.sources.storage import materialize

DEFAULT_THRESHOLD = 0.7
THRESHOLD_STEPS = 20


def fit(
    docs: DataFrame,
    labels: DataFrame,
    settings: CnnSettings = CnnSettings(),
    limits: SampleLimits = SampleLimits(),
) -> TextCnn:
    """Train on a class-balanced sample of ``labels`` (``doc_id``, ``label``), capped by ``limits``.

    Training runs in a single executor task, so the driver only holds the final weights in memory.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sample_batches := list(batches):
            model = train(
                *texts_and_labels(pa.Table.from_batches(sample_batches)), settings
            )
            yield pa.record_batch({"weights": [model.to_bytes()]})

    sample_df = sample_labelled_docs(docs, labels, limits, balanced=True)
    if (
        rows := sample_df.coalesce(1)
        .mapInArrow(train_partition, "weights binary")
        .collect()
    ):
        return TextCnn.from_bytes(rows[0].weights)
    return train(pa.array([], pa.string()), np.zeros(0), settings)


def with_toxicity_score(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, replacing any existing column of that name.

    The score depends only on the full text. Null text is treated as empty.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: pa.array(model_broadcast.value.scores(texts)), "double"
    )
    return docs.withColumn("score", score_udf("text"))


def calibrate_language_thresholds(
    scored_df: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return the ``threshold`` that maximises F1 over all labelled documents of each ``lang``.

    Ties go to the threshold closest to the default. Languages with fewer than ``min_examples`` of
    either label are omitted.
    """
    is_toxic = col("label") == 1
    is_rejected = col("step") >= col("cut")

    def count_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    threshold = col("cut") / THRESHOLD_STEPS
    sort_key = struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), "cut")
    return (
        scored_df.filter(col("lang").isNotNull())
        .join(get_valid_labels(labels), "doc_id")
        .groupBy("lang", "label", floor(col("score") * THRESHOLD_STEPS).alias("step"))
        .count()
        .withColumn("cut", explode(lit(list(range(1, THRESHOLD_STEPS)))))
        .groupBy("lang", "cut")
        .agg(
            try_divide(
                2 * count_if(is_toxic & is_rejected),
                count_if(is_toxic) + count_if(is_rejected),
            ).alias("f1"),
            least(count_if(is_toxic), count_if(~is_toxic)).alias("examples"),
        )
        .filter(col("examples") >= min_examples)
        .groupBy("lang")
        .agg(max_by(threshold, sort_key).alias("threshold"))
    )


def _classification_key() -> Column:
    return xxhash64(row_key(), "lang")


def _score_and_classify(
    docs: DataFrame, labels: DataFrame, model: TextCnn
) -> DataFrame:
    scored_docs = with_toxicity_score(docs, model)
    scores_df = materialize(
        scored_docs.select(
            "doc_id", "lang", "score", _classification_key().alias("key")
        )
    )
    thresholds_df = broadcast_if_small(
        materialize(calibrate_language_thresholds(scores_df, labels))
    )
    return (
        scores_df.join(thresholds_df, "lang", "left")
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .withColumn("rejected", col("score") >= col("threshold"))
    )


def classify(docs: DataFrame, labels: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``rejected`` for each row.

    Duplicate rows are preserved. Thresholds are calibrated on ``labels``. A null language, or one
    with too few labels, uses ``DEFAULT_THRESHOLD``. Scores at or above the threshold are rejected.
    """
    return _score_and_classify(docs, labels, model).select(
        "doc_id", "lang", "score", "threshold", "rejected"
    )


def remove_toxic(docs: DataFrame, labels: DataFrame, model: TextCnn) -> DataFrame:
    """Filter out the rows that ``classify`` rejects, leaving all columns unchanged."""
    rejected_keys = materialize(
        _score_and_classify(docs, labels, model).filter("rejected").select("key")
    )
    keyed_docs = docs.select(row_struct(), _classification_key().alias("key"))
    return keyed_docs.join(
        broadcast_if_small(rejected_keys), "key", "left_anti"
    ).select("row.*")
