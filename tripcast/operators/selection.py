"""Model selection for serving, and evaluation of the selected models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from tripcast.operators.accuracy import RANKING_DECIMALS
from tripcast.operators.labels import (
    absolute_error,
    finished_at,
    predicted_value,
    with_outcome,
)
from tripcast.operators.records import first_per_trip, get_first_predictions
from tripcast.operators.running import with_prior_totals
from tripcast.sources.tables import TripLogs

# Two errors on the same trip are tied if they differ by at most this many seconds.
TIE_TOLERANCE = 1e-6


def _get_candidate_predictions(logs: TripLogs) -> DataFrame:
    """Return each departure's predictions, with each model's mean error as of the pick-up.

    A departure without any prediction keeps one row, with a null model.
    """
    departures = first_per_trip(logs.pick_ups, "pick_up_at").filter(
        isnotnull("pick_up_at")
    )
    predictions = get_first_predictions(logs.predictions, predicted_value()).filter(
        isnotnull("prediction")
    )
    candidates = with_outcome(departures, logs.drop_offs).join(
        predictions, "trip_id", "left"
    )
    return with_prior_totals(
        candidates.select("*", absolute_error()),
        key="model",
        value=col("absolute_error"),
        known_at=finished_at(),
        asked_at=col("pick_up_at"),
        keep=["trip_id", "prediction", "absolute_error"],
    ).withColumn("past_error", try_divide("known_sum", "known_count"))


def _best_candidate() -> Column:
    """Aggregate to the candidate with the lowest past error, breaking ties by model name."""
    rounded_error = F.round("past_error", RANKING_DECIMALS)
    candidate = struct(
        rounded_error, "model", "past_error", "prediction", "absolute_error"
    )
    return F.min(when(isnotnull("past_error"), candidate))


def best_model_asof(logs: TripLogs) -> DataFrame:
    """Return each departure's prediction from the model with the lowest error on earlier trips."""
    served = (
        _get_candidate_predictions(logs)
        .groupBy("trip_id")
        .agg(_best_candidate().alias("best"))
    )
    return served.select("trip_id", "best.model", "best.past_error", "best.prediction")


def served_model_perf(logs: TripLogs) -> DataFrame:
    """Compare each model's error with the error of :func:`best_model_asof` on the same trips."""
    return (
        _get_candidate_predictions(logs)
        .filter(isnotnull("absolute_error"))
        .withColumn("best", _best_candidate().over(Window.partitionBy("trip_id")))
        .filter(isnotnull("best"))
        .groupBy("model")
        .agg(
            count("*").alias("samples"),
            count_if(col("model") == col("best.model")).alias("times_served"),
            avg("absolute_error").alias("own_error"),
            avg("best.absolute_error").alias("served_error"),
        )
    )


def compare_models_pairwise(samples: DataFrame) -> DataFrame:
    """Return wins, ties and mean errors for each pair of models on the trips both predicted.

    To avoid a row per trip and pair, trips with the same set of models form an error matrix, which
    each task reduces to one row per pair with vectorized operations.
    """

    def aggregate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model_set_ids = batch["line_up"].dictionary_encode().indices.to_numpy()
            for model_set_id in np.unique(model_set_ids):
                trips = batch.filter(model_set_ids == model_set_id)
                models = trips["models"][0].as_py()
                errors = (
                    trips["errors"]
                    .flatten()
                    .to_numpy()
                    .reshape(len(trips), len(models))
                )
                for index, model in enumerate(models[:-1]):
                    errors_a = errors[:, [index]]
                    errors_b = errors[:, index + 1 :]
                    num_pairs = errors_b.shape[1]
                    yield pa.record_batch(
                        {
                            "model_a": [model] * num_pairs,
                            "model_b": models[index + 1 :],
                            "trips": [len(trips)] * num_pairs,
                            "wins_a": (errors_b - errors_a > TIE_TOLERANCE).sum(axis=0),
                            "wins_b": (errors_a - errors_b > TIE_TOLERANCE).sum(axis=0),
                            "sum_a": [errors_a.sum()] * num_pairs,
                            "sum_b": errors_b.sum(axis=0),
                        }
                    )

    # One entry per model: the samples hold a single prediction for each trip and model.
    model_errors = sort_array(collect_list(struct("model", "absolute_error")))
    trip_errors = (
        samples.groupBy("trip_id")
        .agg(model_errors.alias("entries"))
        .filter(size("entries") > 1)
        .select(
            to_json("entries.model").alias("line_up"),
            col("entries.model").alias("models"),
            col("entries.absolute_error").alias("errors"),
        )
    )
    partial_stats = trip_errors.mapInArrow(
        aggregate_pairs,
        "model_a string, model_b string, trips bigint, wins_a bigint, wins_b bigint, "
        "sum_a double, sum_b double",
    )
    return partial_stats.groupBy("model_a", "model_b").agg(
        F.sum("trips").alias("shared_trips"),
        F.sum("wins_a").alias("wins_a"),
        F.sum("wins_b").alias("wins_b"),
        F.sum(col("trips") - col("wins_a") - col("wins_b")).alias("draws"),
        (F.sum("sum_a") / F.sum("trips")).alias("error_a"),
        (F.sum("sum_b") / F.sum("trips")).alias("error_b"),
    )
