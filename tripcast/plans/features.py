"""Queries for features, labels, and the inference and learning queues."""

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import features as feature_ops
from tripcast.operators import labels
from tripcast.operators.records import get_first_records
from tripcast.schemas import ARRIVAL
from tripcast.sources.tables import read_logs, read_table, read_tables


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six serving features for each trip that has no prediction yet.

    The hourly speed is averaged over those trips only, and is 0 if none has completed.
    """
    return feature_ops.feature_view(read_logs(spark, data_dir))


def features_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set of trip durations with point-in-time features as of each pick-up.

    The hourly speed includes only trips completed by then, which prevents label leakage.
    """
    logs = read_tables(spark, data_dir, "pick_ups", "drop_offs")
    return feature_ops.features_point_in_time(*logs)


def departure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers, weekend flag, distance and cyclic hour for all trips, predicted or not."""
    return feature_ops.departure_features(read_table(spark, data_dir, "pick_ups"))


def first_seen_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pick-up records, keeping the first one received for each trip."""
    columns = ["pick_up_at", "passenger_count"]
    first_records = get_first_records(
        read_table(spark, data_dir, "pick_ups"), ["trip_id"], *columns
    )
    return first_records.select("trip_id", *columns, *ARRIVAL)


def inference_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inference backlog: picked-up trips with no record in the prediction log.

    Waiting time is measured up to the latest pick-up record, not the current time.
    """
    return feature_ops.inference_queue(
        *read_tables(spark, data_dir, "pick_ups", "predictions")
    )


def hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average speed over all trips per hour of day, in degrees per second."""
    return feature_ops.hourly_speed(
        *read_tables(spark, data_dir, "pick_ups", "drop_offs")
    )


def completed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels: one row per completed trip, with its duration in seconds.

    Zero and negative durations are kept. The duration is null if either timestamp is missing.
    """
    return labels.get_completed_trips(
        *read_tables(spark, data_dir, "pick_ups", "drop_offs")
    )


def learning_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learning queue: one row per model and completed trip that it predicted.

    Features come from the prediction log, so a model trains on exactly its serving inputs.
    """
    return labels.learning_queue(read_logs(spark, data_dir))


def learning_queue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of the learning queue, as a subscriber would have received it.

    A sample whose pick-up arrives last is inserted without a duration, then retracted and
    reinserted.
    """
    return labels.learning_queue_changes(read_logs(spark, data_dir))


def logged_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged values that do not match the pick-up record, per day and feature.

    Mismatches indicate training-serving skew: the two compute a feature differently.
    """
    return feature_ops.logged_feature_skew(
        *read_tables(spark, data_dir, "pick_ups", "predictions")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in the logged features, from 0 (none) to 1 (no overlap).

    Returns one row per feature and day, with the Kolmogorov-Smirnov distance from the day before.
    """
    return feature_ops.feature_drift(read_table(spark, data_dir, "predictions"))
