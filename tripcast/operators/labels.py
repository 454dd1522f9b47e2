"""Delayed labels: join logged features and predictions to the observed trip durations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline_outer, lit, struct, when

from tripcast.functions.columns import all_not_null, finite
from tripcast.functions.features import is_trainable, logged_features
from tripcast.functions.times import seconds_between
from tripcast.operators.records import (
    first_per_trip,
    get_first_predictions,
    received_at_as,
)
from tripcast.schemas import FEATURES
from tripcast.sources.tables import TripLogs


def with_duration(trips: DataFrame) -> DataFrame:
    return trips.withColumn("duration", seconds_between("pick_up_at", "drop_off_at"))


def with_outcome(
    departures: DataFrame, drop_offs: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``drop_off_at`` and ``duration`` to deduplicated trips; null for trips in progress."""
    return with_duration(
        departures.join(first_per_trip(drop_offs, "drop_off_at"), "trip_id", how)
    )


def finished_at() -> Column:
    """Return the later of pick-up and drop-off time, since a faulty meter can reverse them."""
    return greatest("pick_up_at", "drop_off_at")


def predicted_value() -> Column:
    return finite("prediction").alias("prediction")


def absolute_error() -> Column:
    return F.abs(col("prediction") - col("duration")).alias("absolute_error")


def get_completed_trips(
    pick_ups: DataFrame, drop_offs: DataFrame, pick_up_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per completed trip. ``duration`` is null if the pick-up is missing."""
    departures = first_per_trip(pick_ups, "pick_up_at", *pick_up_columns)
    return with_outcome(departures, drop_offs, "right")


def _join_predictions_to_completed_trips(logs: TripLogs) -> DataFrame:
    features = get_first_predictions(logs.predictions, *logged_features())
    return features.join(get_completed_trips(logs.pick_ups, logs.drop_offs), "trip_id")


def learning_queue(logs: TripLogs) -> DataFrame:
    """Return the logged features per model and completed trip, with the duration if known."""
    return _join_predictions_to_completed_trips(logs).select(
        "trip_id", "model", *FEATURES, "duration"
    )


def training_samples(logs: TripLogs) -> DataFrame:
    """Return the trainable rows of the learning queue, with their trip timestamps."""
    return _join_predictions_to_completed_trips(logs).filter(is_trainable())


def get_trips_for_model(logs: TripLogs, model: str) -> DataFrame:
    """Return trips with six valid features logged by ``model``, plus any times and duration."""
    features = first_per_trip(logs.predictions_of(model), *logged_features())
    trips = with_outcome(first_per_trip(logs.pick_ups, "pick_up_at"), logs.drop_offs)
    return features.filter(all_not_null(*FEATURES)).join(trips, "trip_id", "left")


def evaluate_predictions(
    logs: TripLogs, pick_up_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each model's prediction per completed trip, with its ``absolute_error`` if known."""
    trips = get_completed_trips(logs.pick_ups, logs.drop_offs, pick_up_columns)
    labeled = get_first_predictions(logs.predictions, predicted_value()).join(
        trips, "trip_id"
    )
    return labeled.select("*", absolute_error())


def get_error_samples(logs: TripLogs, pick_up_columns: Sequence[str] = ()) -> DataFrame:
    """Return the predictions whose error can be computed."""
    is_evaluable = all_not_null("prediction", "pick_up_at", "drop_off_at")
    return evaluate_predictions(logs, pick_up_columns).filter(is_evaluable)


def learning_queue_changes(logs: TripLogs) -> DataFrame:
    """Return the learning queue's changelog of insertions (``diff`` 1) and retractions (-1).

    A row is inserted once both its prediction and drop-off have arrived. If the pick-up arrives
    later, the row with a null duration is retracted and reinserted with the duration.
    """
    predictions = get_first_predictions(logs.predictions, received_at_as("predicted"))
    drop_offs = first_per_trip(logs.drop_offs, received_at_as("arrived"), "drop_off_at")
    pick_ups = first_per_trip(logs.pick_ups, received_at_as("departed"), "pick_up_at")
    queue = predictions.join(
        with_duration(drop_offs.join(pick_ups, "trip_id", "left")), "trip_id"
    )

    def make_change(changed_at: Column, diff: int, duration: Column) -> Column:
        return struct(
            changed_at.alias("changed_at"),
            lit(diff).alias("diff"),
            duration.alias("duration"),
        )

    inserted_at = greatest("predicted", "arrived")
    corrected_at = col("departed")
    duration = col("duration")
    null_duration = lit(None).cast("double")
    with_correction = array(
        make_change(inserted_at, 1, null_duration),
        make_change(corrected_at, -1, null_duration),
        make_change(corrected_at, 1, duration),
    )
    is_corrected = (corrected_at > inserted_at) & duration.isNotNull()
    changes = when(is_corrected, with_correction).otherwise(
        array(make_change(inserted_at, 1, duration))
    )
    return queue.select("trip_id", "model", inline_outer(changes))
