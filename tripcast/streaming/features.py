"""Streaming trip feature tracking and hourly speed aggregation."""

from pyspark.sql import DataFrame

from tripcast.functions.features import pick_up_feature_inputs
from tripcast.operators.features import speed_by_hour
from tripcast.streaming.jobs import Inputs, UpsertJob
from tripcast.streaming.trips import (
    arrival_ordered_record,
    track_trip_updates,
    is_newly_complete,
    trip_duration,
)

HOURS_PER_DAY = 24


def track_trip_features(
    pick_ups: DataFrame, drop_offs: DataFrame, predictions: DataFrame | None = None
) -> DataFrame:
    """Return the trips updated in each batch, with their feature inputs and ``duration``.

    The ``pick_up``, ``drop_off`` and (if ``predictions`` is given) ``predicted`` structs indicate
    which records are new in the batch.
    """
    record_sources = {
        "pick_up": (pick_ups, arrival_ordered_record(*pick_up_feature_inputs())),
        "drop_off": (drop_offs, arrival_ordered_record("drop_off_at")),
    }
    if predictions is not None:
        record_sources["predicted"] = (predictions, arrival_ordered_record())
    feature_inputs = [
        "pick_up.pick_up_at",
        "pick_up.passenger_count",
        "pick_up.l1_distance",
    ]
    return track_trip_updates(record_sources).select(
        "*", *feature_inputs, trip_duration()
    )


class HourlySpeed(UpsertJob):
    """Maintains an inference lookup table of mean speed per pick-up hour, updated as trips end."""

    reads = ("pick_ups", "drop_offs")
    keys = ("pick_up_hour",)
    schema = "pick_up_hour int, trip_count bigint, avg_speed_by_hour double"

    def changes(self, inputs: Inputs) -> DataFrame:
        trips = track_trip_features(inputs["pick_ups"], inputs["drop_offs"])
        return speed_by_hour(trips.filter(is_newly_complete("pick_up", "drop_off")))
