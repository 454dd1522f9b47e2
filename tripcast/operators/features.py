"""The feature view, point-in-time features, and skew and drift checks on logged features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    hour,
    isnotnull,
    lit,
    struct,
    to_date,
    try_divide,
)

from tripcast.functions.features import (
    pick_up_feature_inputs,
    feature_columns,
    features_as_doubles,
    l1_distance,
    logged_features,
    speed,
    trip_feature_expressions,
)
from tripcast.functions.times import seconds_between
from tripcast.operators.labels import finished_at, with_outcome
from tripcast.operators.records import (
    first_per_trip,
    get_first_predictions,
    get_first_records,
)
from tripcast.operators.running import (
    assign_ordered_blocks,
    running_sums_over_blocks,
    with_prior_totals,
)
from tripcast.operators.spreading import join_lookup
from tripcast.schemas import FEATURES
from tripcast.sources.tables import TripLogs

# Absolute tolerance for comparing logged and recomputed feature values.
SKEW_TOLERANCE = 1e-9


def with_pick_up_hour(trips: DataFrame) -> DataFrame:
    return trips.withColumn("pick_up_hour", hour("pick_up_at"))


def _filter_unpredicted_trips(trips: DataFrame, predictions: DataFrame) -> DataFrame:
    """Anti-join trips against the distinct trip IDs in the prediction log."""
    return trips.join(predictions.select("trip_id").distinct(), "trip_id", "left_anti")


def inference_queue(pick_ups: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return trips with no prediction yet, and their wait time as of the latest pick-up record."""
    max_received_at = pick_ups.agg(F.max("received_at")).scalar()
    pending = _filter_unpredicted_trips(
        get_first_records(pick_ups, ["trip_id"], "pick_up_at"), predictions
    )
    waiting_seconds = seconds_between("received_at", max_received_at).alias(
        "waiting_seconds"
    )
    return pending.select("trip_id", "pick_up_at", "received_at", waiting_seconds)


def speed_by_hour(trips: DataFrame) -> DataFrame:
    """Compute the count and mean of non-null trip speeds by pick-up hour (at most 24 rows)."""
    return (
        with_pick_up_hour(trips)
        .withColumn("speed", speed())
        .filter(isnotnull("speed"))
        .groupBy("pick_up_hour")
        .agg(count("*").alias("trip_count"), avg("speed").alias("avg_speed_by_hour"))
    )


def hourly_speed(pick_ups: DataFrame, drop_offs: DataFrame) -> DataFrame:
    first_pick_ups = first_per_trip(pick_ups, "pick_up_at", l1_distance())
    return speed_by_hour(with_outcome(first_pick_ups, drop_offs, "inner"))


def departure_features(pick_ups: DataFrame) -> DataFrame:
    """Compute the five features that depend only on each trip's own pick-up record."""
    feature_exprs = [
        expr.alias(name) for name, expr in trip_feature_expressions().items()
    ]
    return first_per_trip(pick_ups, *pick_up_feature_inputs()).select(
        "trip_id", *feature_exprs
    )


def features_with_speeds(
    pick_ups: DataFrame, completed_trips: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute all six features for ``pick_ups``, using hourly speeds from ``completed_trips``."""
    hourly_speeds = broadcast(speed_by_hour(completed_trips))
    enriched = with_pick_up_hour(pick_ups).join(hourly_speeds, "pick_up_hour", "left")
    return enriched.select("trip_id", *feature_columns("avg_speed_by_hour"), *keep)


def feature_view(logs: TripLogs, speeds_from_all_trips: bool = False) -> DataFrame:
    """Compute all six features for every trip with no prediction yet.

    Hourly speeds come from those trips, or all completed trips if ``speeds_from_all_trips`` is set.
    """
    first_pick_ups = first_per_trip(logs.pick_ups, *pick_up_feature_inputs())
    pending = _filter_unpredicted_trips(first_pick_ups, logs.predictions)
    speed_source = first_pick_ups if speeds_from_all_trips else pending
    return features_with_speeds(
        pending, with_outcome(speed_source, logs.drop_offs, "inner")
    )


def features_point_in_time(pick_ups: DataFrame, drop_offs: DataFrame) -> DataFrame:
    """Compute each trip's features and label, using speeds of trips that ended before it began."""
    trips = with_outcome(first_per_trip(pick_ups, *pick_up_feature_inputs()), drop_offs)
    enriched = with_prior_totals(
        with_pick_up_hour(trips),
        key="pick_up_hour",
        value=speed(),
        known_at=finished_at(),
        asked_at=col("pick_up_at"),
        keep=["trip_id", "pick_up_at", "passenger_count", "l1_distance", "duration"],
    )
    features = feature_columns(try_divide("known_sum", "known_count"))
    return enriched.select("trip_id", *features, "duration")


def logged_feature_skew(pick_ups: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count logged values that differ from those recomputed from pick-ups, per day and feature."""
    logged = get_first_predictions(
        predictions,
        to_date("received_at").alias("received_date"),
        struct(*logged_features()).alias("logged"),
    )

    def is_mismatch(name: str, expr: Column) -> Column:
        actual = col(f"logged.{name}").cast("double")
        expected = expr.cast("double")
        exceeds_tolerance = F.abs(actual - expected) > SKEW_TOLERANCE
        return coalesce(exceeds_tolerance, actual.isNull() != expected.isNull())

    feature_exprs = trip_feature_expressions()
    return (
        logged.join(first_per_trip(pick_ups, *pick_up_feature_inputs()), "trip_id")
        .groupBy("received_date")
        .agg(
            count("*").alias("compared"),
            *(
                count_if(is_mismatch(name, expr)).alias(name)
                for name, expr in feature_exprs.items()
            ),
        )
        .unpivot(
            ["received_date", "compared"], list(feature_exprs), "feature", "mismatched"
        )
        .select("received_date", "feature", "compared", "mismatched")
    )


def feature_drift(predictions: DataFrame) -> DataFrame:
    """Compute the exact day-over-day Kolmogorov-Smirnov distance for each logged feature."""
    logged = first_per_trip(
        predictions, to_date("received_at").alias("day"), *logged_features()
    )
    values = (
        logged.select("day", *features_as_doubles())
        .unpivot("day", list(FEATURES), "feature", "value")
        .filter(isnotnull("value"))
    )
    # Each value is used in two comparisons: for its own day and as the next day's baseline.
    group_keys = ["feature", "received_date"]
    counts = (
        values.withColumn("days_later", explode(lit([0, 1])))
        .groupBy(
            "feature", date_add("day", "days_later").alias("received_date"), "value"
        )
        .agg(
            count_if(col("days_later") == 0).alias("today"),
            count_if(col("days_later") == 1).alias("yesterday"),
        )
    )
    blocks = assign_ordered_blocks(counts, [*group_keys, "value"])
    sample_sizes = blocks.groupBy(*group_keys).agg(
        F.sum("today").alias("value_count"), F.sum("yesterday").alias("previous_count")
    )
    sums = {"today": col("today"), "yesterday": col("yesterday")}
    cdf_diff = col("today") / col("value_count") - col("yesterday") / col(
        "previous_count"
    )
    cumulative_counts = running_sums_over_blocks(blocks, group_keys, ["value"], sums)
    return (
        join_lookup(
            cumulative_counts,
            sample_sizes.filter("value_count > 0 AND previous_count > 0"),
            group_keys,
        )
        .groupBy(*group_keys, "value_count", "previous_count")
        .agg(F.max(F.abs(cdf_diff)).alias("drift"))
    )
