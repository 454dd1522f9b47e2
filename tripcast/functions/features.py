"""Column expressions for the six model features."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    hour,
    lit,
    sin,
    try_divide,
    weekday,
)

from tripcast.functions.columns import all_not_null, as_column, finite
from tripcast.schemas import FEATURE_TYPES, FEATURES

# Used for cyclical hour encoding. Stored models were trained with this value, not with math.pi.
APPROX_PI = 3.1415
# Saturday and Sunday (Monday is 0).
WEEKEND_DAYS = (5, 6)


def l1_distance() -> Column:
    """Return the pick-up to drop-off Manhattan distance in degrees for a ``pick_ups`` row."""
    longitude_diff = F.abs(col("drop_off_longitude") - col("pick_up_longitude"))
    latitude_diff = F.abs(col("drop_off_latitude") - col("pick_up_latitude"))
    return finite(longitude_diff + latitude_diff).alias("l1_distance")


def pick_up_feature_inputs() -> list[Column]:
    """Return the columns to select from ``pick_ups`` to compute the features."""
    return [col("pick_up_at"), col("passenger_count"), l1_distance()]


def is_weekend(timestamp: Column | str) -> Column:
    return weekday(timestamp).isin(*WEEKEND_DAYS)


def speed() -> Column:
    """Return ``l1_distance`` per second of ``duration``, or null if the duration is zero."""
    return finite(try_divide("l1_distance", "duration"))


def trip_feature_expressions() -> dict[str, Column]:
    """Return the five features derived from a trip's own :func:`pick_up_feature_inputs`."""
    angle = hour("pick_up_at") * (2 * APPROX_PI) / 24
    return {
        "passenger_count": col("passenger_count"),
        "is_weekend": is_weekend("pick_up_at"),
        "l1_distance": col("l1_distance"),
        "hour_cos": cos(angle),
        "hour_sin": sin(angle),
    }


def feature_columns(hourly_speed: Column | str) -> list[Column]:
    """Return all six features in order, given the mean speed for the trip's hour (0 if null)."""
    expressions = {
        **trip_feature_expressions(),
        "avg_speed_by_hour": coalesce(hourly_speed, lit(0.0)),
    }
    return [expressions[name].alias(name) for name in FEATURES]


def logged_features(struct: Column | str = "features") -> list[Column]:
    """Flatten a logged feature struct into six columns, replacing non-finite values with null."""
    fields = as_column(struct)
    return [
        (finite(fields[name]) if data_type == "double" else fields[name]).alias(name)
        for name, data_type in FEATURE_TYPES.items()
    ]


def features_as_doubles() -> list[Column]:
    """Cast the six feature columns to double; ``is_weekend`` becomes 0 or 1."""
    return [col(name).cast("double").alias(name) for name in FEATURES]


def is_trainable() -> Column:
    """Return true if a sample's label and all six features are non-null."""
    return all_not_null("duration", *FEATURES)
