"""Operational metrics: prediction lag, trips in progress and missing predictions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tripcast.functions.columns import all_not_null, finite
from tripcast.functions.display import format_seconds
from tripcast.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    hour_end,
    micros_between,
    seconds_between,
)
from tripcast.operators.quantiles import summarize_quantiles
from tripcast.operators.records import first_per_trip, aggregate_per_trip, union_by_name
from tripcast.operators.spreading import cross_join_models
from tripcast.schemas import ARRIVAL
from tripcast.sources.tables import TripLogs

# Sums of microseconds are exact in this type and cannot overflow it.
MICROS_SUM_TYPE = "decimal(28, 0)"
# Sketches keep 2 ** 14 hashes: exact below that many trips, with a standard error of 0.8% above.
SKETCH_BITS = 14


def _first_received(log: DataFrame, output_col: str) -> DataFrame:
    return aggregate_per_trip(log, F.min("received_at").alias(output_col))


def ops_perf(logs: TripLogs) -> DataFrame:
    """Return one row with the mean prediction lag and the completed and in-progress trip counts.

    Lag is the number of seconds from receiving a pick-up to receiving its latest prediction.
    """
    latest_predictions = aggregate_per_trip(
        logs.predictions, F.max("received_at").alias("predicted")
    )
    trips = (
        _first_received(logs.pick_ups, "departed")
        .join(first_per_trip(logs.drop_offs, "drop_off_at"), "trip_id", "left")
        .join(latest_predictions, "trip_id", "left")
    )
    return trips.agg(
        avg(seconds_between("departed", "predicted")).alias("prediction_lag"),
        count("drop_off_at").alias("trips_completed"),
        count_if(isnull("drop_off_at")).alias("trips_in_progress"),
    )


def operation_tiles() -> Column:
    """Return the columns of :func:`ops_perf` as an array of (metric, metric_value, display)."""

    def make_tile(metric: str, display: Column) -> Column:
        value = col(metric).cast("double").alias("metric_value")
        return struct(lit(metric).alias("metric"), value, display.alias("display"))

    return array(
        make_tile("prediction_lag", format_seconds(col("prediction_lag"))),
        make_tile("trips_completed", col("trips_completed").cast("string")),
        make_tile("trips_in_progress", col("trips_in_progress").cast("string")),
    )


def _hourly_trip_updates(logs: TripLogs) -> DataFrame:
    """Aggregate each log to one row per trip and hour, and union the results."""
    log_aggregates = [
        (logs.pick_ups, F.min("received_at").alias("departed")),
        (logs.drop_offs, F.min(struct(*ARRIVAL, "drop_off_at")).alias("drop_off")),
        (logs.predictions, F.max("received_at").alias("predicted")),
    ]
    return union_by_name(
        log.filter(isnotnull("trip_id"))
        .groupBy("trip_id", hour_end("received_at").alias("snapshot_at"))
        .agg(aggregate, lit(log_index).alias("log_no"))
        for log_index, (log, aggregate) in enumerate(log_aggregates)
    )


def ops_perf_history(logs: TripLogs) -> DataFrame:
    """Return a snapshot of :func:`ops_perf` at the end of each hour in which a record arrived.

    Each log is read once. Each trip's contribution to the metrics is converted to hourly deltas,
    which are then summed cumulatively.
    """
    trip_window = Window.partitionBy("trip_id").orderBy("snapshot_at", "log_no")
    running_aggs = {"departed": F.min, "drop_off": F.min, "predicted": F.max}
    metrics = {
        "started": isnotnull("departed").cast("int"),
        "done": all_not_null("departed", "drop_off.drop_off_at").cast("int"),
        "lags": all_not_null("departed", "predicted").cast("int"),
        "lag_micros": zeroifnull(micros_between("departed", "predicted")).cast(
            MICROS_SUM_TYPE
        ),
    }
    deltas = {
        name: col(name) - lag(name, default=0).over(trip_window) for name in metrics
    }
    hourly_deltas = (
        _hourly_trip_updates(logs)
        .withColumns(
            {
                name: agg_func(name).over(trip_window)
                for name, agg_func in running_aggs.items()
            }
        )
        .withColumns(metrics)
        .withColumns(deltas)
        .groupBy("snapshot_at")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    # Only one row per hour remains, so an unpartitioned window is safe.
    totals = {name: F.sum(name).over(Window.orderBy("snapshot_at")) for name in metrics}
    lag_seconds = totals["lag_micros"].cast("double") / MICROS_PER_SECOND
    return hourly_deltas.select(
        "snapshot_at",
        try_divide(lag_seconds, totals["lags"]).alias("prediction_lag"),
        totals["done"].alias("trips_completed"),
        (totals["started"] - totals["done"]).alias("trips_in_progress"),
    )


def prediction_times(logs: TripLogs) -> DataFrame:
    """Return the prediction times, model count and lag for each predicted trip.

    ``too_late`` flags trips whose first prediction arrived after the drop-off record.
    """
    prediction_stats = aggregate_per_trip(
        logs.predictions,
        F.min("received_at").alias("first_predicted_at"),
        F.max("received_at").alias("last_predicted_at"),
        count_distinct("model").alias("model_count"),
    )
    too_late = coalesce(col("first_predicted_at") > col("arrived"), lit(False))
    return (
        prediction_stats.join(
            _first_received(logs.pick_ups, "departed"), "trip_id", "left"
        )
        .join(_first_received(logs.drop_offs, "arrived"), "trip_id", "left")
        .select(
            *prediction_stats.columns,
            seconds_between("departed", "last_predicted_at").alias("prediction_lag"),
            too_late.alias("too_late"),
        )
    )


def prediction_lag_quantiles(pick_ups: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return quantiles of seconds from pick-up to first prediction, per model and pick-up day."""
    first_predictions = (
        predictions.filter(all_not_null("trip_id", "model"))
        .groupBy("trip_id", "model")
        .agg(F.min("received_at").alias("predicted"))
    )
    return summarize_quantiles(
        first_predictions.join(_first_received(pick_ups, "departed"), "trip_id"),
        keys=["model", to_date("departed").alias("received_date")],
        value=seconds_between("departed", "predicted"),
        count_as="trip_count",
    )


def find_missing_predictions(
    pick_ups: DataFrame, predictions: DataFrame, model_store: DataFrame
) -> DataFrame:
    """Return (trip, model) pairs with no finite prediction, for models in the store at pick-up."""
    models = model_store.groupBy("model").agg(
        epoch_micros(F.min("updated_at")).alias("since")
    )
    prediction_status = predictions.groupBy("trip_id", "model").agg(
        bool_or(finite("prediction").isNotNull()).alias("has_value")
    )
    trips = _first_received(pick_ups, "received_at").join(
        _first_received(predictions, "predicted"), "trip_id", "left"
    )
    reason = (
        when(isnotnull("has_value"), "no_value")
        .when(isnotnull("predicted"), "model_skipped")
        .otherwise("trip_skipped")
    )
    return (
        cross_join_models(trips, models)
        .filter(col("since") <= epoch_micros("received_at"))
        .join(prediction_status, ["trip_id", "model"], "left")
        .filter("has_value IS NOT TRUE")
        .select("trip_id", "model", "received_at", reason.alias("reason"))
    )


def daily_distinct_trips(predictions: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct trips scored by each model.

    Theta sketches retain the smallest hashes, so estimates are unaffected by duplicates or row
    order, and only the sketches are shuffled.
    """
    # Hash the id first, because the sketch would skip an empty string.
    sketch = theta_sketch_agg(xxhash64("trip_id"), SKETCH_BITS)
    daily_sketches = (
        predictions.filter(all_not_null("trip_id", "model"))
        .groupBy("model", to_date("received_at").alias("received_date"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )
    model_window = Window.partitionBy("model").orderBy("received_date")
    cumulative_sketch = theta_union_agg("sketch", SKETCH_BITS).over(model_window)
    return daily_sketches.select(
        "model",
        "received_date",
        "row_count",
        theta_sketch_estimate("sketch").alias("trips_that_day"),
        theta_sketch_estimate(cumulative_sketch).alias("trips_so_far"),
    )
