"""The monitoring service: incrementally updates model errors, prediction lag and trip counts."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tripcast.functions.display import format_delta, format_seconds
from tripcast.functions.times import MICROS_PER_SECOND, micros_between, time_literal
from tripcast.operators.operations import MICROS_SUM_TYPE, operation_tiles
from tripcast.operators.records import received_at_as, union_by_name
from tripcast.schemas import RAW_TABLES
from tripcast.session import create_local_dataframe
from tripcast.sources.sinks import CompactingTable, SnapshotTable
from tripcast.sources.storage import Location
from tripcast.sources.tables import TripLogs
from tripcast.streaming.jobs import Inputs, StreamJob
from tripcast.streaming.trips import (
    get_decoded_logs,
    first_per_model,
    is_newly_complete,
    build_model_slots,
    broker_ordered_record,
    trip_duration,
    with_retractions,
    merge_model_slots,
)

OPERATIONS, MODELS = "operations", "models"
TILE_COLUMNS = (
    "section string, metric string, metric_value double, display string, samples bigint"
)
_TOTALS_SCHEMA = (
    f"model string, magnitude int, samples bigint, scaled_errors double, lag_micros {MICROS_SUM_TYPE}, "
    "lags bigint, trips_completed bigint, trips_in_progress bigint"
)
_EMPTY_TOTALS_ROW = (None, 0, 0, None, None, 0, 0, 0)
_EMPTY_DASHBOARD = [
    (OPERATIONS, "prediction_lag", None, None, None),
    (OPERATIONS, "trips_completed", 0.0, "0", None),
    (OPERATIONS, "trips_in_progress", 0.0, "0", None),
]


def _track_updated_trips(logs: TripLogs, usual_models: Sequence[str]) -> DataFrame:
    """Return each updated trip with its deduplicated records and ``latest`` prediction time.

    ``revision`` counts the batches that have updated the trip.
    """
    # Each prediction goes to its model's group and to the trip-level group (null model).
    # Models in `usual_models` are pivoted into trip-level columns and need no group of their own.
    is_trip_level = isnull("group")
    record = broker_ordered_record("model", "prediction")
    slots = build_model_slots(usual_models, record)
    pivoted_groups = when(col("model").isin(list(usual_models)), array(lit(None)))
    groups = pivoted_groups.otherwise(array("model", lit(None)))
    predictions = logs.predictions.withColumn("group", explode(groups))
    records = union_by_name(
        [
            logs.pick_ups.select(
                "trip_id", broker_ordered_record("pick_up_at").alias("pick_up")
            ),
            logs.drop_offs.select(
                "trip_id", broker_ordered_record("drop_off_at").alias("drop_off")
            ),
            predictions.select(
                "trip_id",
                "group",
                received_at_as("latest"),
                when(~is_trip_level, record).alias("logged"),
                *(column.alias(slot) for slot, column in slots.items()),
            ),
        ]
    )
    agg_exprs = [
        F.min("pick_up").alias("pick_up"),
        F.min("drop_off").alias("drop_off"),
        F.max("latest").alias("latest"),
        *(F.min(slot).alias(slot) for slot in slots),
    ]
    trips = (
        records.groupBy("trip_id", "group")
        .agg(*agg_exprs, F.min("logged").alias("logged"))
        .filter(is_trip_level | is_newly_complete("logged"))
        .groupBy("trip_id")
        .agg(
            *agg_exprs,
            collect_list("logged").alias("predictions"),
            count_if(is_trip_level).alias("revision"),
        )
    )
    return merge_model_slots(trips, slots)


def _compute_metric_deltas(trips: DataFrame) -> DataFrame:
    """Return updated trips' new metric contributions (``sign`` 1) and retract their old ones (-1).

    Rows with a null model feed the operational metrics.
    """

    def to_model_error(logged: Column) -> Column:
        error = F.abs(logged.prediction - trip_duration())
        return struct(logged.model.alias("model"), error.alias("error"))

    errors = transform(first_per_model(col("predictions")), to_model_error)
    contributions = trips.select(
        "trip_id",
        "revision",
        micros_between("pick_up.received_at", "latest").alias("lag_micros"),
        when(isnotnull("pick_up"), isnotnull("drop_off.drop_off_at")).alias(
            "is_completed"
        ),
        when(isnotnull("drop_off"), errors).alias("errors"),
    )
    return (
        with_retractions(contributions)
        .withColumn("judged", explode_outer(array_append("errors", None)))
        .select(
            "sign", "judged.*", "is_completed", col("lag_micros").cast(MICROS_SUM_TYPE)
        )
    )


def _aggregate_metric_deltas(deltas: DataFrame) -> DataFrame:
    """Sum the signed deltas by model and error magnitude (power-of-two bucket).

    In a single floating-point sum, an outlier would wipe out the precision of all other errors,
    even after it was retracted.
    """

    def net_count(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("sign"))))

    def net_sum(value: Column) -> Column:
        return F.sum(when(col("sign") == 1, value).otherwise(-value))

    exponent = least(log2(greatest("error", lit(1.0))), lit(sys.float_info.max_exp - 1))
    return (
        deltas.withColumn("magnitude", exponent.cast("int"))
        .groupBy("model", "magnitude")
        .agg(
            net_count(isnotnull("error")).alias("samples"),
            net_sum(col("error") / F.pow(2.0, "magnitude")).alias("scaled_errors"),
            net_sum(col("lag_micros")).cast(MICROS_SUM_TYPE).alias("lag_micros"),
            net_count(isnotnull("lag_micros")).alias("lags"),
            net_count(col("is_completed")).alias("trips_completed"),
            net_count(~col("is_completed")).alias("trips_in_progress"),
        )
    )


def _build_tiles(bucket_totals: DataFrame) -> DataFrame:
    errors = when(col("samples") > 0, col("scaled_errors") * F.pow(2.0, "magnitude"))
    lag = (
        try_divide(F.sum("lag_micros").cast("double"), F.sum("lags"))
        / MICROS_PER_SECOND
    )
    totals = bucket_totals.groupBy("model").agg(
        try_divide(F.sum(errors), F.sum("samples")).alias("metric_value"),
        lag.alias("prediction_lag"),
        *(
            F.sum(name).alias(name)
            for name in ("samples", "trips_completed", "trips_in_progress")
        ),
    )
    is_model = isnotnull("model")
    display = format_seconds(col("metric_value")).alias("display")
    model_tile = array(struct(col("model").alias("metric"), "metric_value", display))
    return totals.select(
        when(is_model, MODELS).otherwise(OPERATIONS).alias("section"),
        inline_outer(when(is_model, model_tile).otherwise(operation_tiles())),
        when(is_model, col("samples")).alias("samples"),
    )


class Dashboard:
    """The snapshots in a monitoring service's folder, which any session can read at any time."""

    TABLE = "snapshots"

    def __init__(self, folder: Location):
        schema = f"refreshed_at timestamp_ntz, {TILE_COLUMNS}, delta string"
        self.snapshots = CompactingTable(folder / self.TABLE, schema)

    def tiles(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot, or the latest one before the given batch."""
        batch_id = self.snapshots.last_batch(before)
        if batch_id is not None:
            return self.snapshots.read_batch(batch_id)
        default_tiles = create_local_dataframe(
            self.snapshots.spark, _EMPTY_DASHBOARD, TILE_COLUMNS
        )
        return default_tiles.withColumn("delta", lit(None).cast("string"))

    def views(self, before: int | None = None) -> dict[str, DataFrame]:
        """Build the ``ops_perf`` and ``model_perf`` views from ``tiles(before)``."""
        tiles = self.tiles(before)

        def pivot_metric(metric: str, data_type: str) -> Column:
            value = F.max(when(col("metric") == metric, col("metric_value")))
            return value.cast(data_type).alias(metric)

        return {
            "ops_perf": tiles.filter(col("section") == OPERATIONS).agg(
                pivot_metric("prediction_lag", "double"),
                pivot_metric("trips_completed", "bigint"),
                pivot_metric("trips_in_progress", "bigint"),
            ),
            "model_perf": tiles.filter(col("section") == MODELS).selectExpr(
                "metric AS model", "samples", "metric_value AS mean_absolute_error"
            ),
        }


class MonitoringService(StreamJob):
    """Incrementally updates the dashboard metrics from the three raw topics, read in any order.

    Refresh cost scales with the number of changed trips: their old contributions are retracted
    and their new ones added. Each refresh is appended to the ``snapshots`` table, and the latest
    can be queried in SQL as ``model_perf`` and ``ops_perf``.

    Listing a few ``usual_models`` is an optimization that does not affect the metrics. Use the
    same names when resuming from a checkpoint.
    """

    reads = RAW_TABLES

    def __init__(self, folder: Location, usual_models: Sequence[str] = ()):
        super().__init__(folder)
        self._usual_models = usual_models
        self.dashboard = Dashboard(folder)
        self._totals = SnapshotTable(folder / "totals", _TOTALS_SCHEMA)
        self._register_views()

    def changes(self, inputs: Inputs) -> DataFrame:
        trips = _track_updated_trips(get_decoded_logs(inputs), self._usual_models)
        return _aggregate_metric_deltas(_compute_metric_deltas(trips))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        keys = self._totals.columns[:2]
        sums = struct(*self._totals.columns[2:])
        initial_totals = create_local_dataframe(
            self.spark, [_EMPTY_TOTALS_ROW], _TOTALS_SCHEMA
        )
        existing = self._totals.latest(before=batch_id) if batch_id else initial_totals
        combined = union_by_name(
            [existing.withColumn("old", sums), batch.withColumn("new", sums)]
        )
        totals = combined.groupBy(keys).agg(
            coalesce(F.max("new"), F.max("old")).alias("now")
        )
        self._totals.replace(batch_id, totals.select(*keys, "now.*"))

        tile_keys = ["section", "metric"]
        previous = self.dashboard.tiles(batch_id).select(
            *tile_keys, col("metric_value").alias("old")
        )
        delta = format_delta(col("metric_value") - col("old"))
        snapshot = (
            _build_tiles(self._totals.read_batch(batch_id))
            .join(previous, tile_keys, "left")
            .withColumn("refreshed_at", time_literal(self.clock()))
            .withColumn("delta", when(col("section") == MODELS, delta))
        )
        self.dashboard.snapshots.append(batch_id, snapshot)
        self._register_views(before=batch_id + 1)

    def _register_views(self, before: int | None = None) -> None:
        for name, view in self.dashboard.views(before).items():
            view.createOrReplaceTempView(name)

    def result(self) -> DataFrame:
        """Return the latest dashboard snapshot."""
        return self.dashboard.tiles().drop("refreshed_at", "samples")
