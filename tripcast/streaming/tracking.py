"""Streaming jobs for trip deduplication, trip status, label timeouts and hot key detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    exists,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from tripcast.functions.json_fields import decode_utf8
from tripcast.functions.times import SECONDS_PER_HOUR, plus_seconds, time_literal
from tripcast.operators.labels import predicted_value
from tripcast.operators.records import union_by_name
from tripcast.schemas import ARRIVAL_COLUMNS, COORDINATES, TYPED_TABLES
from tripcast.session import cached, run_concurrently
from tripcast.sources.sinks import SnapshotTable
from tripcast.sources.storage import Location
from tripcast.streaming.jobs import AppendJob, Inputs, StreamJob, UpsertJob
from tripcast.streaming.trips import (
    TRIP_KEY,
    any_new,
    arrival_ordered_record,
    first_per_model,
    track_trip_updates,
    is_newly_complete,
    deduplicate_by_key,
    broker_ordered_record,
    get_typed_logs,
)

LABEL_WAIT_SECONDS = 2 * SECONDS_PER_HOUR


class FirstSeenTrips(AppendJob):
    """Emits each trip exactly once, regardless of duplicate or late pick-up events."""

    reads = ("pick_ups",)
    ignores = COORDINATES
    schema = f"trip_id string, pick_up_at timestamp_ntz, passenger_count int, {ARRIVAL_COLUMNS}"

    def changes(self, inputs: Inputs) -> DataFrame:
        record = arrival_ordered_record("pick_up_at", "passenger_count")
        return deduplicate_by_key(inputs["pick_ups"], TRIP_KEY, record, "first").select(
            "trip_id", "first.*"
        )


class TripStatus(UpsertJob):
    """Upserts each trip's status and predictions for clients to poll. Handles out-of-order input."""

    reads = TYPED_TABLES
    keys = TRIP_KEY
    schema = (
        "trip_id string, status string, pick_up_at timestamp_ntz, drop_off_at timestamp_ntz, "
        "model_count bigint, lowest_prediction double, highest_prediction double, "
        "updated_at timestamp_ntz"
    )

    def changes(self, inputs: Inputs) -> DataFrame:
        logs = get_typed_logs(inputs)
        trips = track_trip_updates(
            {
                "pick_up": (logs.pick_ups, broker_ordered_record("pick_up_at")),
                "drop_off": (logs.drop_offs, broker_ordered_record("drop_off_at")),
            },
            predictions=(
                logs.predictions,
                broker_ordered_record("model", predicted_value()),
            ),
        )
        has_changed = any_new("pick_up", "drop_off")
        has_changed |= exists("predictions", lambda record: is_newly_complete(record))
        status = (
            when(isnull("pick_up"), "no_pick_up")
            .when(isnotnull("drop_off.drop_off_at"), "completed")
            .otherwise("in_progress")
        )
        arrival_times = [
            "pick_up.received_at",
            "drop_off.received_at",
            array_max("kept.received_at"),
        ]
        return (
            trips.filter(has_changed)
            .withColumn("kept", first_per_model(col("predictions")))
            .select(
                "trip_id",
                status.alias("status"),
                "pick_up.pick_up_at",
                "drop_off.drop_off_at",
                size(array_compact("kept.prediction"))
                .cast("bigint")
                .alias("model_count"),
                array_min("kept.prediction").alias("lowest_prediction"),
                array_max("kept.prediction").alias("highest_prediction"),
                greatest(*arrival_times).alias("updated_at"),
            )
        )


class LabelTimeouts(AppendJob):
    """Emits one alert for each trip whose drop-off is not received within the timeout.

    Timeouts use stream time: the latest ``received_at`` of any record. The ``open_waits`` table
    holds only trips picked up within the timeout window, so it does not grow with the history.
    """

    reads = ("pick_ups", "drop_offs")
    ignores = COORDINATES
    schema = "trip_id string, pick_up_at timestamp_ntz, deadline timestamp_ntz"

    def __init__(self, folder: Location, wait_seconds: float = LABEL_WAIT_SECONDS):
        super().__init__(folder)
        self.wait_seconds = wait_seconds
        self.open_waits = SnapshotTable(folder / "open_waits", self.schema)

    def changes(self, inputs: Inputs) -> DataFrame:
        trips = track_trip_updates(
            {
                "pick_up": (inputs["pick_ups"], arrival_ordered_record("pick_up_at")),
                "drop_off": (inputs["drop_offs"], arrival_ordered_record()),
            }
        )
        deadline = plus_seconds("pick_up.received_at", self.wait_seconds)
        is_on_time = coalesce(col("drop_off.received_at") <= deadline, lit(False))
        event = when(is_newly_complete("pick_up"), when(~is_on_time, "opens")).when(
            is_on_time, "closes"
        )
        wait_events = trips.select(
            "trip_id",
            "pick_up.pick_up_at",
            deadline.alias("deadline"),
            event.alias("event"),
        )
        arrivals = union_by_name(
            inputs[table].select("received_at") for table in self.reads
        )
        stream_time = arrivals.agg(F.max("received_at").alias("stream_time"))
        return union_by_name([wait_events.filter(isnotnull("event")), stream_time])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            (stream_time,) = batch.agg(F.max("stream_time")).first()
            is_overdue = col("deadline") < time_literal(stream_time)
            new_trips = batch.filter("event = 'opens'").select(*self.output.columns)
            pending_trips = new_trips.unionByName(
                self.open_waits.latest(before=batch_id)
            ).join(batch.filter("event = 'closes'"), "trip_id", "left_anti")
            run_concurrently(
                self.spark,
                [
                    lambda: self.output.append(
                        batch_id, pending_trips.filter(is_overdue)
                    ),
                    lambda: self.open_waits.replace(
                        batch_id, pending_trips.filter(~is_overdue)
                    ),
                ],
            )


class HotKeys(StreamJob):
    """Detects hot keys in the prediction topic using a fixed-size frequent-items sketch.

    The sketch's error is below 0.1% of all rows, regardless of ordering or batching. A threshold
    of 0.75% therefore reports every key with at least 1% of the rows and none with less than 0.5%.
    """

    reads = ("prediction_topic",)
    TRACKED_KEYS = 3000
    REPORTED_SHARE = 0.0075
    # Exceeds the number of keys that can reach REPORTED_SHARE.
    CANDIDATES = 200

    def __init__(self, folder: Location):
        super().__init__(folder)
        schema = "record_key string, estimated_rows bigint, total_rows bigint"
        self.output = SnapshotTable(folder / "output", schema)

    def changes(self, inputs: Inputs) -> DataFrame:
        keys = (
            inputs["prediction_topic"]
            .select(decode_utf8("record_key").alias("key"))
            .dropna()
        )
        top_keys = expr(f"approx_top_k(key, {self.CANDIDATES}, {self.TRACKED_KEYS})")
        return (
            keys.agg(top_keys.alias("top"), count("*").alias("total_rows"))
            .select(inline("top").alias("record_key", "estimated_rows"), "total_rows")
            .filter(col("estimated_rows") >= self.REPORTED_SHARE * col("total_rows"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.output.replace(batch_id, batch)

    def result(self) -> DataFrame:
        return self.output.latest()
