"""Convert archived trips into the message bus events they would have produced."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, format_string, isnotnull, lit, when

from tripcast.functions.times import iso_text, plus_seconds
from tripcast.operators.encoding import to_json_bytes, partition_for_key, to_json_value
from tripcast.operators.running import number_rows, running_sums
from tripcast.schemas import DROP_OFFS, PICK_UPS, TOPIC_PARTITIONS


def _explode_events(trips: DataFrame) -> DataFrame:
    """Explode each trip into a pick-up event and, if its duration is known, a drop-off event."""
    drop_off_at = plus_seconds("pickup_datetime", col("trip_duration"))
    event_at = when(col("is_arrival"), drop_off_at).otherwise(col("pickup_datetime"))
    return (
        trips.filter(isnotnull("pickup_datetime"))
        .withColumn("is_arrival", explode(lit([False, True])))
        .withColumn("event_at", event_at)
        .filter(isnotnull("event_at"))
    )


def build_event_log(trips: DataFrame) -> DataFrame:
    """Number pick-ups and drop-offs by event time, with a running count of trips in progress."""
    trip_times = trips.select("trip_no", "pickup_datetime", "trip_duration")
    events = _explode_events(number_rows(trip_times, [], ["trip_no"], "trip_index"))
    is_arrival = col("is_arrival")
    running_counts = running_sums(
        events.select("event_at", "trip_no", "is_arrival", "trip_index"),
        keys=[],
        order=["event_at", "trip_no", "is_arrival"],
        sums={"events": lit(1), "trips_in_progress": when(is_arrival, -1).otherwise(1)},
    )
    return running_counts.select(
        (col("events") - 1).alias("seq"),
        "event_at",
        when(is_arrival, "drop_off").otherwise("pick_up").alias("kind"),
        "trip_no",
        "trip_index",
        "trips_in_progress",
    )


def build_topic_records(
    trips: DataFrame, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Build pick-up and drop-off records, with ``received_at`` set to the event time.

    Keys are trip numbers, zero-padded to the width of the row count. The pick-up payload has every
    column except the trip number and the duration, which must not leak before the drop-off.
    """
    key = format_string(f"%0{len(str(trips.count()))}d", "trip_no")
    payload_columns = [
        name for name in trips.columns if name not in ("trip_no", "trip_duration")
    ]
    pick_up_payload = to_json_bytes(
        *(to_json_value(trips, name).alias(name) for name in payload_columns)
    )
    drop_off_payload = to_json_bytes(iso_text("event_at").alias("drop_off_datetime"))

    is_arrival = col("is_arrival")
    # Null out the payload columns on drop-offs to reduce shuffle size.
    masked_columns = {name: when(~is_arrival, col(name)) for name in payload_columns}
    events = _explode_events(trips).withColumns(
        {**masked_columns, "partition_no": partition_for_key("trip_no", num_partitions)}
    )
    numbered = number_rows(
        events, ["is_arrival", "partition_no"], ["event_at", "trip_no"], "record_offset"
    )
    return numbered.select(
        when(is_arrival, DROP_OFFS.name).otherwise(PICK_UPS.name).alias("topic"),
        key.cast("binary").alias("record_key"),
        when(is_arrival, drop_off_payload)
        .otherwise(pick_up_payload)
        .alias("record_value"),
        col("event_at").alias("received_at"),
        "partition_no",
        "record_offset",
    )
