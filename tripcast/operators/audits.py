"""Data quality audits for topics: payload schemas, duplicate keys, missing records and latency."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    array_min,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    to_date,
    transform,
    unhex,
    zip_with,
)

from tripcast.functions import json_fields as js
from tripcast.functions.times import MICROS_PER_SECOND, epoch_micros, seconds_between
from tripcast.operators.quantiles import summarize_quantiles
from tripcast.operators.records import aggregate_per_trip, union_by_name
from tripcast.schemas import ARRIVAL, DROP_OFFS, PICK_UPS, TOPICS, Topic
from tripcast.session import temporary_settings
from tripcast.sources.storage import materialize
from tripcast.sources.tables import TripLogs

OFFSET_BLOCK_BITS = 14
GAP_BUCKET_SECONDS = 10


def _union_topics(topics: Mapping[Topic, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns across topics, adding a ``topic`` name column."""
    return union_by_name(
        df.select(lit(topic.name).alias("topic"), *columns)
        for topic, df in topics.items()
    )


def profile_payload_schema(topics: Mapping[Topic, DataFrame]) -> DataFrame:
    """Profile each topic's field paths (two levels deep), JSON types and when they were seen.

    For duplicate JSON keys, the last value is used. Each row is counted once per path and type.
    """

    def describe_field(path: Column, value: Column) -> Column:
        return struct(path.alias("field_path"), js.json_type(value).alias("json_type"))

    def expand_field(field: Column) -> Column:
        def describe_child(child: Column) -> Column:
            return describe_field(
                concat(field["key"], lit("."), child["key"]), child["value"]
            )

        children = transform(js.variant_entries(field["value"]), describe_child)
        return array_append(children, describe_field(field["key"], field["value"]))

    fields = flatten(
        transform(js.variant_entries(js.parse_variant("record_value")), expand_field)
    )
    records = _union_topics(topics, "record_value", "received_at")
    with temporary_settings(records.sparkSession, js.ALLOW_DUPLICATE_KEYS_CONF):
        return materialize(
            records.select("topic", "received_at", inline(array_distinct(fields)))
            .groupBy("topic", "field_path", "json_type")
            .agg(
                count("*").alias("row_count"),
                F.min("received_at").alias("first_seen_at"),
                F.max("received_at").alias("last_seen_at"),
            )
        )


def _longest_gaps(records: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the longest time gap between consecutive records for each key.

    Records are split into short time buckets to avoid skew from hot keys. Gaps are computed within
    each bucket, then between one bucket's last record and the next bucket's first.
    """
    bucket = floor(
        epoch_micros("received_at") / (GAP_BUCKET_SECONDS * MICROS_PER_SECOND)
    )
    timestamps = records.select(*keys, bucket.alias("bucket"), "received_at").distinct()
    previous = lag("received_at").over(
        Window.partitionBy(*keys, "bucket").orderBy("received_at")
    )
    buckets = (
        timestamps.withColumn("gap", seconds_between(previous, "received_at"))
        .groupBy(*keys, "bucket")
        .agg(
            F.min("received_at").alias("opens"),
            F.max("received_at").alias("closes"),
            F.max("gap").alias("gap"),
        )
    )
    previous = lag("closes").over(Window.partitionBy(*keys).orderBy("bucket"))
    return (
        buckets.withColumn(
            "gap", greatest("gap", seconds_between(previous, "opens"), lit(0.0))
        )
        .groupBy(*keys)
        .agg(F.max("gap").alias("longest_gap"))
    )


def find_resent_keys(topics: Mapping[Topic, DataFrame]) -> DataFrame:
    """Report the record count, distinct value count and longest gap of keys with multiple records.

    Values are compared by SHA-256 digest to avoid shuffling payloads.
    """
    # Put the highest-cardinality column first to speed up sorting.
    keys = ["record_key", "topic"]
    keyed_records = (
        _union_topics(topics, "record_key", "record_value", *ARRIVAL)
        .withColumn("record_key", js.decode_utf8("record_key"))
        .filter(isnotnull("record_key"))
    )
    digest = unhex(sha2("record_value", 256)).alias("digest")
    value_stats = (
        keyed_records.select(*keys, digest, *ARRIVAL)
        .distinct()
        .groupBy(*keys, "digest")
        .agg(
            count("*").alias("records"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    key_stats = value_stats.groupBy(*keys).agg(
        F.sum("records").alias("record_count"),
        count("*").alias("distinct_values"),
        F.min("first").alias("first_received_at"),
        F.max("last").alias("last_received_at"),
    )
    resent_keys = materialize(key_stats.filter(col("record_count") > 1))
    gaps = _longest_gaps(keyed_records.join(resent_keys, keys, "left_semi"), keys)
    return resent_keys.join(gaps, ["topic", "record_key"])


def find_missing_offsets(logs: TripLogs) -> DataFrame:
    """Find missing offset ranges between observed offsets, per topic and partition.

    Offsets are grouped into fixed-width blocks. Gaps within a block are found from its sorted
    offsets, so the window over each partition only processes block boundaries and gaps.
    """
    partition_keys = ["topic", "partition_no"]
    offsets = col("offsets")

    def build_range(lower, upper):
        return struct(
            (lower + 1).alias("first_missing"), (upper - 1).alias("last_missing")
        )

    def is_gap(candidate):
        return candidate.first_missing <= candidate.last_missing

    candidate_ranges = zip_with(
        offsets, F.slice(offsets, 2, size(offsets)), build_range
    )
    blocks = (
        _union_topics(dict(zip(TOPICS, logs)), "partition_no", "record_offset")
        .groupBy(*partition_keys, shiftright("record_offset", OFFSET_BLOCK_BITS))
        .agg(sort_array(collect_set("record_offset")).alias("offsets"))
        .select(
            *partition_keys,
            array_min(offsets).alias("lowest"),
            array_max(offsets).alias("highest"),
            F.filter(candidate_ranges, is_gap).alias("inner_runs"),
        )
    )
    previous_max = lag("highest").over(
        Window.partitionBy(*partition_keys).orderBy("lowest")
    )
    gaps = F.filter(array_append("inner_runs", col("leading_run")), is_gap)
    return (
        blocks.withColumn("leading_run", build_range(previous_max, col("lowest")))
        .select(*partition_keys, inline(gaps))
        .withColumn("missing_count", col("last_missing") - col("first_missing") + 1)
    )


def reconcile_trips(logs: TripLogs) -> DataFrame:
    """Count trips by first-seen date and by which logs contain them."""
    flags = ["has_pick_up", "has_drop_off", "has_prediction"]
    tagged_records = union_by_name(
        log.select("trip_id", "received_at", lit(flag).alias("flag"))
        for flag, log in zip(flags, logs)
    )
    trips = aggregate_per_trip(
        tagged_records,
        to_date(F.min("received_at")).alias("first_seen_date"),
        *(bool_or(col("flag") == flag).alias(flag) for flag in flags),
    )
    return trips.groupBy("first_seen_date", *flags).agg(count("*").alias("trip_count"))


def arrival_delay_quantiles(pick_ups: DataFrame, drop_offs: DataFrame) -> DataFrame:
    """Compute ingestion delay quantiles in seconds per topic and day, without deduplicating."""
    events = {
        PICK_UPS: pick_ups.withColumnRenamed("pick_up_at", "event_at"),
        DROP_OFFS: drop_offs.withColumnRenamed("drop_off_at", "event_at"),
    }
    return summarize_quantiles(
        _union_topics(events, "event_at", "received_at").filter(isnotnull("event_at")),
        keys=["topic", to_date("received_at").alias("received_date")],
        value=seconds_between("event_at", "received_at"),
        count_as="row_count",
    )
