"""Decoding, encoding and auditing the topics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, octet_length

from tripcast.operators import archive, audits, compaction, decoding
from tripcast.operators.encoding import as_text, encode
from tripcast.operators.records import union_by_name
from tripcast.schemas import (
    ARRIVAL,
    DROP_OFFS,
    PICK_UPS,
    PREDICTIONS,
    TOPIC_PARTITIONS,
    Topic,
)
from tripcast.session import run_concurrently
from tripcast.sources.storage import (
    Location,
    ManagedTempDir,
    new_scratch_path,
    create_next_generation,
    write_table,
)
from tripcast.sources.tables import (
    read_logs,
    read_table,
    read_tables,
    read_topics,
    table_file_name,
)


def _decode_topic(spark: SparkSession, data_dir: str, topic: Topic) -> DataFrame:
    return decoding.decode(topic, read_table(spark, data_dir, topic.raw_table))


def decode_pick_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the pick-up topic into the schema of its typed table.

    Duplicate and resent records are retained. Invalid records are excluded; see
    :func:`rejected_records`.
    """
    return _decode_topic(spark, data_dir, PICK_UPS)


def decode_drop_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the drop-off topic into the schema of its typed table."""
    return _decode_topic(spark, data_dir, DROP_OFFS)


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the prediction topic and flatten the logged features into columns.

    The trip ID and model name are parsed from the ``#``-delimited record key.
    """
    decoded_df = _decode_topic(spark, data_dir, PREDICTIONS)
    return decoded_df.select("trip_id", "model", "features.*", "prediction", *ARRIVAL)


def rejected_records(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Write undecodable records to a quarantine table and return each one's rejection reason.

    The table preserves the original bytes so that records can be repaired and resent.
    """
    target = create_next_generation(folder or new_scratch_path(spark, "quarantine"))
    quarantined_df = write_table(
        decoding.get_rejected_records(read_topics(spark, data_dir)), target
    )
    value_bytes = octet_length("record_value").alias("value_bytes")
    return quarantined_df.select(
        "topic", "partition_no", "record_offset", "received_at", "reason", value_bytes
    )


def _rebuild_topic(
    spark: SparkSession, data_dir: str, topic: Topic, folder: Location | None
) -> DataFrame:
    records = encode(topic, read_table(spark, data_dir, topic.typed_table))
    target = create_next_generation(
        folder or new_scratch_path(spark, "topics")
    ) / table_file_name(topic.raw_table)
    return as_text(write_table(records, target))


def encode_pick_ups(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Rebuild the pick-up topic from its typed table and return the records as text."""
    return _rebuild_topic(spark, data_dir, PICK_UPS, folder)


def encode_drop_offs(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Rebuild the drop-off topic from its typed table and return the records as text."""
    return _rebuild_topic(spark, data_dir, DROP_OFFS, folder)


def encode_predictions(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Rebuild the prediction topic from its typed table and return the records as text."""
    return _rebuild_topic(spark, data_dir, PREDICTIONS, folder)


def backfill_topics(
    spark: SparkSession,
    data_dir: str,
    folder: Location | None = None,
    partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Backfill the pick-up and drop-off topics from archived trips and return the records as text.

    Both topics and a table of trips with no pick-up time are published atomically as a new
    generation of ``folder``, superseding the output of any previous run.
    """
    root = (folder or new_scratch_path(spark, "topics")).make_folder()
    trips = read_table(spark, data_dir, "trips")
    topics = (PICK_UPS, DROP_OFFS)
    records = archive.build_topic_records(trips, partitions)
    tables = {
        t.raw_table: records.filter(col("topic") == t.name).drop("topic")
        for t in topics
    }
    tables["undated_trips"] = trips.filter(isnull("pickup_datetime"))

    staging_dir = ManagedTempDir(root)
    output_dir = create_next_generation(root)
    writes = (
        partial(write_table, df, staging_dir / table_file_name(name))
        for name, df in tables.items()
    )
    run_concurrently(spark, writes)
    staging_dir.publish(output_dir)

    published_df = union_by_name(
        read_table(spark, output_dir.path, topic.raw_table).withColumn(
            "topic", lit(topic.name)
        )
        for topic in topics
    )
    event_at = col("received_at").alias("event_at")
    return as_text(published_df).select(
        "topic", "record_key", event_at, "record_value", "partition_no", "record_offset"
    )


def compact_logs(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Compact the typed logs by day, dropping and counting duplicate, resent and null-key records.

    Each trip retains its first pick-up, first drop-off, first prediction per model and latest
    prediction overall, so the feature, label and monitoring views over the new generation of
    ``folder`` are unchanged.
    """
    return compaction.compact(
        read_logs(spark, data_dir), folder or new_scratch_path(spark, "logs")
    )


def trip_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archived trips into an ordered log of pick-up and drop-off events.

    Each event has a sequence number ``seq`` and the running count of trips in progress after it.
    """
    return archive.build_event_log(read_table(spark, data_dir, "trips"))


def payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON payloads to detect schema drift: new, renamed or retyped fields.

    Returns one row per topic, field path and JSON type, with a count and first/last seen times.
    """
    return audits.profile_payload_schema(read_topics(spark, data_dir))


def resent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with multiple records and report whether their values conflict.

    The longest gap between a key's consecutive records is the minimum deduplication window.
    """
    return audits.find_resent_keys(read_topics(spark, data_dir))


def missing_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the typed tables, per topic and partition, that need to be refetched."""
    return audits.find_missing_offsets(read_logs(spark, data_dir))


def trip_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day, grouped by which logs contain them.

    A trip missing from one log indicates a lost record, an outage or an unfinished ride.
    """
    return audits.reconcile_trips(read_logs(spark, data_dir))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantiles and maximum of the arrival delay per topic and day.

    The delay is the number of seconds from event time to receipt by the message bus. The tail of
    the distribution shows what a lateness threshold would drop.
    """
    return audits.arrival_delay_quantiles(
        *read_tables(spark, data_dir, "pick_ups", "drop_offs")
    )
