"""Compact the typed logs into date partitions, dropping records that no trip view uses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from tripcast.operators.records import union_by_name
from tripcast.schemas import ARRIVAL, PREDICTIONS, RECORD_ID, TOPICS, Topic
from tripcast.session import run_concurrently
from tripcast.sources.storage import (
    Location,
    ManagedTempDir,
    materialize,
    create_next_generation,
    scratch_folder,
)
from tripcast.sources.tables import TripLogs, table_file_name

DATE_COLUMN = "received_date"
KEYLESS, SUPERSEDED = "keyless", "superseded"


def _get_retained_record_ids(topic: Topic, log: DataFrame) -> DataFrame:
    """Return each trip's first record ID; for predictions, the first per model and last overall."""
    keyed = log.filter(isnotnull("trip_id"))
    arrival_order = struct(*ARRIVAL)
    if topic == PREDICTIONS:
        first_per_model = keyed.groupBy("trip_id", "model").agg(
            F.min(arrival_order).alias("needed")
        )
        retained = union_by_name(
            [
                first_per_model,
                keyed.groupBy("trip_id").agg(F.max(arrival_order).alias("needed")),
            ]
        )
    else:
        retained = keyed.groupBy("trip_id").agg(F.min(arrival_order).alias("needed"))
    return retained.select(*(f"needed.{name}" for name in RECORD_ID)).distinct()


def with_drop_reason(topic: Topic, log: DataFrame) -> DataFrame:
    """Deduplicate by record ID, adding a ``copies`` count and a drop ``reason`` (null if retained).

    Trip keys are only used in aggregations. The join is on record ID to avoid skew from hot keys.
    """
    deduplicated = log.groupBy(*RECORD_ID).agg(
        first(struct(*log.columns)).alias("record"), count("*").alias("copies")
    )
    retained_ids = _get_retained_record_ids(topic, log).withColumn(
        "is_needed", lit(True)
    )
    reason = when(isnull("record.trip_id"), KEYLESS).when(
        isnull("is_needed"), SUPERSEDED
    )
    return deduplicated.join(retained_ids, list(RECORD_ID), "left").select(
        "record.*",
        to_date("record.received_at").alias(DATE_COLUMN),
        "copies",
        reason.alias("reason"),
    )


def _write_by_date(rows: DataFrame, target: Location) -> None:
    """Write one file per date partition, or several if the partition is too large for one task."""
    rows.hint("rebalance", DATE_COLUMN).write.partitionBy(DATE_COLUMN).parquet(
        target.path
    )


def _compact_log(
    topic: Topic, log: DataFrame, draft: Location, scratch: Location
) -> DataFrame:
    records = materialize(with_drop_reason(topic, log), scratch)
    retained = records.filter(isnull("reason"))
    dropped = records.filter(isnotnull("reason"))
    _write_by_date(
        retained.drop("copies", "reason"), draft / table_file_name(topic.typed_table)
    )
    _write_by_date(
        dropped.drop("copies"), draft / table_file_name(f"dropped_{topic.typed_table}")
    )
    return records.groupBy(lit(topic.name).alias("topic"), DATE_COLUMN).agg(
        F.sum("copies").alias("rows_read"),
        F.sum(col("copies") - 1).alias("repeats"),
        *(
            count_if(col("reason") == reason).alias(reason)
            for reason in (KEYLESS, SUPERSEDED)
        ),
        count_if(isnull("reason")).alias("kept"),
    )


def compact(logs: TripLogs, root: Location) -> DataFrame:
    """Publish the compacted logs as a new generation of ``root``; return counts by topic and date.

    Each log gets a side table ``dropped_<name>`` with its keyless and superseded records. All six
    tables are published atomically.
    """
    staging_dir = ManagedTempDir(root.make_folder())
    with scratch_folder(root.spark) as scratch:
        jobs = (
            partial(_compact_log, *pair, staging_dir, scratch)
            for pair in zip(TOPICS, logs)
        )
        stats = materialize(union_by_name(run_concurrently(root.spark, jobs)))
    staging_dir.publish(create_next_generation(root))
    return stats
