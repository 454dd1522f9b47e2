"""Resolve model versions, either the current one or as of a prediction's timestamp."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lead,
    struct,
    when,
)

from tripcast.functions import json_fields as js
from tripcast.functions.columns import pushdown_barrier
from tripcast.functions.times import EPOCH, hour_start, seconds_between
from tripcast.models.payloads import KINDS, create_untrained_models
from tripcast.operators.labels import (
    absolute_error,
    get_completed_trips,
    predicted_value,
)
from tripcast.operators.records import get_first_records, union_by_name
from tripcast.operators.spreading import join_lookup
from tripcast.schemas import TABLE_SCHEMAS
from tripcast.session import create_local_dataframe
from tripcast.sources.sinks import AppendTable, SnapshotTable
from tripcast.sources.storage import Location
from tripcast.sources.tables import TripLogs

VERSION_KEYS = ("model", "model_version")


def create_uploads_df(
    spark: SparkSession, payloads: Iterable[tuple[str, int, str]], updated_at: datetime
) -> DataFrame:
    """Create model store rows from (model, version, payload) tuples."""
    rows = [
        (model, version, updated_at, payload) for model, version, payload in payloads
    ]
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS["model_store"]).coalesce(1)


def create_untrained_store(spark: SparkSession) -> DataFrame:
    """Create a model store containing version 0 of the three models."""
    payloads = [
        (name, 0, model.payload(0)) for name, model in create_untrained_models().items()
    ]
    return create_uploads_df(spark, payloads, EPOCH)


def open_model_store(path: Location) -> AppendTable:
    """Open the model store for appending. Each batch of uploads is committed atomically."""
    return AppendTable(path, TABLE_SCHEMAS["model_store"])


def with_kind(store: DataFrame) -> DataFrame:
    """Add ``kind``, which is null unless the payload is a valid JSON object of a known kind."""
    parsed = store.withColumn("kind", js.parse_object("payload", "kind string")["kind"])
    known_kind = when(col("kind").isin(*KINDS), col("kind"))
    return parsed.select(*store.columns, pushdown_barrier(known_kind.alias("kind")))


def _latest_usable_version() -> Column:
    upload = struct("model_version", "updated_at", "kind", "payload")
    return F.max(when(isnotnull("kind"), upload)).alias("newest")


def get_current_versions(store: DataFrame) -> DataFrame:
    """Return each model's highest usable version, ignoring invalid uploads even if newer."""
    models = with_kind(store).groupBy("model").agg(_latest_usable_version())
    return models.filter(isnotnull("newest")).select("model", "newest.*")


def get_latest_models(store: DataFrame) -> DataFrame:
    """Return :func:`get_current_versions` with a count of each model's invalid versions."""
    invalid_version = when(isnull("kind"), col("model_version"))
    invalid_count = count_distinct(invalid_version).alias("broken_versions")
    models = (
        with_kind(store).groupBy("model").agg(_latest_usable_version(), invalid_count)
    )
    return models.filter(isnotnull("newest")).select(
        "model", "newest.*", "broken_versions"
    )


class CurrentModelsTable:
    """Snapshot of :func:`get_latest_models`, one row per model. Versions never decrease."""

    SCHEMA = (
        "model string, model_version bigint, updated_at timestamp_ntz, kind string, "
        "payload string, broken_versions bigint"
    )

    def __init__(self, path: Location):
        self.table = SnapshotTable(path, self.SCHEMA)

    def read(self) -> DataFrame:
        return self.table.latest()

    def upsert(self, store: DataFrame) -> None:
        """Upsert the store's latest models, skipping the write if the table is up to date."""
        revision = struct("model_version", "broken_versions")
        existing = self.read()
        updates = get_latest_models(store)
        if self.table.last_batch() is not None:
            joined = updates.join(
                existing.select("model", revision.alias("held")), "model", "left"
            )
            updates = joined.filter(isnull("held") | (revision > col("held"))).drop(
                "held"
            )
            if updates.isEmpty():
                return
        merged = existing.join(updates, "model", "left_anti").unionByName(updates)
        self.table.replace(self.table.next_batch(), merged)


def build_version_intervals(store: DataFrame, predictions: DataFrame) -> DataFrame:
    """Build version validity intervals for each model and hour with predictions.

    The current version is the highest usable one uploaded so far. Splitting intervals at hour
    boundaries lets predictions be matched with an equi-join, regardless of the number of versions.
    """
    usable = with_kind(store).filter(isnotnull("kind"))
    upload = struct("model_version", "updated_at").alias("upload")
    timeline = union_by_name(
        [
            usable.select("model", col("updated_at").alias("since"), upload),
            predictions.select(
                "model", hour_start("received_at").alias("since")
            ).distinct(),
        ]
    )
    window = Window.partitionBy("model").orderBy("since")
    intervals = timeline.withColumns(
        {"upload": F.max("upload").over(window), "until": lead("since").over(window)}
    )
    return intervals.filter(isnotnull("upload")).select(
        "model", hour_start("since").alias("hour"), "since", "until", "upload.*"
    )


def with_version_asof(df: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``model_version`` and ``updated_at`` as of each row's ``received_at``.

    Rows that predate their model's first usable upload are dropped.
    """
    as_of = col("received_at")
    return (
        join_lookup(
            df.withColumn("hour", hour_start(as_of)), intervals, ["model", "hour"]
        )
        .filter((col("since") <= as_of) & (isnull("until") | (as_of < col("until"))))
        .drop("hour", "since", "until")
    )


def compute_version_performance(logs: TripLogs, store: DataFrame) -> DataFrame:
    """Compute prediction count, mean model age and error for each version while it was current."""
    first_predictions = get_first_records(
        logs.predictions, ["trip_id", "model"], predicted_value()
    )
    trips = get_completed_trips(logs.pick_ups, logs.drop_offs)
    versioned = with_version_asof(
        first_predictions, build_version_intervals(store, logs.predictions)
    )
    return (
        versioned.join(trips, "trip_id", "left")
        .groupBy(*VERSION_KEYS)
        .agg(
            count("*").alias("prediction_count"),
            avg(seconds_between("updated_at", "received_at")).alias("mean_age"),
            count(absolute_error()).alias("samples"),
            avg(absolute_error()).alias("mean_absolute_error"),
        )
    )
