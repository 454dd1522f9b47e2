"""Serving predictions while new model versions are uploaded, driven by log timestamps."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit, pmod

from tripcast.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    seconds_between,
    time_literal,
)
from tripcast.models.scoring import Scorer, can_score
from tripcast.models.versions import (
    VERSION_KEYS,
    open_model_store,
    build_version_intervals,
    with_kind,
    with_version_asof,
)
from tripcast.operators.records import union_by_name
from tripcast.operators.spreading import join_lookup, cross_join_models
from tripcast.schemas import FEATURE_COLUMNS
from tripcast.sources.sinks import AppendTable
from tripcast.sources.storage import Location, materialize
from tripcast.streaming.jobs import MODEL_REFRESH_SECONDS, Inputs
from tripcast.streaming.serving import ServingJob


def _overlaps(first: datetime, last: datetime) -> Column:
    """Check whether a version's validity interval overlaps ``first`` to ``last``, inclusive."""
    start = greatest("since", time_literal(first))
    return (start <= time_literal(last)) & (isnull("until") | (start < col("until")))


class ModelRollout(ServingJob):
    """Scores each trip with the highest version of every model that is live at its pick-up.

    A version goes live at the first multiple of ``reload_seconds`` at or after its upload, unless
    it cannot score. Trips that arrive before any version is live are buffered until one is.
    Predictions are appended with their features to the ``prediction_log`` table.
    """

    reads = ("pick_ups", "drop_offs", "model_store")

    def __init__(self, folder: Location, reload_seconds: float = MODEL_REFRESH_SECONDS):
        super().__init__(folder)
        self.output = AppendTable(
            folder / "prediction_log",
            "trip_id string, model string, model_version bigint, scored_at timestamp_ntz, "
            f"waited_seconds double, prediction double, {FEATURE_COLUMNS}",
        )
        # Versions that can score, with their go-live time stored as `updated_at`.
        self._live = open_model_store(folder / "live_versions")
        self._reload_micros = round(reload_seconds * MICROS_PER_SECOND)
        self._serving_from: datetime | None = None

    def needed(self, log: DataFrame) -> DataFrame:
        is_model_store = "updated_at" in log.columns
        return (
            log.withColumn("received_at", col("updated_at")) if is_model_store else log
        )

    def changes(self, inputs: Inputs) -> DataFrame:
        uploads = inputs["model_store"].select(*VERSION_KEYS, "updated_at", "payload")
        return union_by_name([super().changes(inputs), uploads])

    def take_in(self, batch: DataFrame, batch_id: int, scratch: Location) -> None:
        uploads = batch.filter(isnotnull("payload")).select(self._live.columns)
        if uploads.count():
            valid_uploads = with_kind(uploads).filter(isnotnull("kind") & can_score())
            upload_us = epoch_micros("updated_at")
            live_at = from_epoch_micros(
                upload_us + pmod(-upload_us, lit(self._reload_micros))
            )
            self._live.append(batch_id, valid_uploads.withColumn("updated_at", live_at))
        super().take_in(batch, batch_id, scratch)

    def _first_live(self) -> datetime | None:
        return self._live.read().agg(F.min("updated_at")).first()[0]

    def can_serve(self, batch: DataFrame) -> bool:
        """Return whether the first reload with a model has passed.

        Until then, further uploads may still be included in that reload.
        """
        self._serving_from = first_live = self._first_live()
        is_later = greatest("known_at", "updated_at") > time_literal(first_live)
        return (
            first_live is not None
            and not batch.filter(is_later | col("is_reminder")).isEmpty()
        )

    def serve(self, trips: DataFrame, batch_id: int, scratch: Location) -> DataFrame:
        live_versions = self._live.read()
        scored_at = greatest("asked_at", time_literal(self._serving_from))
        time_range = Observation()
        observed_trips = trips.withColumn("received_at", scored_at).observe(
            time_range,
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
        trips_to_score = materialize(observed_trips, scratch)
        requests = cross_join_models(
            trips_to_score, live_versions.select("model").distinct()
        )
        # Select versions to load from the intervals in the batch's time range to avoid a trip scan.
        intervals = materialize(
            build_version_intervals(live_versions, requests).filter(
                _overlaps(**time_range.get)
            ),
            scratch,
        )
        versioned_requests = with_version_asof(requests, intervals)
        active_versions = join_lookup(
            live_versions, intervals.select(*VERSION_KEYS).distinct(), VERSION_KEYS
        )
        return (
            Scorer(active_versions)
            .score(versioned_requests)
            .withColumnRenamed("received_at", "scored_at")
            .withColumn("waited_seconds", seconds_between("asked_at", "scored_at"))
        )

    def end_of_input(self) -> None:
        if self.has_waiting_trips():
            self.reminders.send()
            self.catch_up()

    def result(self) -> DataFrame:
        log = self.output.read()
        return log.select(
            "trip_id", *VERSION_KEYS, "scored_at", "waited_seconds", "prediction"
        )
