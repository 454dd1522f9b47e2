"""The end-to-end pipeline: concurrent inference, learning and monitoring from a cold start."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get_json_object, isnotnull, lit

from tripcast.models.payloads import create_untrained_models
from tripcast.models.versions import VERSION_KEYS, create_untrained_store
from tripcast.operators.labels import get_completed_trips
from tripcast.operators.records import union_by_name
from tripcast.operators.spreading import join_lookup
from tripcast.schemas import DROP_OFFS, PICK_UPS, TABLE_SCHEMAS, TYPED_TABLES
from tripcast.sources.sinks import AppendTable
from tripcast.sources.storage import Location
from tripcast.streaming.decoding import TopicDecoder
from tripcast.streaming.inference import Predictor, decode_trusted_predictions
from tripcast.streaming.jobs import (
    MODEL_REFRESH_SECONDS,
    Inputs,
    RunOptions,
    Service,
    ServiceChain,
)
from tripcast.streaming.learning import LearningService
from tripcast.streaming.monitoring import MonitoringService


def _split_journal_by_log(journal: DataFrame) -> dict[str, DataFrame]:
    return {table: journal.filter(col("log") == table) for table in TYPED_TABLES}


class _JournalingPredictor(Predictor):
    """Journals each batch's predictions and first-seen trip records in a single append.

    Consumers therefore see only complete batches that have been served, regardless of timing.
    """

    def __init__(
        self,
        folder: Location,
        load_store: Callable[[], DataFrame],
        reload_seconds: float,
    ):
        super().__init__(folder, load_store, reload_seconds)
        trip_ddl = "log string, pick_up_at timestamp_ntz, drop_off_at timestamp_ntz"
        self.journal = AppendTable(
            folder / "journal", f"{trip_ddl}, {TABLE_SCHEMAS['predictions']}"
        )
        # Consumers that must finish each batch before the next one is appended.
        self.awaited: tuple[Service, ...] = ()
        self._journaled_at: datetime | None = None

    def journal_time(self) -> datetime:
        """Return the time of the last journal append, falling back to the current clock time."""
        return self._journaled_at or self.clock()

    def take_in(self, batch: DataFrame, batch_id: int, scratch: Location) -> None:
        super().take_in(batch, batch_id, scratch)
        logs = {
            table: batch.filter(isnotnull(record)).select("trip_id", f"{record}.*")
            for table, record in [
                ("pick_ups", "new_pick_up"),
                ("drop_offs", "new_drop_off"),
            ]
        }
        raw_predictions = self.output.read_batch(
            batch_id if self.output.has(batch_id) else None
        )
        logs["predictions"] = decode_trusted_predictions(raw_predictions)
        entries = union_by_name(
            df.withColumn("log", lit(table)) for table, df in logs.items()
        )
        for consumer in self.awaited:
            consumer.catch_up()
        self._journaled_at = self.clock()
        self.journal.append(batch_id, entries.hint("rebalance"))


class PredictLearnLoop(ServiceChain):
    """Independent streaming queries, linked only by the logs and the model store.

    In a new folder the log is empty and the store holds the three untrained models. Each raw record
    is decoded once; learning and monitoring consume the typed journal that inference writes.

    During a replay, decoding and feature computation for a slice overlap with training and
    monitoring on the previous slice. Only scoring waits for the updated models.
    """

    reads = (PICK_UPS.raw_table, DROP_OFFS.raw_table)

    def __init__(
        self, folder: Location, refresh_seconds: float = MODEL_REFRESH_SECONDS
    ):
        super().__init__(folder)
        self.decoder = TopicDecoder(folder / "trips", (PICK_UPS, DROP_OFFS))
        self.learning = LearningService(
            folder / "learning", create_untrained_store(self.spark), refresh_seconds
        )
        self.inference = _JournalingPredictor(
            folder / "inference", self._models, refresh_seconds
        )
        self.monitoring = MonitoringService(
            folder / "monitoring", list(create_untrained_models())
        )
        self.parts = (self.decoder, self.inference, self.learning, self.monitoring)

    def _models(self) -> DataFrame:
        if self.learning in self.inference.awaited:
            self.learning.catch_up()
        return self.learning.current_store()

    def start(self, inputs: Inputs, options: RunOptions) -> None:
        inference = self.inference
        consumers = (self.learning, self.monitoring)
        inference.clock, inference.awaited = options.clock, (
            consumers if options.in_step else ()
        )
        consumer_opts = (
            replace(options, clock=inference.journal_time)
            if options.in_step
            else options
        )
        self.decoder.start(inputs, options)
        for consumer in consumers:
            consumer.start(
                _split_journal_by_log(inference.journal.follow()), consumer_opts
            )
        inference.start(self.decoder.follow(), options)

    def await_next_slice(self) -> None:
        self.decoder.catch_up()
        self.inference.catch_up()

    def stop(self) -> None:
        # Stop inference first, or it would treat a stopped consumer as having caught up.
        try:
            self.inference.stop()
        finally:
            super().stop()

    def result(self) -> DataFrame:
        """Return each prediction with its label and its model version's training sample count."""
        labels_seen = (
            get_json_object("payload", "$.samples").cast("bigint").alias("labels_seen")
        )
        versions = self.learning.store.read().select(*VERSION_KEYS, labels_seen)
        logs = _split_journal_by_log(self.inference.journal.read())
        return (
            join_lookup(
                decode_trusted_predictions(self.inference.output.read()),
                versions,
                VERSION_KEYS,
            )
            .join(
                get_completed_trips(logs["pick_ups"], logs["drop_offs"]),
                "trip_id",
                "left",
            )
            .select("trip_id", "model", "prediction", "labels_seen", "duration")
        )
