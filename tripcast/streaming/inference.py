"""Inference service that logs one prediction per new trip and stored model."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, isnull, lit, struct, when
from pyspark.sql.types import StructType

from tripcast.functions.columns import pushdown_barrier
from tripcast.functions.features import logged_features
from tripcast.models.catch_up import build_prediction_rows
from tripcast.models.scoring import Scorer
from tripcast.models.versions import get_current_versions
from tripcast.operators.encoding import encode, get_end_offsets, assign_offsets
from tripcast.operators.records import union_by_name
from tripcast.schemas import (
    ARRIVAL,
    ARRIVAL_COLUMNS,
    DROP_OFFS,
    FEATURE_COLUMNS,
    FEATURES,
    PICK_UPS,
    PREDICTIONS,
    TOPIC_PARTITIONS,
    TOPIC_RECORD_SCHEMA,
)
from tripcast.session import cached
from tripcast.sources.sinks import AppendTable, JsonStateStore
from tripcast.sources.storage import Location
from tripcast.sources.tables import table_file_name
from tripcast.streaming.decoding import TopicDecoder
from tripcast.streaming.history import get_max_batch_bytes
from tripcast.streaming.jobs import (
    MODEL_REFRESH_SECONDS,
    Every,
    Inputs,
    RunOptions,
    ServiceChain,
)
from tripcast.streaming.serving import ServingJob

# Stored with each record, like message headers, since a key cannot be split if its trip id has a '#'.
HEADERS = ("trip_id", "model", "model_version")
# The record value is also stored in typed columns so internal readers can skip JSON parsing.
_VALUE_COLUMNS = f"features struct<{FEATURE_COLUMNS}>, prediction double"


def decode_trusted_predictions(records: DataFrame) -> DataFrame:
    """Decode predictor output into typed rows, skipping the validation that external records need."""
    parsed = from_json(col("record_value").cast("string"), _VALUE_COLUMNS)
    # The prediction is null only in files written without the typed columns.
    value = when(isnull("prediction"), parsed).otherwise(
        struct("features", "prediction")
    )
    return records.withColumn("value", value).select(*HEADERS, "value.*", *ARRIVAL)


class Predictor(ServingJob):
    """Scores each new trip with every current model and logs ``prediction_topic`` records.

    ``load_store`` returns the current model store. It is called every ``reload_seconds``, and on
    every batch while no model can score. ``external_log`` holds predictions from other producers.
    """

    def __init__(
        self,
        folder: Location,
        load_store: Callable[[], DataFrame],
        reload_seconds: float,
        external_log: AppendTable | None = None,
    ):
        super().__init__(folder)
        self.output = AppendTable(
            folder / table_file_name(PREDICTIONS.raw_table),
            f"{TOPIC_RECORD_SCHEMA}, trip_id string, model string, model_version bigint, {_VALUE_COLUMNS}",
        )
        self._foreign_log = external_log
        self._offsets = JsonStateStore(folder / "end_offsets")
        self._load_store = load_store
        self._reload = Every(reload_seconds)
        self._retry = Every(reload_seconds)
        self._scorer: Scorer | None = None

    def can_serve(self, batch: DataFrame) -> bool:
        if self._reload.due() or self._scorer is None or self._scorer.is_empty:
            # Scorer reads the versions twice (to size, then load), so cache to parse the store once.
            cores = self.spark.sparkContext.defaultParallelism
            with cached(
                get_current_versions(self._load_store()).coalesce(cores)
            ) as current_versions:
                previous_scorer, self._scorer = self._scorer, Scorer(current_versions)
            if previous_scorer is not None:
                previous_scorer.release()
        return not self._scorer.is_empty

    def still_wanted(self, pending_trips: DataFrame) -> DataFrame:
        if self._foreign_log is None:
            return pending_trips
        predicted_trip_ids = self._foreign_log.read().select("trip_id").distinct()
        return pending_trips.join(predicted_trip_ids, "trip_id", "left_anti")

    def _end_offsets(self, before: int) -> list[int]:
        return self._offsets.load(before) or [0] * TOPIC_PARTITIONS

    def serve(self, trips: DataFrame, batch_id: int, scratch: Location) -> DataFrame:
        end_offsets = self._end_offsets(batch_id)
        # Sorting samples the trips before shuffling, so cache to avoid computing the features twice.
        with cached(trips.select("trip_id", *FEATURES)) as trip_features:
            trips_with_offsets = assign_offsets(
                trip_features, end_offsets, scratch, self._scorer.fan_out
            )
        predictions = build_prediction_rows(
            trips_with_offsets, self._scorer, self.clock()
        )
        # Encoding filters on the prediction. Block predicate pushdown so the models run only once.
        predictions = predictions.select(
            *predictions.drop("prediction").columns, pushdown_barrier(col("prediction"))
        )
        records = encode(PREDICTIONS, predictions, *HEADERS, "features", "prediction")
        return records.withColumn("features", struct(*logged_features()))

    def take_in(self, batch: DataFrame, batch_id: int, scratch: Location) -> None:
        super().take_in(batch, batch_id, scratch)
        if self.output.has(batch_id):
            end_offsets = get_end_offsets(self.output.read_batch(batch_id))
            self._offsets.save(
                batch_id, list(map(max, self._end_offsets(batch_id), end_offsets))
            )

    def tick(self) -> None:
        if self._retry.due() and self.has_waiting_trips():
            self.reminders.send()

    def catch_up(self) -> None:
        super().catch_up()
        if self.has_waiting_trips():
            self.reminders.send()
            super().catch_up()


class _PredictionLogBootstrap(TopicDecoder):
    """Fully validates a prediction log but emits only its trip ids, deduplicated per batch."""

    def __init__(self, folder: Location):
        super().__init__(
            folder, (PREDICTIONS,), ("model", "features", "prediction", *ARRIVAL)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Invalid records retain their raw bytes and offsets, so only exact duplicates are dropped.
        super().process(batch.distinct(), batch_id)

    def follow(self, **options: str | int) -> Inputs:
        """Stream the predicted trip ids as a typed log with null arrival columns."""
        arrival_schema = StructType.fromDDL(ARRIVAL_COLUMNS)
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in arrival_schema
        }
        return {
            table: log.withColumns(null_columns)
            for table, log in super().follow(**options).items()
        }


class InferenceService(ServiceChain):
    """Computes features for each new pick-up and logs a prediction from every current model.

    At startup, the existing prediction log is read in full, in bounded batches, before the first
    pick-up, and its trips are skipped. No trip is scored twice. A trip that arrives before any
    model can score keeps its features and is scored once a model is uploaded.
    """

    def __init__(
        self,
        folder: Location,
        load_store: Callable[[], DataFrame],
        reload_seconds: float = MODEL_REFRESH_SECONDS,
        has_existing_log: bool = True,
    ):
        super().__init__(folder)
        self._trips = TopicDecoder(folder / "trips", (PICK_UPS, DROP_OFFS))
        self._log = _PredictionLogBootstrap(folder / "earlier_log")
        self.predictor = Predictor(
            folder, load_store, reload_seconds, self._log.decoded
        )
        self.reads_first = (PREDICTIONS.raw_table,) if has_existing_log else ()
        self.reads = (PICK_UPS.raw_table, DROP_OFFS.raw_table, *self.reads_first)
        self.parts = (
            *([self._log] if has_existing_log else []),
            self._trips,
            self.predictor,
        )

    def start(self, inputs: Inputs, options: RunOptions) -> None:
        log_streams = self._log.follow(
            maxBytesPerTrigger=get_max_batch_bytes(self.spark)
        )
        self.predictor.start({**self._trips.follow(), **log_streams}, options)
        if self.reads_first:
            self._log.start(inputs, options)
            self._log.catch_up()
            self.predictor.catch_up()
        self._trips.start(inputs, options)

    def quarantined(self) -> DataFrame:
        """Return all topics' deduplicated invalid records, with raw bytes and rejection reason."""
        return union_by_name(
            decoder.quarantine.read() for decoder in (self._trips, self._log)
        )

    def result(self) -> DataFrame:
        predictions = decode_trusted_predictions(self.predictor.output.read())
        return predictions.select("trip_id", "model", "features.*", "prediction")
