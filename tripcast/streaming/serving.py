"""Shared serving logic: point-in-time features as of pick-up, and buffering of pending trips."""

from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
)

from tripcast.functions.features import feature_columns, speed
from tripcast.operators.features import with_pick_up_hour
from tripcast.operators.records import union_by_name
from tripcast.operators.running import with_prior_totals
from tripcast.schemas import FEATURE_COLUMNS
from tripcast.session import cached
from tripcast.sources.sinks import BATCH_ID, AppendTable, JsonStateStore
from tripcast.sources.storage import Location, scratch_folder
from tripcast.streaming.features import HOURS_PER_DAY, track_trip_features
from tripcast.streaming.jobs import Inputs, TriggerStream, StreamJob
from tripcast.streaming.trips import any_new, is_newly_complete

_FEATURE_INPUT_COLUMNS = (
    "trip_id",
    "asked_at",
    "pick_up_at",
    "passenger_count",
    "l1_distance",
)


@dataclass
class _ServingState:
    """State carried between micro-batches."""

    speed_counts: list[int] = field(default_factory=lambda: [0] * HOURS_PER_DAY)
    speed_sums: list[float] = field(default_factory=lambda: [0.0] * HOURS_PER_DAY)
    # ID of the earliest batch with unserved trips, if any.
    waiting_since: int | None = None

    def add_speeds(self, hourly_stats: list[Row]) -> None:
        for row in hourly_stats:
            if row.speeds:
                self.speed_counts[row.pick_up_hour] += row.speeds
                self.speed_sums[row.pick_up_hour] += row.speed_sum


def _collect_hourly_stats(batch: DataFrame) -> list[Row]:
    """Collect batch statistics per pick-up hour: at most 25 rows, including one for null hours."""
    hourly_stats = batch.groupBy("pick_up_hour").agg(
        F.count("speed").alias("speeds"),
        F.sum("speed").alias("speed_sum"),
        count_if("is_wanted").alias("wanted"),
    )
    return hourly_stats.collect()


def _features(batch: DataFrame, state: _ServingState, scratch: Location) -> DataFrame:
    """Compute features for the trips in the batch that need predictions."""
    trips = with_prior_totals(
        batch,
        key="pick_up_hour",
        value=col("speed"),
        known_at=col("known_at"),
        asked_at=col("asked_at"),
        keep=_FEATURE_INPUT_COLUMNS,
        asks=col("is_wanted"),
        scratch=scratch,
    )
    hour = col("pick_up_hour")
    total = get(lit(state.speed_sums), hour) + col("known_sum")
    count = get(lit(state.speed_counts), hour) + col("known_count")
    return trips.select(
        "trip_id", "asked_at", *feature_columns(try_divide(total, count))
    )


class ServingJob(StreamJob):
    """Computes features for each new pick-up and serves it exactly once.

    A trip's hourly speed comes from the trips whose two records were received before its pick-up,
    in earlier batches or in its own, so features do not depend on batch size. While the job cannot
    serve, trips are buffered with their features, then flushed with the first batch it can serve.
    """

    output: AppendTable

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.reminders = TriggerStream(folder)
        self._waiting = AppendTable(
            folder / "waiting",
            f"trip_id string, asked_at timestamp_ntz, {FEATURE_COLUMNS}",
        )
        self._progress = JsonStateStore(folder / "progress")

    def changes(self, inputs: Inputs) -> DataFrame:
        """Return trips with a new record: those to score and those whose ``speed`` became known."""
        predictions = inputs.get("predictions")
        trips = track_trip_features(
            inputs["pick_ups"], inputs["drop_offs"], predictions
        )
        should_score = is_newly_complete("pick_up") & (
            predictions is None or isnull("predicted")
        )
        updates = with_pick_up_hour(
            trips.filter(any_new("pick_up", "drop_off"))
        ).withColumns(
            {
                "is_wanted": should_score,
                "asked_at": col("pick_up.received_at"),
                "speed": when(is_newly_complete("pick_up", "drop_off"), speed()),
                "known_at": greatest("pick_up.received_at", "drop_off.received_at"),
                "new_pick_up": when(is_newly_complete("pick_up"), col("pick_up")),
                "new_drop_off": when(is_newly_complete("drop_off"), col("drop_off")),
            }
        )
        return self.reminders.added_to(updates.drop("pick_up", "drop_off", "predicted"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch), scratch_folder(self.spark) as scratch:
            self.take_in(batch, batch_id, scratch)

    def take_in(self, batch: DataFrame, batch_id: int, scratch: Location) -> None:
        state = _ServingState(**(self._progress.load(before=batch_id) or {}))
        hourly_stats = _collect_hourly_stats(batch)
        has_new_trips = any(row.wanted for row in hourly_stats)
        waiting_since = state.waiting_since
        if (has_new_trips or waiting_since is not None) and not self.output.has(
            batch_id
        ):
            trips = [_features(batch, state, scratch)] if has_new_trips else []
            if self.can_serve(batch):
                if waiting_since is not None:
                    trips.append(
                        self.still_wanted(self._held(waiting_since, batch_id - 1))
                    )
                self.output.append(
                    batch_id, self.serve(union_by_name(trips), batch_id, scratch)
                )
            elif has_new_trips:
                self._waiting.append(batch_id, union_by_name(trips))
                state.waiting_since = (
                    batch_id if waiting_since is None else waiting_since
                )
        if self.output.has(batch_id):
            state.waiting_since = None
        state.add_speeds(hourly_stats)
        self._progress.save(batch_id, asdict(state))

    def _held(self, first_batch: int, last_batch: int) -> DataFrame:
        in_batch_range = col(BATCH_ID).between(first_batch, last_batch)
        return self._waiting.history().filter(in_batch_range).drop(BATCH_ID)

    def has_waiting_trips(self) -> bool:
        return _ServingState(**(self._progress.load() or {})).waiting_since is not None

    def can_serve(self, batch: DataFrame) -> bool:
        """Return whether the models are ready to serve the given batch."""
        raise NotImplementedError

    def still_wanted(self, buffered_trips: DataFrame) -> DataFrame:
        """Return the buffered trips that still need predictions."""
        return buffered_trips

    def serve(self, trips: DataFrame, batch_id: int, scratch: Location) -> DataFrame:
        """Return the ``output`` rows for trips with ``asked_at`` and the six feature columns."""
        raise NotImplementedError
