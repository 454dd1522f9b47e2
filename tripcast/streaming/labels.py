"""Streaming log-and-wait label joins, with unbounded or bounded state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_seconds,
    when,
)

from tripcast.functions.features import logged_features
from tripcast.functions.times import (
    SECONDS_PER_HOUR,
    epoch_micros,
    plus_seconds,
    time_literal,
)
from tripcast.operators.records import union_by_name
from tripcast.schemas import (
    ARRIVAL,
    ARRIVAL_COLUMNS,
    COORDINATES,
    DROP_OFFS,
    FEATURE_COLUMNS,
    PICK_UPS,
    PREDICTIONS,
    RAW_TABLES,
    RECORD_ID,
    TYPED_TABLES,
    Topic,
)
from tripcast.session import cached
from tripcast.sources.sinks import BATCH_ID, SnapshotTable
from tripcast.sources.storage import Location
from tripcast.sources.tables import TripLogs
from tripcast.streaming.jobs import AppendJob, Inputs, TriggerStream
from tripcast.streaming.trips import (
    get_decoded_logs,
    arrival_ordered_record,
    track_trip_updates,
    is_newly_complete,
    build_labelled_samples,
    trip_duration,
    get_typed_logs,
)


class LearningQueue(AppendJob):
    """Emits each labelled sample once, as soon as its three raw records have all arrived."""

    reads = RAW_TABLES
    schema = (
        f"trip_id string, model string, {FEATURE_COLUMNS}, duration double, "
        "labelled_at timestamp_ntz"
    )

    def changes(self, inputs: Inputs) -> DataFrame:
        return build_labelled_samples(get_decoded_logs(inputs))


class BoundedLearningQueue(AppendJob):
    """Log-and-wait label join that evicts old trips to keep its state bounded.

    A pick-up or drop-off received more than ``lateness_seconds`` after its event time is emitted as
    ``too_late``. A prediction, whose event time is its arrival time, is ``labelled`` if its trip's
    three events lie within ``span_seconds`` of each other. It is ``unlabelled`` once log time has
    passed the deadline for such a match. Every outcome is final once written. Resent records are
    deduplicated against the output for ``resend_seconds`` after that.

    State is keyed by trip and sliding event-time window, and Spark evicts windows older than the
    watermark. Windows are two spans long and slide by one span, so one of them contains all of a
    trip's events with the earliest in its first half. As long as each log is read in arrival
    order, the watermark drops no records other than those already marked ``too_late``.
    """

    reads = TYPED_TABLES
    ignores = COORDINATES
    schema = (
        f"outcome string, topic string, trip_id string, model string, {ARRIVAL_COLUMNS}, "
        f"{FEATURE_COLUMNS}, duration double, decided_at timestamp_ntz"
    )

    def __init__(
        self,
        folder: Location,
        span_seconds: int = 3 * SECONDS_PER_HOUR,
        lateness_seconds: int = SECONDS_PER_HOUR,
        resend_seconds: int = 30 * 24 * SECONDS_PER_HOUR,
    ):
        super().__init__(folder)
        self.span = span_seconds
        self.lateness = lateness_seconds
        self.resend = resend_seconds
        self._undecided = SnapshotTable(folder / "undecided", self.schema)
        self._end_marks = TriggerStream(folder)

    def _is_late(self, time_col: str) -> Column:
        return plus_seconds(least(time_col, "received_at"), self.lateness) < col(
            "received_at"
        )

    def _windowed(self, log: DataFrame, time_col: str) -> DataFrame:
        """Watermark a log's on-time records and assign them to sliding windows.

        Null or future event times fall back to ``received_at`` so they cannot skew the watermark.
        """
        event_at = timestamp_micros(epoch_micros(least(time_col, "received_at")))
        window = F.window(
            "event_at", f"{2 * self.span} seconds", f"{self.span} seconds"
        )
        return (
            log.filter(~self._is_late(time_col))
            .withColumn("event_at", event_at)
            .withWatermark("event_at", f"{self.lateness} seconds")
            .withColumns({"window": window, "event_second": unix_seconds("event_at")})
        )

    def _followed(self, logs: TripLogs) -> DataFrame:
        """Return one row per updated trip, window and model, with its deduplicated records."""

        def prepare_log(
            log: DataFrame, time_col: str, *columns: str
        ) -> tuple[DataFrame, Column]:
            return self._windowed(log, time_col), arrival_ordered_record(
                "event_second", *columns
            )

        trips = track_trip_updates(
            {
                "pick_up": prepare_log(logs.pick_ups, "pick_up_at", "pick_up_at"),
                "drop_off": prepare_log(logs.drop_offs, "drop_off_at", "drop_off_at"),
            },
            predictions=prepare_log(
                logs.predictions, "received_at", "model", "features"
            ),
            keys=["trip_id", "window"],
        )
        return trips.withColumn("logged", explode("predictions"))

    def _outcomes(self, trip_updates: DataFrame) -> DataFrame:
        """Emit a provisional ``unlabelled`` row per new prediction, and ``labelled`` on a match.

        Each outcome comes from only one of the overlapping windows.
        """
        records = ["pick_up", "drop_off", "logged"]
        time_cols = [f"{record}.event_second" for record in records]
        is_complete = is_newly_complete(*records) & trip_duration().isNotNull()
        is_complete &= greatest(*time_cols) - least(*time_cols) <= self.span
        midpoint = unix_seconds("window.start") + self.span
        outcome = when(
            is_complete, when(least(*time_cols) < midpoint, "labelled")
        ).when(
            is_newly_complete("logged") & (col("logged.event_second") < midpoint),
            "unlabelled",
        )
        labelled_at = greatest(*(f"{record}.received_at" for record in records))
        deadline = plus_seconds("logged.received_at", self.span + self.lateness + 1)
        return trip_updates.select(
            outcome.alias("outcome"),
            lit(PREDICTIONS.name).alias("topic"),
            "trip_id",
            *(f"logged.{name}" for name in ("model", *ARRIVAL)),
            *logged_features("logged.features"),
            when(is_complete, trip_duration()).alias("duration"),
            when(is_complete, labelled_at).otherwise(deadline).alias("decided_at"),
        ).filter(isnotnull("outcome"))

    def _set_aside(self, topic: Topic, log: DataFrame, time_col: str) -> DataFrame:
        outcome_columns = {"outcome": lit("too_late"), "topic": lit(topic.name)}
        late_records = log.filter(self._is_late(time_col)).select("trip_id", *ARRIVAL)
        return late_records.withColumns(
            {**outcome_columns, "decided_at": col("received_at")}
        )

    def changes(self, inputs: Inputs) -> DataFrame:
        logs = get_typed_logs(inputs)
        outcomes = [
            self._outcomes(self._followed(logs)),
            self._set_aside(PICK_UPS, logs.pick_ups, "pick_up_at"),
            self._set_aside(DROP_OFFS, logs.drop_offs, "drop_off_at"),
        ]
        return self._end_marks.added_to(union_by_name(outcomes))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_late = col("outcome") == "too_late"
        late_record_id = when(is_late, struct(*RECORD_ID)).alias("record")
        dedup_key = struct("topic", "trip_id", "model", late_record_id).alias("subject")
        earliest = F.min(struct("decided_at", *self.output.columns[:-1])).alias(
            "soonest"
        )
        with cached(
            union_by_name([batch, self._undecided.latest(before=batch_id)])
        ) as candidates:
            oldest, now, has_ended = candidates.agg(
                F.min("received_at"), F.max("received_at"), count("is_reminder") > 0
            ).first()
            is_recent = col("decided_at") >= plus_seconds(
                time_literal(oldest), -self.resend
            )
            recent_output = self.output.history().filter(
                (col(BATCH_ID) < batch_id) & is_recent
            )
            outcomes = (
                candidates.filter(isnotnull("outcome"))
                .groupBy(dedup_key)
                .agg(earliest)
                .join(recent_output.select(dedup_key), "subject", "left_anti")
                .select("soonest.*")
            )
            is_expired = (col("decided_at") < time_literal(now)) | has_ended
            is_final = (col("outcome") != "unlabelled") | is_expired
            self.output.append(batch_id, outcomes.filter(is_final))
            self._undecided.replace(batch_id, outcomes.filter(~is_final))

    def end_of_input(self) -> None:
        self._end_marks.send()
        self.catch_up()
