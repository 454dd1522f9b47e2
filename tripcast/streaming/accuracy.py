"""Streaming jobs that track model error as labels arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, window

from tripcast.functions.times import hour_end
from tripcast.operators.accuracy import error_totals, mean_errors, rank_models
from tripcast.schemas import COORDINATES, TYPED_TABLES
from tripcast.session import create_local_dataframe
from tripcast.sources.sinks import AppendTable, SnapshotTable
from tripcast.sources.storage import Location
from tripcast.streaming.jobs import Inputs, StreamJob, UpsertJob
from tripcast.streaming.trips import build_error_samples, get_typed_logs


class ModelPerf(UpsertJob):
    """Maintains each model's cumulative mean absolute error."""

    reads = TYPED_TABLES
    ignores = (*COORDINATES, "features")
    keys = ("model",)
    schema = "model string, samples bigint, mean_absolute_error double"

    def changes(self, inputs: Inputs) -> DataFrame:
        return mean_errors(build_error_samples(get_typed_logs(inputs)))


class WindowedModelPerf(UpsertJob):
    """Maintains each model's error over sliding windows of drop-off time, including late samples."""

    reads = TYPED_TABLES
    ignores = (*COORDINATES, "features")
    keys = ("model", "window_start")
    schema = "model string, window_start timestamp_ntz, samples bigint, mean_absolute_error double"

    def __init__(
        self,
        folder: Location,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
    ):
        super().__init__(folder)
        self.window = window("drop_off_at", window_duration, slide_duration)

    def changes(self, inputs: Inputs) -> DataFrame:
        windowed_errors = mean_errors(
            build_error_samples(get_typed_logs(inputs)), self.window
        )
        return windowed_errors.withColumn("window_start", col("window.start"))


class BestModel(StreamJob):
    """Selects the stored model with the lowest error at the end of each hour and logs each change.

    An hour is finalized once a sample from a later hour arrives. The last hour is finalized at the
    end of input.
    """

    reads = TYPED_TABLES
    ignores = (*COORDINATES, "features")

    def __init__(self, folder: Location, model_store: DataFrame):
        super().__init__(folder)
        self.competitors = model_store.select("model").distinct()
        self.totals = SnapshotTable(
            folder / "hourly_totals",
            "model string, period timestamp_ntz, samples bigint, error_sum double",
        )
        self.leaders = AppendTable(
            folder / "leaders",
            "decided_at timestamp_ntz, model string, samples bigint, mean_absolute_error double",
        )

    def changes(self, inputs: Inputs) -> DataFrame:
        return build_error_samples(get_typed_logs(inputs)).select(
            "model", "labelled_at", "absolute_error"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        totals = (
            error_totals(batch, hour_end("labelled_at"))
            .join(self.competitors, "model", "left_semi")
            .unionByName(self.totals.latest(before=batch_id))
            .groupBy("model", "period")
            .agg(
                F.sum("samples").alias("samples"), F.sum("error_sum").alias("error_sum")
            )
        )
        self.totals.replace(batch_id, totals)
        self._log_changes(include_last_hour=False)

    def end_of_input(self) -> None:
        self._log_changes(include_last_hour=True)

    def _log_changes(self, include_last_hour: bool) -> None:
        """Append the best-model changes that are newer than the last logged change."""
        hour_window = Window.orderBy("period")
        best_models = rank_models(self.totals.latest()).filter("standing = 1")
        is_change = ~col("model").eqNullSafe(lag("model").over(hour_window))
        is_finalized = lead("period").over(hour_window).isNotNull() | include_last_hour
        last_logged_at = self.leaders.read().agg(F.max("decided_at")).scalar()
        changes = (
            best_models.withColumn("is_news", is_change & is_finalized)
            .filter(
                col("is_news") & coalesce(col("period") > last_logged_at, lit(True))
            )
            .select("period", "model", "samples", "mean_absolute_error")
            .collect()
        )
        if changes:
            changes_df = create_local_dataframe(
                self.spark, changes, self.leaders.schema
            )
            self.leaders.append(self.leaders.next_batch(), changes_df.coalesce(1))

    def result(self) -> DataFrame:
        return self.leaders.read()
