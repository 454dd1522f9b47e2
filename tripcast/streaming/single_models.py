"""Jobs that train one of the three models from scratch and expose its internal state."""

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tripcast.functions.features import is_trainable
from tripcast.functions.times import from_epoch_micros
from tripcast.models.adaptive_tree import TreeLimits
from tripcast.models.learners import Learner
from tripcast.models.moments import Moments
from tripcast.models.versions import create_untrained_store
from tripcast.schemas import (
    COORDINATES,
    DECISION_TREE,
    FEATURE_TYPES,
    FEATURES,
    LINEAR_REGRESSION,
    NEAREST_NEIGHBORS,
    TYPED_TABLES,
)
from tripcast.session import run_concurrently, create_local_dataframe
from tripcast.sources.sinks import BATCH_ID, AppendTable
from tripcast.sources.storage import Location
from tripcast.streaming.jobs import MODEL_REFRESH_SECONDS, Inputs
from tripcast.streaming.training import TrainingJob
from tripcast.streaming.trips import build_labelled_samples, get_typed_logs


class _SingleModelJob(TrainingJob):
    """Consumes the typed logs, filtering predictions to its own ``model``."""

    reads = TYPED_TABLES
    ignores = (*COORDINATES, "passenger_count", "prediction")
    model: str

    def __init__(
        self,
        folder: Location,
        publish_seconds: float = MODEL_REFRESH_SECONDS,
        tree_limits: TreeLimits = TreeLimits(),
    ):
        initial_store = create_untrained_store(folder.spark).filter(
            col("model") == self.model
        )
        super().__init__(folder, initial_store, publish_seconds, tree_limits)

    def learner(self) -> Learner:
        return self.restored(self.learners.read().first())

    def needed(self, log: DataFrame) -> DataFrame:
        filtered_log = (
            log.filter(col("model") == self.model) if "model" in log.columns else log
        )
        return super().needed(filtered_log)

    def changes(self, inputs: Inputs) -> DataFrame:
        return build_labelled_samples(get_typed_logs(inputs), self.model).filter(
            is_trainable()
        )


class OnlineLinear(_SingleModelJob):
    """Incrementally updates the scaler and the linear model in a single pass over the samples."""

    model = LINEAR_REGRESSION

    def result(self) -> DataFrame:
        """Return each term's weight, mean and standard deviation; empty before the first sample."""
        learner = self.learner()
        fitted = learner.model()
        count = learner.moments.count
        stats = (
            array.tolist()
            for array in (fitted.weights, fitted.scaler.mean, fitted.scaler.sd)
        )
        terms = [("intercept", fitted.intercept, None, None), *zip(FEATURES, *stats)]
        return create_local_dataframe(
            self.spark,
            [(*term, count) for term in terms if count],
            "term string, weight double, mean_value double, sd_value double, samples bigint",
        )


class OnlineNeighbors(_SingleModelJob):
    """Maintains the nearest-neighbour model's window of most recently completed labelled trips."""

    model = NEAREST_NEIGHBORS

    def result(self) -> DataFrame:
        """Return the samples in the window; the latest drop-off has ``recency`` 1."""
        newest_first = reversed(self.learner().window)
        samples = create_local_dataframe(
            self.spark,
            [(recency, *entry) for recency, entry in enumerate(newest_first, 1)],
            "recency int, drop_off_micros bigint, trip_id string, features array<double>, "
            "duration double",
        )
        features = [
            col("features")[index].cast(data_type).alias(name)
            for index, (name, data_type) in enumerate(FEATURE_TYPES.items())
        ]
        drop_off_at = from_epoch_micros("drop_off_micros").alias("drop_off_at")
        return samples.select("trip_id", "recency", drop_off_at, *features, "duration")


class OnlineTree(_SingleModelJob):
    """Trains the adaptive tree and records its prequential (test-then-train) error per batch."""

    model = DECISION_TREE

    @cached_property
    def curve(self) -> AppendTable:
        return AppendTable(
            self.folder / "curve",
            "learned_at timestamp_ntz, samples bigint, error_before double, baseline_error double, "
            "leaves int, depth int, branches_challenged int, branches_replaced int",
        )

    def teach_group(
        self,
        learners: Mapping[str, Learner],
        samples: DataFrame,
        moments: Mapping[str, Moments],
        batch_id: int,
    ) -> None:
        running_mean = learners[self.model].moments.mean_duration or 0.0
        baseline_df = samples.agg(avg(F.abs(col("duration") - running_mean)))
        train_tree = partial(super().teach_group, learners, samples, moments, batch_id)
        (baseline_mae,), _ = run_concurrently(
            self.spark, [baseline_df.first, train_tree]
        )
        tree = learners[self.model].tree
        count = int(tree.last_errors.count)
        error_metrics = (count, tree.last_errors.absolute / count, baseline_mae)
        row = (self.clock(), *error_metrics, *tree.shape(), tree.replaced)
        self.curve.append(
            batch_id, create_local_dataframe(self.spark, [row], self.curve.schema)
        )

    def result(self) -> DataFrame:
        """Return one row per batch: tree error, running-mean baseline error and tree shape."""
        return self.curve.history().select(BATCH_ID, *self.curve.columns)
