"""The learning service: joins logged features with labels and trains the stored models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit

from tripcast.functions.features import is_trainable, logged_features
from tripcast.models.adaptive_tree import TreeLimits
from tripcast.models.scoring import Scorer
from tripcast.models.versions import get_current_versions
from tripcast.operators.labels import absolute_error
from tripcast.operators.records import union_by_name
from tripcast.operators.spreading import join_lookup
from tripcast.schemas import FEATURE_COLUMNS, RAW_TABLES
from tripcast.sources.sinks import SEED_BATCH, CompactingTable
from tripcast.sources.storage import Location
from tripcast.streaming.jobs import MODEL_REFRESH_SECONDS, Inputs
from tripcast.streaming.training import TrainingJob
from tripcast.streaming.trips import (
    get_decoded_logs,
    track_prediction_updates,
    is_newly_complete,
    trip_duration,
)

# Maximum number of models with their own column in a trip's state. More models are still supported.
MAX_PIVOTED_MODELS = 8


class LearningService(TrainingJob):
    """Joins logged features from the raw topics with durations, and trains the stored models.

    Each model resumes from its current version in ``initial_store``, which the service copies.
    Features wait indefinitely for their label. Samples of unknown models are counted and skipped.
    """

    reads = RAW_TABLES

    def __init__(
        self,
        folder: Location,
        initial_store: DataFrame,
        publish_seconds: float = MODEL_REFRESH_SECONDS,
        tree_limits: TreeLimits = TreeLimits(),
    ):
        super().__init__(folder, initial_store, publish_seconds, tree_limits)
        self.queue = CompactingTable(
            folder / "queue",
            f"trip_id string, model string, {FEATURE_COLUMNS}, duration double, is_entry boolean",
        )
        self.store.seed(initial_store)

    def current_store(self) -> DataFrame:
        """Return the versions that may be current: the seed batch and the last published batch."""
        batch_ids = {SEED_BATCH, self.store.last_batch()}
        return union_by_name(map(self.store.read_batch, batch_ids))

    def changes(self, inputs: Inputs) -> DataFrame:
        """Emit a row when a sample is enqueued, and another if its pick-up arrives afterwards."""
        is_entry = is_newly_complete("drop_off", "logged")
        model_names = (
            self.learners.changes.read_batch(SEED_BATCH).select("model").dropna()
        )
        pivoted_models = [
            row.model for row in model_names.orderBy("model").take(MAX_PIVOTED_MODELS)
        ]
        updates = track_prediction_updates(
            get_decoded_logs(inputs), "features", usual_models=pivoted_models
        )
        return updates.filter(
            is_entry | is_newly_complete("pick_up", "drop_off", "logged")
        ).select(
            "trip_id",
            "logged.model",
            *logged_features("logged.features"),
            "drop_off.drop_off_at",
            trip_duration(),
            is_entry.alias("is_entry"),
        )

    def learn(self, batch: DataFrame, batch_id: int) -> None:
        self.queue.append(batch_id, batch)
        super().learn(batch, batch_id)

    def result(self) -> DataFrame:
        """Return each model's learned and skipped counts and its last published version's error."""
        training_stats = self.learners.read().select(
            "model",
            lit(True).alias("is_known"),
            col("samples").alias("samples_learned"),
            "mean_duration",
        )
        scorer = Scorer(get_current_versions(self.current_store()))
        published_models = training_stats.join(scorer.versions(), "model")
        queue = self.queue.read()
        errors = (
            scorer.score(
                join_lookup(queue.filter(is_trainable()), published_models, ["model"])
            )
            .groupBy("model")
            .agg(
                F.max("model_version").alias("published_version"),
                avg(absolute_error()).alias("fit_error"),
                avg(F.abs(col("duration") - col("mean_duration"))).alias(
                    "baseline_error"
                ),
            )
        )
        entry_counts = queue.groupBy("model").agg(count_if("is_entry").alias("entries"))
        return (
            entry_counts.join(
                training_stats.join(errors, "model", "left"), "model", "full"
            )
            .fillna({"is_known": False, "samples_learned": 0, "entries": 0})
            .select(
                "model",
                "is_known",
                "samples_learned",
                (col("entries") - col("samples_learned")).alias("samples_skipped"),
                "mean_duration",
                *errors.columns[1:],
            )
        )
