"""Base class for training jobs: idempotent per-batch training and model version publishing."""

import json
import logging
import threading
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import chain, islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripcast.functions.features import is_trainable
from tripcast.functions.times import time_literal
from tripcast.models.adaptive_tree import TreeLimits
from tripcast.models.learners import Learner, create_learner, update_learners
from tripcast.models.moments import Moments, summarize_by_model
from tripcast.models.payloads import parse_payload, create_untrained_models
from tripcast.models.versions import get_current_versions, open_model_store
from tripcast.session import cached, create_local_dataframe
from tripcast.sources.sinks import SEED_BATCH, UpsertTable, force_evaluation
from tripcast.sources.storage import Location
from tripcast.sources.tables import table_file_name
from tripcast.streaming.jobs import Every, StreamJob

logger = logging.getLogger(__name__)

# Maximum number of learners held in memory at once. Does not limit the total number of models.
MODELS_PER_GROUP = 64
_BASE_MODEL_COLUMNS = ("model", "kind", "highest_stored", "start")
_LEARNER_SCHEMA = (
    "model string, kind string, highest_stored bigint, start string, "
    "samples bigint, mean_duration double, state string, payload string"
)


def _initialize_learners(stored_models: DataFrame) -> DataFrame:
    """Build the initial learner row for each usable model from its current version."""
    max_versions = stored_models.groupBy("model").agg(
        F.max("model_version").alias("highest_stored")
    )
    base_models = (
        get_current_versions(stored_models)
        .join(max_versions, "model")
        .withColumnRenamed("payload", "start")
    )
    return base_models.selectExpr(
        *_BASE_MODEL_COLUMNS,
        "0L AS samples",
        "double(NULL) AS mean_duration",
        "string(NULL) AS state",
        "string(NULL) AS payload",
    )


class TrainingJob(StreamJob):
    """Trains each of ``stored_models`` once on its own complete samples and publishes new versions.

    Learner state is stored in a table keyed by model. Each batch upserts the learners it has
    samples for under its batch ID, so a replayed batch is not trained on twice. Versions are
    written to the ``model_store`` table in ``folder`` every ``publish_seconds`` and on shutdown.
    """

    def __init__(
        self,
        folder: Location,
        stored_models: DataFrame,
        publish_seconds: float,
        tree_limits: TreeLimits,
    ):
        super().__init__(folder)
        self.store = open_model_store(folder / table_file_name("model_store"))
        self.learners = UpsertTable(
            folder / "learners", _LEARNER_SCHEMA, ["model"], merge_every=8
        )
        self.learners.changes.seed(_initialize_learners(stored_models))
        self._tree_limits = tree_limits
        self._publishing = Every(publish_seconds)
        self._using_learners = threading.Lock()

    def restored(self, row: Row) -> Learner:
        """Restore a learner from its row, using an untrained model if the payload is incomplete."""
        untrained_model = next(
            model
            for model in create_untrained_models().values()
            if model.kind == row.kind
        )
        learner = create_learner(
            parse_payload(row.start) or untrained_model, self._tree_limits
        )
        if row.state is not None:
            learner.restore(json.loads(row.state))
        return learner

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.learners.changes.has(batch_id):
            force_evaluation(batch)
        else:
            with self._using_learners, cached(batch):
                self.learn(batch, batch_id)
        self.tick()

    def learn(self, batch: DataFrame, batch_id: int) -> None:
        trained_groups = self._taught_groups(batch.filter(is_trainable()), batch_id)
        if (first_group := next(trained_groups, None)) is not None:
            self.learners.changes.append_parts(
                batch_id, chain([first_group], trained_groups)
            )
            self.learners.merge_if_due(batch_id)

    @cached_property
    def _group_count(self) -> int:
        return 1 + self.learners.read().count() // MODELS_PER_GROUP

    def _taught_groups(self, samples: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Train the learners that have samples and yield their updated rows in bounded groups."""
        # An outer join ensures the whole batch is read even if there are no learners.
        model_summaries = summarize_by_model(samples).join(
            self.learners.read(), "model", "left"
        )
        # Partitions are fetched sequentially, with one Spark job per partition.
        summary_rows = model_summaries.coalesce(self._group_count).toLocalIterator()
        matched_rows = (row for row in summary_rows if row.kind is not None)
        while group := list(islice(matched_rows, MODELS_PER_GROUP)):
            learners = {row.model: self.restored(row) for row in group}
            moments = {
                row.model: sum(
                    map(Moments.from_summary, row.summaries), Moments.empty()
                )
                for row in group
            }
            self.teach_group(learners, samples, moments, batch_id)
            updated_rows = (self._as_row(row, learners[row.model]) for row in group)
            yield create_local_dataframe(
                self.spark, updated_rows, _LEARNER_SCHEMA
            ).coalesce(1)

    def teach_group(
        self,
        learners: Mapping[str, Learner],
        samples: DataFrame,
        moments: Mapping[str, Moments],
        batch_id: int,
    ) -> None:
        update_learners(learners, samples, moments)

    @staticmethod
    def _as_row(previous_row: Row, learner: Learner) -> tuple:
        count = learner.moments.count
        mean = learner.moments.mean_duration
        base_values = (previous_row[name] for name in _BASE_MODEL_COLUMNS)
        return (
            *base_values,
            count,
            mean,
            json.dumps(learner.state()),
            learner.model().payload(count),
        )

    def tick(self) -> None:
        with self._using_learners:
            if self._has_news() and self._publishing.due():
                self._publish()

    def stop(self) -> None:
        super().stop()
        with self._using_learners:
            if self._has_news():
                self._publish()

    def _has_news(self) -> bool:
        last_batch_id = self.learners.changes.last_batch()
        return last_batch_id != SEED_BATCH and not self.store.has(last_batch_id)

    def _publish(self) -> None:
        """Publish all trained models, deriving their versions from the last trained batch ID."""
        last_batch_id = self.learners.changes.last_batch()
        version_columns = {
            "model_version": col("highest_stored") + 1 + last_batch_id,
            "updated_at": time_literal(self.clock()),
        }
        self.store.append(
            last_batch_id,
            self.learners.read().filter("samples > 0").withColumns(version_columns),
        )
        logger.info("published the models of batch %d", last_batch_id)
