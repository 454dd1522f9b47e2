"""Online learners that incrementally update a bounded state from micro-batches.

Spark reduces each batch to a summary (moments, latest samples or per-leaf histograms), and only
that summary is merged into the state. State is plain JSON, so a job can checkpoint it per batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import starmap
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, array_position, col, desc, lit, row_number

from tripcast.functions.features import features_as_doubles
from tripcast.functions.times import epoch_micros
from tripcast.models.adaptive_tree import AdaptiveTree, TreeLimits
from tripcast.models.moments import Moments
from tripcast.models.payloads import (
    MAX_POINTS,
    NUM_FEATURES,
    LinearModel,
    Model,
    NeighborModel,
    TreeModel,
)
from tripcast.session import run_concurrently

# Weight of a stored linear model, in samples. Payloads have no sufficient statistics to restore.
PRIOR_SAMPLES = 100
# Standardized points are published with this many decimal places to keep payloads small.
POINT_DECIMALS = 4


class Learner:
    """Base learner. Tracks the training samples' ``moments``, which also define the scaler."""

    def __init__(self):
        self.moments = Moments.empty()

    @staticmethod
    def scan(learners: Sequence[Learner], samples: DataFrame) -> None:
        """Update state other than the moments. The ``learner`` column indexes into ``learners``."""

    def model(self) -> Model:
        raise NotImplementedError

    def state(self) -> dict:
        return {"moments": self.moments.to_summary()}

    def restore(self, state: dict) -> None:
        self.moments = Moments.from_summary(state["moments"])


class LinearLearner(Learner):
    """Fits an exact ridge regression on all samples so far, regardless of batch boundaries."""

    def __init__(self, start: LinearModel):
        super().__init__()
        is_trained = start.intercept or start.weights.any()
        self.prior = self._as_samples(start) if is_trained else Moments.empty()

    @staticmethod
    def _as_samples(model: LinearModel) -> Moments:
        """Return the moments of pseudo-samples that fit the model exactly and match its scaler."""
        loadings = np.vstack([np.diag(model.scaler.sd), model.weights])
        mean = np.append(model.scaler.mean, model.intercept)
        return Moments(
            PRIOR_SAMPLES, mean, PRIOR_SAMPLES * loadings @ loadings.T, mean, mean
        )

    def model(self) -> LinearModel:
        return (self.prior + self.moments).ridge()


class WindowEntry(NamedTuple):
    """A sample in the sliding window. Entries sort by ascending drop-off time."""

    drop_off_micros: int
    trip_id: str
    features: list[float]
    duration: float


class NeighborLearner(Learner):
    """Keeps a sliding window of the latest completed trips. Stored points are evicted first."""

    def __init__(self, start: NeighborModel):
        super().__init__()
        self.start = start
        features = start.points * start.scaler.sd + start.scaler.mean
        stored = enumerate(
            zip(features.tolist(), start.durations.tolist()), np.iinfo(np.int64).min
        )
        self.window = [
            WindowEntry(sentinel_ts, "", *sample) for sentinel_ts, sample in stored
        ]

    @staticmethod
    def scan(learners: Sequence[NeighborLearner], samples: DataFrame) -> None:
        # Spark applies the row limit within each partition before the shuffle.
        recency_window = Window.partitionBy("learner").orderBy(
            desc("drop_off_at"), desc("trip_id")
        )
        ranked = samples.withColumn("recency", row_number().over(recency_window))
        entry_cols = [
            epoch_micros("drop_off_at"),
            "trip_id",
            array(*features_as_doubles()),
            "duration",
        ]
        latest = ranked.filter(col("recency") <= MAX_POINTS).select(
            "learner", *entry_cols
        )
        for learner_idx, *fields in latest.collect():
            learners[learner_idx].window.append(WindowEntry(*fields))
        for learner in learners:
            learner.window = sorted(learner.window)[-MAX_POINTS:]

    def model(self) -> NeighborModel:
        # Keep the stored scaler until there are enough new samples to fit a reliable one.
        is_warming_up = self.moments.count < min(len(self.start.points), PRIOR_SAMPLES)
        scaler = self.start.scaler if is_warming_up else self.moments.scaler()
        # Sort so that distance ties are broken by the lowest trip ID.
        entries = sorted(self.window, key=lambda entry: entry.trip_id)
        points = scaler.standardize(
            np.reshape([entry.features for entry in entries], (-1, NUM_FEATURES))
        )
        durations = [entry.duration for entry in entries]
        return NeighborModel(
            scaler, self.start.k, points.round(POINT_DECIMALS), durations
        )

    def state(self) -> dict:
        return {**super().state(), "window": self.window}

    def restore(self, state: dict) -> None:
        super().restore(state)
        self.window = list(starmap(WindowEntry, state["window"]))


class TreeLearner(Learner):
    """Grows the stored tree incrementally and replaces subtrees on concept drift."""

    def __init__(self, start: TreeModel, limits: TreeLimits):
        super().__init__()
        self.tree = AdaptiveTree.continuing(start, limits)

    @staticmethod
    def scan(learners: Sequence[TreeLearner], samples: DataFrame) -> None:
        AdaptiveTree.learn_together([learner.tree for learner in learners], samples)

    def model(self) -> TreeModel:
        return TreeModel.from_unscaled(self.moments.scaler(), self.tree.nodes())

    def state(self) -> dict:
        return {**super().state(), "tree": self.tree.state()}

    def restore(self, state: dict) -> None:
        super().restore(state)
        self.tree = AdaptiveTree.from_state(state["tree"], self.tree.limits)


def create_learner(start: Model, tree_limits: TreeLimits = TreeLimits()) -> Learner:
    """Create a learner for the model's type, warm-started from ``start``."""
    factories = {
        LinearModel.kind: LinearLearner,
        TreeModel.kind: partial(TreeLearner, limits=tree_limits),
        NeighborModel.kind: NeighborLearner,
    }
    return factories[start.kind](start)


def update_learners(
    learners: Mapping[str, Learner], samples: DataFrame, moments: Mapping[str, Moments]
) -> None:
    """Update each learner with the complete samples for its ``model`` and their given moments.

    Learners of the same type share passes over the samples.
    """
    names_by_type: dict[type[Learner], list[str]] = {}
    for name, learner in learners.items():
        learner.moments += moments[name]
        names_by_type.setdefault(type(learner), []).append(name)

    def scan(learner_cls: type[Learner], names: list[str]) -> None:
        learner_idx = array_position(lit(names), col("model")) - 1
        group_samples = samples.filter(col("model").isin(names)).withColumn(
            "learner", learner_idx
        )
        learner_cls.scan([learners[name] for name in names], group_samples)

    run_concurrently(
        samples.sparkSession, (partial(scan, *group) for group in names_by_type.items())
    )
