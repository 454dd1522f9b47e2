"""The three model types and their serialisation to JSON payloads for the model store."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import numpy as np

from tripcast.models.geometry import SplitTree, find_nearest_neighbors
from tripcast.schemas import (
    DECISION_TREE,
    FEATURES,
    LINEAR_REGRESSION,
    NEAREST_NEIGHBORS,
)

NUM_FEATURES = len(FEATURES)
NUM_NEIGHBORS = 5
MIN_LEAF_SAMPLES = 20
# These limits keep a payload within about 60 KB.
MAX_POINTS = 1000
MAX_DEPTH = 20
MAX_LEAVES = 500


def _parse_array(values, *shape: int) -> np.ndarray:
    array = np.asarray(values, dtype=float).reshape(shape)
    if np.isnan(array).any():
        raise ValueError("a number is missing")
    return array


class Scaler:
    """Standardises features. An sd of 0 is treated as 1; missing or non-finite values become 0."""

    def __init__(self, mean: Sequence[float], sd: Sequence[float]):
        self.mean = _parse_array(mean, NUM_FEATURES)
        raw_sd = _parse_array(sd, NUM_FEATURES)
        self.sd = np.where(raw_sd == 0, 1.0, raw_sd)

    @classmethod
    def identity(cls) -> Scaler:
        return cls(np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES))

    def standardize(self, features: np.ndarray) -> np.ndarray:
        return np.where(np.isfinite(features), (features - self.mean) / self.sd, 0.0)


class Model:
    """Base class for models that standardise features and then apply a regressor."""

    kind: str

    def __init__(self, scaler: Scaler):
        self.scaler = scaler

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict durations in seconds from unscaled features, clipping negative values to 0."""
        return np.maximum(self._estimate(self.scaler.standardize(features)), 0.0)

    def payload(self, samples: int) -> str:
        """Serialise the model to JSON, including the number of training ``samples``."""
        scaler = {"mean": self.scaler.mean.tolist(), "sd": self.scaler.sd.tolist()}
        document = {"kind": self.kind, "samples": samples, **scaler, **self._fields()}
        return json.dumps(document, separators=(",", ":"))

    def _estimate(self, standardized: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def _fields(self) -> dict:
        raise NotImplementedError


class LinearModel(Model):
    kind = "linear"

    def __init__(self, scaler: Scaler, weights: Sequence[float], intercept: float):
        super().__init__(scaler)
        self.weights = _parse_array(weights, NUM_FEATURES)
        self.intercept = float(intercept)

    def _estimate(self, standardized: np.ndarray) -> np.ndarray:
        return self.intercept + standardized @ self.weights

    def _fields(self) -> dict:
        return {"weights": self.weights.tolist(), "intercept": self.intercept}


class TreeModel(Model):
    kind = "tree"

    def __init__(self, scaler: Scaler, nodes: Sequence[Mapping]):
        super().__init__(scaler)
        self.nodes = nodes
        self.splits = SplitTree(nodes)
        self.depth = self.splits.depth()
        if not np.isin(self.splits.feature, range(NUM_FEATURES)).all():
            raise ValueError("a split names an unknown feature")
        pairs = zip(nodes, self.splits.is_split)
        self.values = _parse_array(
            [0 if is_split else node["value"] for node, is_split in pairs], -1
        )

    @classmethod
    def from_unscaled(cls, scaler: Scaler, nodes: Sequence[Mapping]) -> TreeModel:
        """Build a tree model from nodes with unscaled split thresholds."""

        def scale_threshold(node: Mapping) -> Mapping:
            if "feature" not in node:
                return node
            mean = scaler.mean[node["feature"]]
            sd = scaler.sd[node["feature"]]
            return {**node, "threshold": float((node["threshold"] - mean) / sd)}

        return cls(scaler, [scale_threshold(node) for node in nodes])

    def _estimate(self, standardized: np.ndarray) -> np.ndarray:
        return self.values[self.splits.leaf_of(standardized)]

    def _fields(self) -> dict:
        return {"nodes": self.nodes}


class NeighborModel(Model):
    kind = "neighbors"

    def __init__(
        self, scaler: Scaler, k: int, points: Sequence, durations: Sequence[float]
    ):
        super().__init__(scaler)
        self.k = int(k)
        self.durations = _parse_array(durations, -1)
        self.points = _parse_array(points, len(self.durations), NUM_FEATURES)

    def _estimate(self, standardized: np.ndarray) -> np.ndarray:
        if min(self.k, len(self.points)) <= 0:
            return np.zeros(len(standardized))
        indices, _ = find_nearest_neighbors(self.points, standardized, self.k)
        return self.durations[indices].mean(axis=1)

    def _fields(self) -> dict:
        return {
            "k": self.k,
            "points": self.points.tolist(),
            "durations": self.durations.tolist(),
        }


KINDS = (LinearModel.kind, TreeModel.kind, NeighborModel.kind)


def parse_payload(payload: str | None) -> Model | None:
    """Deserialise a model. Return None if the payload is malformed or lacks a required field."""
    try:
        fields = json.loads(payload)
        scaler = Scaler(fields["mean"], fields["sd"])
        match fields["kind"]:
            case LinearModel.kind:
                return LinearModel(scaler, fields["weights"], fields["intercept"])
            case TreeModel.kind:
                return TreeModel(scaler, fields["nodes"])
            case NeighborModel.kind:
                return NeighborModel(
                    scaler, fields["k"], fields["points"], fields["durations"]
                )
            case _:
                return None
    except (AttributeError, KeyError, OverflowError, TypeError, ValueError):
        return None


def create_untrained_models() -> dict[str, Model]:
    """Create the three cold-start models, all of which predict 0."""
    scaler = Scaler.identity()
    return {
        LINEAR_REGRESSION: LinearModel(scaler, np.zeros(NUM_FEATURES), 0.0),
        DECISION_TREE: TreeModel(scaler, [{"value": 0.0}]),
        NEAREST_NEIGHBORS: NeighborModel(scaler, NUM_NEIGHBORS, [], []),
    }
