"""An incremental regression tree that replaces subtrees in response to concept drift.

Based on the Hoeffding adaptive tree (Bifet and Gavalda, 2009), adapted for micro-batches.
Spark routes each batch to the leaves and aggregates their :mod:`.histograms`. Using only these
aggregates, leaves split once the gain is statistically significant. A subtree whose predictions
become biased gets an alternate subtree (``rival``), which is trained on new samples only and
replaces the original if it has a lower error.
The tree size is bounded, which also bounds the collected data and the saved state.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripcast.models import histograms
from tripcast.models.geometry import SplitTree, group_indices_by_label
from tripcast.models.histograms import (
    COUNT,
    EDGE,
    FEATURE,
    SUM,
    ResidualStats,
    LeafStats,
    Route,
    Routing,
)
from tripcast.models.payloads import MAX_DEPTH, MAX_LEAVES, MIN_LEAF_SAMPLES, TreeModel

# Minimum number of samples in a subtree's evaluation window.
EVALUATION_SAMPLES = 200
# A subtree has drifted if its mean residual is more than this many standard errors from zero.
DRIFT_SIGMAS = 3.0


@dataclass(frozen=True)
class TreeLimits:
    """Limits on tree size and growth per batch. The defaults keep a payload within 60 KB."""

    leaves: int = MAX_LEAVES
    depth: int = MAX_DEPTH
    # Maximum passes per batch. The first updates all leaves; later passes only update new leaves.
    passes: int = 3


@dataclass(eq=False)
class Node:
    count: float = 0.0
    total: float = 0.0
    feature: int | None = None
    threshold: float | None = None
    children: list[Node] = field(default_factory=list)
    bins: np.ndarray = field(default_factory=histograms.as_bins)
    # Residual statistics since the subtree was last evaluated.
    errors: ResidualStats = ResidualStats()
    rival: Node | None = None

    @property
    def value(self) -> float:
        return self.total / self.count if self.count else 0.0

    def walk(self, depth: int = 0, rivals: bool = False) -> Iterator[tuple[Node, int]]:
        """Yield (node, depth) in preorder, substituting alternate subtrees if ``rivals`` is set."""
        node = self.rival if rivals and self.rival else self
        yield node, depth
        for child in node.children:
            yield from child.walk(depth + 1, rivals)

    def has_drifted(self) -> bool:
        n_recent = self.errors.count
        n_prior = self.count - self.errors.count
        if n_prior < MIN_LEAF_SAMPLES:
            return False
        bias = self.errors.signed / n_recent
        variance = max(self.errors.squared / n_recent - bias**2, 0.0)
        return abs(bias) > DRIFT_SIGMAS * math.sqrt(
            variance * (1 / n_recent + 1 / n_prior)
        )

    def record(self, leaf_errors: Mapping[Node, ResidualStats]) -> ResidualStats:
        """Add a batch's residuals and labels to this subtree and its alternates.

        Return the batch's residual statistics for this subtree, excluding alternates.
        """
        if self.rival:
            self.rival.record(leaf_errors)
        errors = leaf_errors.get(self, ResidualStats())
        self.total += errors.signed + errors.count * self.value
        for child in self.children:
            errors = errors.plus(child.record(leaf_errors))
        self.count += errors.count
        self.errors = self.errors.plus(errors)
        return errors

    def best_feature(self) -> tuple[float, float, np.ndarray]:
        """Return the split gains of the leaf's top two features and the best feature's bins."""
        if self.count < 2 * MIN_LEAF_SAMPLES or not len(self.bins):
            return 0.0, 0.0, self.bins
        by_feature = [
            self.bins[rows] for _, rows in group_indices_by_label(self.bins[:, FEATURE])
        ]
        gains = [
            histograms.find_best_split(bins, len(self.bins))[0] for bins in by_feature
        ]
        second_idx, best_idx = np.argsort(gains, kind="stable")[-2:]
        return gains[best_idx], gains[second_idx], by_feature[best_idx]

    def split(
        self, max_depth: int, bins: np.ndarray, min_gain: float, leaf_budget: int
    ) -> list[Node]:
        """Split a leaf repeatedly on one feature while the gain is at least ``min_gain``.

        The children's histograms for that feature are already known, so these splits need no
        extra pass over the data. Return the resulting leaves.
        """
        num_candidates, self.bins = len(self.bins), histograms.as_bins()
        queue, new_leaves = [(self, max_depth, bins)], []
        while queue:
            node, max_depth, bins = queue.pop(0)
            gain, split_idx = histograms.find_best_split(bins, num_candidates)
            if not gain or gain < min_gain or max_depth <= 0 or leaf_budget <= 0:
                new_leaves.append(node)
                continue
            leaf_budget -= 1
            node.feature, node.threshold = int(bins[0, FEATURE]), float(
                bins[split_idx - 1, EDGE]
            )
            for child_bins in (bins[:split_idx], bins[split_idx:]):
                child = Node(
                    float(child_bins[:, COUNT].sum()), float(child_bins[:, SUM].sum())
                )
                node.children.append(child)
                queue.append((child, max_depth - 1, child_bins))
        return new_leaves

    def state(self) -> dict:
        children = [child.state() for child in self.children]
        alternate = self.rival and self.rival.state()
        return {
            **vars(self),
            "children": children,
            "bins": self.bins.tolist(),
            "rival": alternate,
        }

    @classmethod
    def from_state(cls, state: Mapping) -> Node:
        deserialized = {
            "children": [cls.from_state(child) for child in state["children"]],
            "bins": histograms.as_bins(state["bins"]),
            "errors": ResidualStats(*state["errors"]),
            "rival": state["rival"] and cls.from_state(state["rival"]),
        }
        return cls(**{**state, **deserialized})


def _serialize_nodes(nodes: Sequence[Node]) -> list[dict]:
    """Serialize the nodes of a traversal, with or without alternates, to the payload format."""
    node_index = {node: index for index, node in enumerate(nodes)}

    def serialize_node(node: Node) -> dict:
        if not node.children:
            return {"value": node.value}
        left, right = (
            node_index.get(child) or node_index[child.rival] for child in node.children
        )
        return {
            "feature": node.feature,
            "threshold": node.threshold,
            "left": left,
            "right": right,
        }

    return [serialize_node(node) for node in nodes]


class AdaptiveTree:
    def __init__(
        self, root: Node, replaced: int = 0, limits: TreeLimits = TreeLimits()
    ):
        self.root = root
        self.limits = limits
        # Number of subtrees replaced by their alternates so far.
        self.replaced = replaced
        # Residual statistics for the last batch, computed before training on it.
        self.last_errors = ResidualStats()

    @classmethod
    def continuing(
        cls, model: TreeModel, limits: TreeLimits = TreeLimits()
    ) -> AdaptiveTree:
        """Warm-start from a stored tree, weighting trained leaves by the minimum leaf size."""
        weight = MIN_LEAF_SAMPLES if model.values.any() else 0
        splits, scaler = model.splits, model.scaler

        def build_subtree(index: int) -> Node:
            if not splits.is_split[index]:
                return Node(weight, weight * float(model.values[index]))
            left = build_subtree(splits.left[index])
            right = build_subtree(splits.right[index])
            feature = int(splits.feature[index])
            threshold = float(
                splits.threshold[index] * scaler.sd[feature] + scaler.mean[feature]
            )
            return Node(
                left.count + right.count, 0.0, feature, threshold, [left, right]
            )

        return cls(build_subtree(0), limits=limits)

    @classmethod
    def from_state(
        cls, state: Mapping, limits: TreeLimits = TreeLimits()
    ) -> AdaptiveTree:
        return cls(Node.from_state(state["root"]), state["replaced"], limits)

    def state(self) -> dict:
        return {"root": self.root.state(), "replaced": self.replaced}

    def nodes(self) -> list[dict]:
        """Serialize the serving tree, with thresholds in unscaled feature units."""
        return _serialize_nodes(self._view(rivals=False))

    def shape(self) -> tuple[int, int, int]:
        """Return the serving tree's leaf count, depth and number of alternate subtrees."""
        depths = dict(self.root.walk())
        num_leaves = sum(not node.children for node in depths)
        return (
            num_leaves,
            max(depths.values()),
            sum(node.rival is not None for node in depths),
        )

    def learn(self, samples: DataFrame) -> None:
        """Test the tree on a batch, check for drift and grow it, in at most ``limits.passes``."""
        self.learn_together([self], samples.withColumn("learner", lit(0)))

    @staticmethod
    def learn_together(trees: Sequence[AdaptiveTree], samples: DataFrame) -> None:
        """Run :meth:`learn` in shared passes. The ``learner`` column indexes into ``trees``."""
        pending = {tree_idx: tree._leaves() for tree_idx, tree in enumerate(trees)}
        passes = 0
        while pending:
            routings = {
                idx: trees[idx]._routing(leaves) for idx, leaves in pending.items()
            }
            passes += 1
            for tree_idx, leaf_stats in histograms.compute_leaf_stats(
                samples, routings
            ).items():
                tree = trees[tree_idx]
                new_leaves = tree._take_in(
                    pending.pop(tree_idx), leaf_stats, is_test=passes == 1
                )
                if new_leaves and passes < tree.limits.passes:
                    pending[tree_idx] = new_leaves

    def _view(self, rivals: bool) -> list[Node]:
        return [node for node, _ in self.root.walk(rivals=rivals)]

    def _leaves(self) -> list[Node]:
        unique_nodes = dict.fromkeys(self._view(rivals=False) + self._view(rivals=True))
        return [node for node in unique_nodes if not node.children]

    def _routing(self, leaves: Sequence[Node]) -> Routing:
        serving = self._view(rivals=False)
        alternate = self._view(rivals=True)
        # A leaf shared by both views is only counted in the serving view.
        unrouted = {leaf: leaf_idx for leaf_idx, leaf in enumerate(leaves)}
        routes = [
            Route(
                SplitTree(_serialize_nodes(nodes)),
                np.array([unrouted.pop(node, -1) for node in nodes]),
            )
            for nodes in ([serving] if serving == alternate else [serving, alternate])
        ]
        return Routing(routes, np.array([leaf.value for leaf in leaves]))

    def _take_in(
        self, leaves: Sequence[Node], leaf_stats: Sequence[LeafStats], is_test: bool
    ) -> list[Node]:
        """Merge one pass's statistics into the leaves, grow the tree and return the new leaves."""
        leaf_errors: dict[Node, ResidualStats] = {}
        for leaf_idx, bins, residual_stats in leaf_stats:
            leaf = leaves[leaf_idx]
            leaf.bins, leaf_errors[leaf] = (
                histograms.merge_bins(leaf.bins, bins),
                residual_stats,
            )
            # Initialize new alternates. Leaves created by a split already have a value.
            if not is_test and not leaf.count:
                leaf.count, leaf.total = residual_stats.count, residual_stats.signed
        new_alternates: list[Node] = []
        if is_test:
            self.last_errors = self.root.record(leaf_errors)
            self.root = self._judge(self.root, new_alternates)
        return new_alternates + self._grow()

    def _judge(self, node: Node, new_alternates: list[Node]) -> Node:
        """Create, promote or discard alternate subtrees, and return the subtree to serve."""
        if node.errors.count >= EVALUATION_SAMPLES:
            alternate = node.rival
            if (
                alternate
                and alternate.errors.absolute < node.errors.absolute
                and self._has_room(node)
            ):
                self.replaced += 1
                for promoted_node, _ in alternate.walk():
                    promoted_node.errors = ResidualStats()
                return alternate
            has_drifted = node.has_drifted()
            if alternate:
                # An alternate expires once it has as many samples as the node had at its creation.
                node.rival = (
                    alternate
                    if has_drifted and 2 * alternate.count < node.count
                    else None
                )
                alternate.errors = ResidualStats()
            elif has_drifted:
                for descendant, _ in node.walk():
                    descendant.rival = None
                node.rival = Node()
                new_alternates.append(node.rival)
            node.errors = ResidualStats()
        if not node.rival:
            for child_idx, child in enumerate(node.children):
                node.children[child_idx] = self._judge(child, new_alternates)
        return node

    def _has_room(self, node: Node) -> bool:
        """Return whether promoting the node's alternate keeps the tree within its size limit."""
        subtrees = (self.root, node.rival, node)
        current_size, added, removed = (
            len(list(subtree.walk())) for subtree in subtrees
        )
        return current_size + added - removed <= max(
            current_size, 2 * self.limits.leaves - 1
        )

    def _grow(self) -> list[Node]:
        """Split leaves by descending gain, within the size limits, and return the new leaves."""
        new_leaves: list[Node] = []
        for rivals in (False, True):
            serving = set(self._view(rivals=False)) if rivals else set()
            depths = {
                n: depth for n, depth in self.root.walk(rivals=rivals) if not n.children
            }
            leaf_budget = self.limits.leaves - len(depths)
            candidates = {
                leaf: leaf.best_feature() for leaf in depths if leaf not in serving
            }
            for leaf in sorted(candidates, key=lambda leaf: -candidates[leaf][0]):
                gain, second_gain, bins = candidates[leaf]
                if gain and leaf_budget > 0 and depths[leaf] < self.limits.depth:
                    added = leaf.split(
                        self.limits.depth - depths[leaf], bins, second_gain, leaf_budget
                    )
                    leaf_budget -= len(added) - 1
                    new_leaves += added
        return new_leaves
