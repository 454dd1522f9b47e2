"""Tests for the online adaptive tree, using synthetic trips with known ground-truth durations."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.made_up import create_samples_df
from tripcast.models.adaptive_tree import AdaptiveTree, TreeLimits
from tripcast.models.payloads import Scaler, TreeModel, create_untrained_models


def free_flow(x):
    return 200 + 10_000 * x[:, 2] + 900 * x[:, 1]


def weekend_roadworks(x):
    return np.where(x[:, 1] == 1, 3500 - 10_000 * x[:, 2], free_flow(x))


class TripGenerator:
    def __init__(self, spark):
        self.spark = spark
        self.chance = np.random.default_rng(2)

    def trips(self, count):
        x = self.chance.uniform(
            [0, 0, 0, 0, -1, -1], [6, 1, 0.1, 1e-4, 1, 1], (count, 6)
        )
        x[:, :2] = x[:, :2].round()
        return x

    def batch(self, target_fn, count, noise_std=40):
        x = self.trips(count)
        return create_samples_df(
            self.spark, x, target_fn(x) + self.chance.normal(0, noise_std, count)
        )

    def error(self, tree, target_fn):
        x = self.trips(2000)
        return np.abs(
            TreeModel(Scaler.identity(), tree.nodes()).predict(x) - target_fn(x)
        ).mean()


@pytest.fixture
def traffic(spark):
    return TripGenerator(spark)


@pytest.fixture
def tree():
    return AdaptiveTree.continuing(create_untrained_models()["decision-tree"])


def test_does_not_split_on_noise(tree, traffic):
    for _ in range(3):
        tree.learn(traffic.batch(lambda x: np.full(len(x), 600.0), 1000))
    assert tree.nodes() == [{"value": pytest.approx(600, abs=3)}]


def test_split_statistics_accumulate_across_small_batches(tree, traffic):
    for _ in range(10):
        tree.learn(traffic.batch(free_flow, 25))
    assert traffic.error(tree, free_flow) < 180


def test_replaces_branches_only_on_concept_drift(tree, traffic):
    for _ in range(3):
        tree.learn(traffic.batch(free_flow, 3000))
    assert tree.replaced == 0
    assert traffic.error(tree, free_flow) < 25

    for _ in range(3):
        tree.learn(traffic.batch(weekend_roadworks, 1000))
        tree = AdaptiveTree.from_state(json.loads(json.dumps(tree.state())))
    assert tree.replaced > 0
    assert traffic.error(tree, weekend_roadworks) < 30


def test_local_drift_replaces_subtree_and_keeps_root(tree, traffic):
    def compute_drifted_durations(x):
        shift = np.where(x[:, 2] < 0.05, 300, -300)
        return free_flow(x) + shift * (x[:, 1] == 1)

    for _ in range(2):
        tree.learn(traffic.batch(free_flow, 3000))
    root = tree.root
    for _ in range(3):
        tree.learn(traffic.batch(compute_drifted_durations, 8000))
    assert tree.root is root
    assert tree.replaced > 0
    assert traffic.error(tree, compute_drifted_durations) < 30


def test_joint_training_matches_independent_training(traffic):
    batches = [traffic.batch(free_flow, 2000), traffic.batch(weekend_roadworks, 100)]
    trees = [
        AdaptiveTree.continuing(create_untrained_models()["decision-tree"])
        for _ in range(4)
    ]
    first_df, second_df = (
        batch_df.withColumn("learner", lit(n)) for n, batch_df in enumerate(batches)
    )
    AdaptiveTree.learn_together(trees[:2], first_df.union(second_df))
    for joint_tree, independent_tree, batch_df in zip(trees, trees[2:], batches):
        independent_tree.learn(batch_df)
        assert joint_tree.nodes() == list(map(pytest.approx, independent_tree.nodes()))


def test_depth_and_size_are_bounded(traffic):
    limits = TreeLimits(leaves=11, depth=4)
    tree = AdaptiveTree.continuing(create_untrained_models()["decision-tree"], limits)
    for target_fn in (free_flow, free_flow, weekend_roadworks, weekend_roadworks):
        tree.learn(traffic.batch(target_fn, 2000))
        leaves, depth, _ = tree.shape()
        assert 1 < leaves <= 11
        assert depth <= 4


def test_warm_start_preserves_stored_tree_predictions(tree, traffic):
    tree.learn(traffic.batch(free_flow, 2000))
    scaler = Scaler([1, 0.5, 0.05, 0, 0, 0], [2, 0.5, 0.03, 0, 1, 1])
    stored = TreeModel.from_unscaled(scaler, tree.nodes())
    restored = TreeModel(Scaler.identity(), AdaptiveTree.continuing(stored).nodes())
    x = traffic.trips(500)
    np.testing.assert_allclose(restored.predict(x), stored.predict(x))
