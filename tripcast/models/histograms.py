"""Label histograms per tree leaf and feature, aggregated in Spark and used to find splits.

A leaf's histograms are stored as one array with a row per bin, sorted by feature and upper edge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
)

from tripcast.functions.features import features_as_doubles
from tripcast.models.geometry import (
    SplitTree,
    as_matrix,
    feature_matrix,
    group_indices_by_label,
)
from tripcast.models.payloads import MIN_LEAF_SAMPLES
from tripcast.schemas import FEATURES

BIN_COLUMNS = ("feature", "edge", "count", "sum", "squares")
FEATURE, EDGE, COUNT, SUM, SQUARES = range(len(BIN_COLUMNS))
# Bins are log-linear, like floating-point numbers: 8 per power of two between these exponents.
# This handles features of any scale without scanning the data to choose bin edges.
BIN_BITS = 3
FINEST_POWER, COARSEST_POWER = -24, 16
# Significance level: the probability, per test, of splitting a leaf on noise.
SPLIT_SIGNIFICANCE = 1e-3


class ResidualStats(NamedTuple):
    """Aggregated residuals from prequential (test-then-train) evaluation."""

    count: float = 0.0
    signed: float = 0.0
    squared: float = 0.0
    absolute: float = 0.0

    def plus(self, other: ResidualStats) -> ResidualStats:
        return ResidualStats(*(a + b for a, b in zip(self, other)))


class Route(NamedTuple):
    """A tree for routing samples and the leaf index of each of its nodes (-1 to skip)."""

    splits: SplitTree
    leaf_numbers: np.ndarray


class Routing(NamedTuple):
    """The routes to the leaves being aggregated for one tree, and each leaf's prediction."""

    routes: Sequence[Route]
    leaf_values: np.ndarray


class LeafStats(NamedTuple):
    number: int
    bins: np.ndarray
    errors: ResidualStats


def as_bins(rows: Sequence = ()) -> np.ndarray:
    return np.reshape(rows, (-1, len(BIN_COLUMNS)))


def _bin_edge(value: Column) -> Column:
    """Return the upper edge of the value's bin."""
    limit = 2.0**COARSEST_POWER
    clipped = greatest(least(value, lit(limit)), lit(-limit))
    exponent = floor(log2(greatest(F.abs(clipped), lit(2.0**FINEST_POWER))))
    width = F.pow(2.0, exponent - BIN_BITS)
    return ceil(clipped / width) * width


def _route_samples(samples: DataFrame, routings: Mapping[int, Routing]) -> DataFrame:
    """Return a row per sample and route, with the ``leaf`` reached and its ``predicted`` value."""

    def assign_leaves(
        batch: pa.RecordBatch, routing: Routing
    ) -> Iterator[pa.RecordBatch]:
        points = feature_matrix(batch)
        for splits, leaf_numbers in routing.routes:
            leaf_ids = leaf_numbers[splits.leaf_of(points)]
            routed = batch.filter(leaf_ids >= 0)
            leaf_ids = leaf_ids[leaf_ids >= 0]
            routed = routed.append_column("leaf", pa.array(leaf_ids))
            yield routed.append_column(
                "predicted", pa.array(routing.leaf_values[leaf_ids])
            )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for learner, rows in group_indices_by_label(batch["learner"].to_numpy()):
                yield from assign_leaves(batch.take(rows), routings[learner])

    filtered = samples.filter(col("learner").isin(list(routings)))
    numeric_samples = filtered.select("learner", *features_as_doubles(), "duration")
    schema = (
        f"{numeric_samples.schema.toNullable().toDDL()}, leaf bigint, predicted double"
    )
    return numeric_samples.mapInArrow(route_batches, schema)


def compute_leaf_stats(
    samples: DataFrame, routings: Mapping[int, Routing]
) -> dict[int, list[LeafStats]]:
    """Aggregate statistics for the non-empty leaves of all trees in one pass, keyed by ``learner``.

    The data collected to the driver is bounded by the number of leaves and bins, not of samples.
    """
    label = col("duration")
    residual = label - col("predicted")
    sums = (
        _route_samples(samples, routings)
        .select("*", posexplode(array(*FEATURES)).alias("feature", "value"))
        .groupBy("learner", "leaf", "feature", _bin_edge(col("value")).alias("edge"))
        .agg(
            F.count("*").alias("count"),
            F.sum(label).alias("sum"),
            F.sum(label * label).alias("squares"),
            F.sum(residual).alias("signed"),
            F.sum(residual * residual).alias("squared"),
            F.sum(F.abs(residual)).alias("absolute"),
        )
        .toArrow()
    )
    bins, errors = (
        as_matrix(sums.select(cols).columns)
        for cols in (BIN_COLUMNS, ResidualStats._fields)
    )
    leaf_ids = sums["leaf"].to_numpy()
    leaf_stats = {learner: [] for learner in routings}
    for learner, learner_rows in group_indices_by_label(sums["learner"].to_numpy()):
        for leaf, indices in group_indices_by_label(leaf_ids[learner_rows]):
            rows = learner_rows[indices]
            # Every feature's bins hold all of the leaf's samples, so one feature gives the totals.
            totals = errors[rows[bins[rows, FEATURE] == 0]].sum(axis=0)
            leaf_stats[learner].append(
                LeafStats(leaf, bins[rows], ResidualStats(*totals.tolist()))
            )
    return leaf_stats


def merge_bins(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Merge two histograms by summing matching bins, sorted by feature and edge."""
    combined = np.vstack([old, new])
    combined = combined[np.lexsort((combined[:, EDGE], combined[:, FEATURE]))]
    keys = combined[:, :COUNT]
    sums = combined[:, COUNT:]
    starts = np.flatnonzero(np.append(True, np.diff(keys, axis=0).any(axis=1)))
    return np.hstack([keys[starts], np.add.reduceat(sums, starts)])


def find_best_split(bins: np.ndarray, num_candidates: int) -> tuple[float, int]:
    """Return the gain of one feature's best split and the number of bins to its left.

    The gain is the reduction in squared error. It is 0 unless statistically significant after
    correcting for ``num_candidates`` comparisons.
    """
    left_count = bins[:, COUNT].cumsum()
    left_sum = bins[:, SUM].cumsum()
    count = left_count[-1]
    total = left_sum[-1]
    sum_squares = bins[:, SQUARES].sum()
    valid_splits = np.flatnonzero(
        np.minimum(left_count, count - left_count) >= MIN_LEAF_SAMPLES
    )
    if not len(valid_splits):
        return 0.0, 0
    left_count = left_count[valid_splits]
    left_sum = left_sum[valid_splits]
    gains = np.square(left_sum - left_count * total / count) * count
    gains /= left_count * (count - left_count)
    gain = float(gains.max())
    residual_variance = (
        max(sum_squares - total**2 / count - gain, 1e-12 * sum_squares) / count
    )
    is_significant = (
        gain > 2 * math.log(num_candidates / SPLIT_SIGNIFICANCE) * residual_variance
    )
    return (gain, int(valid_splits[gains.argmax()]) + 1) if is_significant else (0.0, 0)
