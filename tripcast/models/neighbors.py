"""Exact nearest-neighbour search over all samples, implemented as a join on feature-space cells."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
)

from tripcast.functions.features import features_as_doubles
from tripcast.models.geometry import (
    SplitTree,
    as_matrix,
    feature_matrix,
    find_nearest_neighbors,
    group_indices_by_label,
)
from tripcast.models.moments import compute_moments
from tripcast.models.payloads import NUM_NEIGHBORS, NUM_FEATURES
from tripcast.operators.spreading import salted_cogroup
from tripcast.schemas import FEATURES
from tripcast.sources.storage import materialize

MIN_CELL_SAMPLES = 2000
# A task holds roughly this many samples, and as many targets, in memory at a time.
MAX_CELL_ROWS = 25_000
MAX_CELLS = 1 << 15
# Rows sampled per cell to choose the cell boundaries, up to about a million in total.
DRAWS_PER_CELL = 32
# Each task subdivides its cell into groups small enough for a brute-force search.
GROUP_POINTS = 512
# (point, node) pairs compared per chunk, since an outlier's search radius covers most cells.
PAIRS_PER_CHUNK = 1 << 13


class KDTreePartitioner:
    """A k-d tree that partitions feature space into cells of at most ``capacity`` points."""

    def __init__(self, points: np.ndarray, capacity: int):
        nodes: list[dict] = []
        points_by_node = [points]
        lows = [np.full(NUM_FEATURES, -np.inf)]
        highs = [np.full(NUM_FEATURES, np.inf)]
        while (node := len(nodes)) < len(points_by_node):
            subset, points_by_node[node] = points_by_node[node], None
            if len(subset) <= capacity or not (ranges := np.ptp(subset, axis=0)).any():
                nodes.append({})
                continue
            axis = int(ranges.argmax())
            threshold = self._wall(subset[:, axis])
            left = len(points_by_node)
            nodes.append(
                {
                    "feature": axis,
                    "threshold": threshold,
                    "left": left,
                    "right": left + 1,
                }
            )
            axis_mask = np.arange(NUM_FEATURES) == axis
            points_by_node += [
                subset[subset[:, axis] <= threshold],
                subset[subset[:, axis] > threshold],
            ]
            lows += [lows[node], np.where(axis_mask, threshold, lows[node])]
            highs += [np.where(axis_mask, threshold, highs[node]), highs[node]]
        self.splits = SplitTree(nodes)
        self.lows = np.array(lows)
        self.highs = np.array(highs)

    @staticmethod
    def _wall(values: np.ndarray) -> float:
        """Return a split threshold at the midpoint of a gap next to the median.

        This keeps duplicate values from lying on the cell boundary.
        """
        median = np.median(values)
        is_left = values <= median if median < values.max() else values < median
        left_max = values[is_left].max()
        right_min = values[~is_left].min()
        return min((left_max + right_min) / 2, np.nextafter(right_min, left_max))

    def home(self, points: np.ndarray) -> np.ndarray:
        return self.splits.leaf_of(points)

    def others_within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the cells closer to each point than its search radius, excluding its own cell.

        Returns parallel arrays of point and cell indices, sorted by point.
        """
        own_cells, matches = self.home(points), []
        stack = [(np.arange(len(points)), np.zeros(len(points), dtype=np.int64))]
        while stack:
            point_ids, node_ids = stack.pop()
            if len(point_ids) > PAIRS_PER_CHUNK:
                stack += zip(np.array_split(point_ids, 2), np.array_split(node_ids, 2))
                continue
            is_split = self.splits.is_split[node_ids]
            is_other_cell = ~is_split & (node_ids != own_cells[point_ids])
            matches.append((point_ids[is_other_cell], node_ids[is_other_cell]))
            child_point_ids = np.tile(point_ids[is_split], 2)
            child_ids = np.append(
                self.splits.left[node_ids[is_split]],
                self.splits.right[node_ids[is_split]],
            )
            closest = points[child_point_ids].clip(
                self.lows[child_ids], self.highs[child_ids]
            )
            in_radius = (
                np.linalg.norm(points[child_point_ids] - closest, axis=1)
                < radius[child_point_ids]
            )
            if in_radius.any():
                stack.append((child_point_ids[in_radius], child_ids[in_radius]))
        point_ids, node_ids = map(np.concatenate, zip(*matches))
        order = np.argsort(point_ids)
        return point_ids[order], node_ids[order]


def _search_within_radius(
    points: np.ndarray, queries: np.ndarray, radius: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest points within its radius.

    Distances are padded with infinity when fewer than ``k`` points match.
    """
    indices = np.zeros((len(queries), k), np.int64)
    distances = np.full((len(queries), k), np.inf)
    if not len(points):
        return indices, distances
    tree = KDTreePartitioner(points, GROUP_POINTS)
    indices_by_leaf = dict(group_indices_by_label(tree.home(points)))

    def search_leaves(query_ids: np.ndarray, leaf_ids: np.ndarray) -> None:
        for leaf, pair_indices in group_indices_by_label(leaf_ids):
            rows = query_ids[pair_indices]
            candidates, candidate_distances = find_nearest_neighbors(
                points[indices_by_leaf[leaf]], queries[rows], k
            )
            candidates = np.hstack([indices[rows], indices_by_leaf[leaf][candidates]])
            candidate_distances = np.hstack([distances[rows], candidate_distances])
            top_k = np.argsort(candidate_distances, axis=1)[:, :k]
            indices[rows] = np.take_along_axis(candidates, top_k, axis=1)
            distances[rows] = np.take_along_axis(candidate_distances, top_k, axis=1)

    search_leaves(np.arange(len(queries)), tree.home(queries))
    search_leaves(*tree.others_within(queries, np.minimum(radius, distances[:, -1])))
    return indices, np.where(distances < radius[:, None], distances, np.inf)


def _to_list_array(counts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, counts.cumsum()), pa.int32()), values
    )


def _search_cells(targets: DataFrame, samples: DataFrame, k: int) -> DataFrame:
    """Add a ``found`` column with each target's nearest samples in its cell.

    Also sets the search radius, ``reach``, to the distance of the k-th neighbour.
    """

    def search_cell(target_table: pa.Table, sample_table: pa.Table) -> pa.Table:
        points = feature_matrix(sample_table)
        queries = feature_matrix(target_table)
        indices, distances = _search_within_radius(
            points, queries, target_table["reach"].to_numpy(), k
        )
        is_match = np.isfinite(distances)
        matches = sample_table.select(["trip_id", "duration"]).take(indices[is_match])
        neighbors = pa.StructArray.from_arrays(
            [
                *(column.combine_chunks() for column in matches.columns),
                pa.array(distances[is_match]),
            ],
            ["neighbor_trip_id", "duration", "distance"],
        )
        result = target_table.drop_columns("reach").append_column(
            "reach", pa.array(distances[:, -1])
        )
        return result.append_column(
            "found", _to_list_array(is_match.sum(axis=1), neighbors)
        )

    schema = (
        f"{targets.drop('reach').schema.toNullable().toDDL()}, reach double, "
        "found array<struct<neighbor_trip_id string, duration double, distance double>>"
    )
    return salted_cogroup(
        targets, samples, ["cell", "shard"], search_cell, schema, MAX_CELL_ROWS
    )


def _build_cell_columns(partitioner: KDTreePartitioner) -> tuple[Column, Column]:
    """Build columns for a row's own cell and the other cells within its search radius, ``reach``."""

    @arrow_udf("bigint")
    def assign_cell(*features: pa.Array) -> pa.Array:
        return pa.array(partitioner.home(as_matrix(features)))

    @arrow_udf("array<bigint>")
    def find_nearby_cells(radius: pa.Array, *features: pa.Array) -> pa.Array:
        row_indices, cell_ids = partitioner.others_within(
            as_matrix(features), radius.to_numpy()
        )
        return _to_list_array(
            np.bincount(row_indices, minlength=len(radius)), pa.array(cell_ids)
        )

    return assign_cell(*FEATURES), find_nearby_cells("reach", *FEATURES)


def find_similar_trips(
    trips: DataFrame,
    k: int = NUM_NEIGHBORS,
    cell_samples: int | None = None,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Find the exact ``k`` nearest labelled trips for each trip with a null ``duration``.

    The standardised samples are partitioned into cells of about ``cell_samples`` rows. Each target
    searches its own cell first, then only the cells closer than its current k-th neighbour. If more
    than ``max_cells`` cells are needed, the samples are hashed into shards searched separately.
    """
    trips = materialize(trips.select("trip_id", *features_as_doubles(), "duration"))
    has_label = isnotnull("duration")
    moments = compute_moments(trips.filter(has_label), for_scaler=True)
    scaler = moments.scaler()
    count = max(moments.count, 1)
    feature_stats = zip(FEATURES, scaler.mean.tolist(), scaler.sd.tolist())
    trips = trips.withColumns(
        {name: (col(name) - mean) / sd for name, mean, sd in feature_stats}
    )

    rows_per_core = count // trips.sparkSession.sparkContext.defaultParallelism
    cell_samples = cell_samples or min(
        max(rows_per_core, MIN_CELL_SAMPLES), MAX_CELL_ROWS
    )
    num_shards = math.ceil(count / cell_samples / max_cells)
    fraction = min(1.0, DRAWS_PER_CELL / (cell_samples * num_shards))
    subsample = (
        trips.filter(has_label)
        .select(*FEATURES)
        .sample(fraction=fraction, seed=0)
        .toArrow()
    )
    own_cell, nearby_cells = _build_cell_columns(
        KDTreePartitioner(as_matrix(subsample.columns), DRAWS_PER_CELL)
    )

    # Duplicate vectors cannot be split across cells. Keep at most k, since no target needs more.
    duplicate_rank = row_number().over(Window.partitionBy(*FEATURES).orderBy("trip_id"))
    samples = materialize(
        trips.filter(has_label)
        .withColumn("copy_no", duplicate_rank)
        .filter(col("copy_no") <= k)
        .withColumns(
            {"cell": own_cell, "shard": pmod(F.hash("trip_id"), lit(num_shards))}
        )
    )
    targets = (
        trips.filter(~has_label)
        .select(
            "trip_id", *FEATURES, own_cell.alias("cell"), lit(math.inf).alias("reach")
        )
        .withColumn("shard", explode(sequence(lit(0), lit(num_shards - 1))))
    )
    first_pass_df = materialize(_search_cells(targets, samples, k))
    probes_df = first_pass_df.drop("found").withColumn("cell", explode(nearby_cells))
    candidates_df = first_pass_df.unionByName(_search_cells(probes_df, samples, k))

    distance_window = Window.partitionBy("trip_id").orderBy(
        "distance", "neighbor_trip_id"
    )
    rank = row_number().over(distance_window)
    return (
        candidates_df.select("trip_id", inline("found"))
        .select(
            "trip_id", rank.alias("place"), "neighbor_trip_id", "distance", "duration"
        )
        .filter(col("place") <= k)
    )
