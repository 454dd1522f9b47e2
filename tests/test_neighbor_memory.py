"""Tests that full-history nearest neighbor search uses bounded memory per task."""

import tracemalloc

import numpy as np

from tripcast.models.neighbors import KDTreePartitioner


def test_radius_query_uses_bounded_memory_when_all_cells_match():
    rng = np.random.default_rng(0)
    partitioner = KDTreePartitioner(rng.normal(size=(8192, 6)), 32)
    points = rng.normal(size=(4000, 6))
    tracemalloc.start()
    try:
        point_indices, cell_ids = partitioner.others_within(
            points, np.full(len(points), np.inf)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * (point_indices.nbytes + cell_ids.nbytes)
    leaves = np.flatnonzero(~partitioner.splits.is_split)
    assert (point_indices == np.repeat(np.arange(len(points)), len(leaves) - 1)).all()
    all_cell_ids = np.column_stack(
        [cell_ids.reshape(len(points), -1), partitioner.home(points)]
    )
    assert (np.sort(all_cell_ids) == leaves).all()
