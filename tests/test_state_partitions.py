"""Test that state partitions stay bounded as input grows, since tasks report a metric for each."""

import pytest

from tests.made_up import as_log, make_pick_up, write_tables
from tripcast.session import temporary_settings
from tripcast.streaming.feature_feed import FeatureChanges
from tripcast.streaming.history import run_ordered_backfill
from tripcast.streaming.rollout import ModelRollout
from tripcast.streaming.tracking import LabelTimeouts

JOBS = [
    LabelTimeouts,
    ModelRollout,
    FeatureChanges,
]


@pytest.mark.parametrize("job", JOBS)
def test_cluster_backfill_uses_one_state_partition_per_core(
    spark, folder, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("tripcast.streaming.jobs.runs_locally", lambda _: False)
    monkeypatch.setattr("tripcast.streaming.history.MIN_PARTITION_BYTES", 1)
    data_dir = write_tables(tmp_path / "data", pick_ups=as_log([make_pick_up("a", 0)]))
    num_cores = spark.sparkContext.defaultParallelism
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": str(3 * num_cores)}
    ):
        run_ordered_backfill(job(folder), data_dir)
    assert (folder / "checkpoint" / "state" / "0").numbered("") == list(
        range(num_cores)
    )
