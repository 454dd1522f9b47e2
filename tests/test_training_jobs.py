"""The number of sequential Spark jobs in training must not grow with the partition count."""

from functools import partial

from tests.made_up import as_log, make_drop_off, make_pick_up, prediction, write_tables
from tripcast.sources.tables import read_table
from tripcast.streaming.history import create_replay, run_replay
from tripcast.streaming.single_models import OnlineTree


def test_online_tree_collects_learner_in_single_job(
    spark, folder, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        pick_ups=as_log([make_pick_up("a", 0)]),
        drop_offs=as_log([make_drop_off("a", 10)]),
        predictions=as_log([prediction("a", "decision-tree", 1)]),
    )
    dataframe_cls = type(spark.range(0))
    partition_counts = []
    original_to_local_iterator = dataframe_cls.toLocalIterator

    def spy_to_local_iterator(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_to_local_iterator(df)

    monkeypatch.setattr(dataframe_cls, "toLocalIterator", spy_to_local_iterator)
    job = OnlineTree(folder)
    replay = create_replay(
        job, folder / "replay", partial(read_table, spark, data_dir), 1
    )
    run_replay(job, replay, {}, max_partitions=4)
    assert partition_counts == [1]
    assert [(row.samples, row.baseline_error) for row in job.result().collect()] == [
        (1, 600.0)
    ]
