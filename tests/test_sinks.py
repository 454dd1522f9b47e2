"""Test exactly-once sinks and shared storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tripcast.session import create_local_dataframe
from tripcast.sources.sinks import (
    AppendTable,
    CompactingTable,
    JsonStateStore,
    SnapshotTable,
    UpsertTable,
)
from tripcast.sources.storage import materialize, scratch_folder, get_shared_root

SCHEMA = "key string, value int"


def create_key_value_df(spark, **values):
    return create_local_dataframe(spark, values.items(), SCHEMA)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_append_is_idempotent_per_batch_id(spark, folder):
    table = AppendTable(folder, SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for batch_id, value in [(0, 1), (1, 2), (1, 3)]:
        table.append(batch_id, create_key_value_df(spark, a=value))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]
    assert collect_sorted_rows(spark.read.parquet(folder.path)) == [
        ("a", 1, 0),
        ("a", 2, 1),
    ]


def test_failed_write_commits_no_rows(spark, folder):
    table = AppendTable(folder, SCHEMA)
    failing_col = when(col("id") < 7, 1).otherwise(raise_error("made-up failure"))
    with pytest.raises(PySparkException):
        table.append(
            0, spark.range(8).select(lit("a").alias("key"), failing_col.alias("value"))
        )
    assert collect_sorted_rows(table.read()) == []
    table.append(0, create_key_value_df(spark, b=2))
    assert collect_sorted_rows(table.read()) == [("b", 2)]


def test_append_compaction_limits_folder_count_and_preserves_rows(spark, folder):
    table = CompactingTable(folder, SCHEMA, merge_every=2)
    assert collect_sorted_rows(table.read()) == []
    table.seed(create_key_value_df(spark, a=-1))
    for batch_id in range(11):
        table.append(batch_id, create_key_value_df(spark, a=batch_id))
    assert collect_sorted_rows(table.history()) == [("a", n, n) for n in range(-1, 11)]
    assert collect_sorted_rows(table.read_batch(table.last_batch(before=10))) == [
        ("a", 9)
    ]
    assert [tier.batches() for tier in table.tiers] == [
        [7, 8, 9, 10],
        [3, 5, 7, 9],
        [-1, 3, 7],
    ]


@pytest.mark.parametrize("level", [1, 2])
def test_failed_compaction_does_not_lose_or_duplicate_rows(spark, folder, level):
    table = CompactingTable(folder, SCHEMA, merge_every=2)
    for batch_id in (0, 1, 5):
        table.append(batch_id, create_key_value_df(spark, a=batch_id))
    table.tiers[level].append = Mock(side_effect=OSError("made-up failure"))
    with pytest.raises(OSError):
        table.append(6, create_key_value_df(spark, a=6))
    rows_before_retry = collect_sorted_rows(table.read())
    reopened_table = CompactingTable(folder, SCHEMA, merge_every=2)
    reopened_table.append(6, create_key_value_df(spark, a=99))
    assert (
        rows_before_retry
        == collect_sorted_rows(reopened_table.read())
        == [("a", n) for n in (0, 1, 5, 6)]
    )
    assert [tier.batches() for tier in reopened_table.tiers] == [
        [0, 1, 5, 6],
        [1, 6],
        [6],
    ]


def test_upserts_keep_one_row_per_key_across_compactions(spark, folder):
    expected = {}
    batches = [{"a": 1, "b": 1}, {"a": 2}, {}, {"b": None, "c": 4}, {"a": 5}]
    for batch_id, changes in enumerate(batches):
        table = UpsertTable(folder, SCHEMA, ["key"], merge_every=2)
        table.upsert(batch_id, create_key_value_df(spark, **changes))
        expected |= changes
        assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_upsert_compaction_limits_folder_count_and_preserves_keys(spark, folder):
    table = UpsertTable(folder, SCHEMA, ["key"], merge_every=2)
    for batch_id, key in enumerate("abcdefb"):
        table.upsert(batch_id, create_key_value_df(spark, **{key: batch_id}))
    assert dict(collect_sorted_rows(table.read())) == {
        "a": 0,
        "b": 6,
        "c": 2,
        "d": 3,
        "e": 4,
        "f": 5,
    }
    assert table.changes.folder.numbered("batch_id=") == [3, 4, 5, 6]
    assert table.merged.folder.numbered("batch_id=") == [3, 5]


def test_snapshot_table_expires_only_versions_it_wrote(spark, folder):
    SnapshotTable(folder, SCHEMA, keep=2).replace(0, create_key_value_df(spark, a=0))
    table = SnapshotTable(folder, SCHEMA, keep=2)
    for batch_id in (1, 2, 3):
        table.replace(batch_id, create_key_value_df(spark, a=batch_id))
    assert folder.numbered("batch_id=") == [0, 2, 3]
    assert collect_sorted_rows(table.latest()) == [("a", 3)]
    assert collect_sorted_rows(table.latest(before=3)) == [("a", 2)]


def test_state_store_returns_original_state_for_retried_batch(folder):
    state_store = JsonStateStore(folder)
    assert state_store.load() is None
    for batch_id, value in [(0, "é"), (1, [0.1]), (1, "repeat")]:
        state_store.save(batch_id, value)
    assert (JsonStateStore(folder).load(before=1), JsonStateStore(folder).load()) == (
        "é",
        [0.1],
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_intermediate_tables_are_written_to_configured_shared_dir(spark, shared_dir):
    with scratch_folder(spark) as scratch:
        assert collect_sorted_rows(
            materialize(create_key_value_df(spark, a=1), scratch)
        ) == [("a", 1)]
        assert shared_dir in Path(scratch.path).parents
        assert list(Path(scratch.path).rglob("*.parquet"))
    assert not Path(scratch.path).exists()
