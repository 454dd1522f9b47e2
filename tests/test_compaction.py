"""Check that log compaction preserves view results and accounts for every dropped record."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, rows_of
from tripcast.operators import compaction
from tripcast.plans import features, monitoring, topics
from tripcast.schemas import TYPED_TABLES
from tripcast.sources.storage import get_current_generation
from tripcast.sources.tables import read_table

VIEWS = [
    features.features,
    features.learning_queue,
    monitoring.model_perf,
    monitoring.ops_perf,
    monitoring.prediction_times,
]


def test_compaction_preserves_views_and_writes_each_record_once(
    spark, awkward_dir, folder
):
    topics.compact_logs(spark, awkward_dir, folder)
    compacted_dir = get_current_generation(folder).path
    for view in VIEWS:
        assert_same_rows(
            rows_of(view(spark, compacted_dir)), rows_of(view(spark, awkward_dir))
        )
    for table in TYPED_TABLES:
        log_df = read_table(spark, awkward_dir, table)
        dropped_df = spark.read.parquet(
            f"{compacted_dir}/dropped_{table}.parquet"
        ).select(log_df.columns)
        written_rows = rows_of(read_table(spark, compacted_dir, table)) + rows_of(
            dropped_df
        )
        assert sorted(map(repr, written_rows)) == sorted(
            set(map(repr, rows_of(log_df)))
        )
        partition_dirs = list(
            Path(compacted_dir, f"{table}.parquet").glob("received_date=*")
        )
        assert {len(list(path.glob("*.parquet"))) for path in partition_dirs} == {1}

    rerun_report_df = topics.compact_logs(spark, compacted_dir, folder)
    assert rerun_report_df.filter(col("kept") != col("rows_read")).isEmpty()
    assert get_current_generation(folder).path != compacted_dir


def test_failed_compaction_publishes_no_generation(
    spark, awkward_dir, folder, monkeypatch
):
    original_write = compaction._write_by_date

    def write_with_injected_failure(df, target):
        if target.path.endswith("dropped_predictions.parquet"):
            raise OSError("made-up failure")
        original_write(df, target)

    monkeypatch.setattr(compaction, "_write_by_date", write_with_injected_failure)
    with pytest.raises(OSError, match="made-up"):
        topics.compact_logs(spark, awkward_dir, folder)
    assert get_current_generation(folder) is None
