"""End-to-end CLI tests, from backfilling archived trips to warm-starting inference."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.made_up import (
    append_parquet_file,
    as_log,
    make_drop_off,
    make_pick_up,
    prediction,
    read_rows,
    make_model_upload,
    write_tables,
)
from tripcast.cli import QUERIES, SERVICES, main
from tripcast.plans.views import register_views
from tripcast.schemas import FEATURES


@pytest.fixture
def command(spark, tmp_path_factory):
    def run_cli(*args):
        output_path = tmp_path_factory.mktemp("result") / "rows"
        main([*map(str, args), "--output", str(output_path)])
        return pq.read_table(output_path).to_pylist()

    return run_cli


def test_list_prints_all_queries_and_services(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES) + len(SERVICES)


def test_sql_and_query_commands_expose_same_views(spark, command, awkward_dir):
    for view in ("ops_perf", "features", "learning_queue"):
        sql_rows = command("sql", f"SELECT * FROM {view}", "--data", awkward_dir)
        query_rows = command("query", view, "--data", awkward_dir)
        assert (len(sql_rows), list(sql_rows[0])) == (
            len(query_rows),
            list(query_rows[0]),
        )
    assert "model_perf" in register_views(spark, awkward_dir)
    columns = spark.sql("SHOW COLUMNS FROM features").collect()
    assert [row.col_name for row in columns] == ["trip_id", *FEATURES]


def test_query_rejects_unsupported_option(command, awkward_dir):
    with pytest.raises(SystemExit, match="--partitions"):
        command("query", "features", "--data", awkward_dir, "--partitions", 2)


def test_service_resumes_unless_fresh_flag_is_set(command, tmp_path):
    def run_first_seen(data_dir, *flags):
        options = ["--data", data_dir, "--work", tmp_path / "work", "--once", *flags]
        rows = command("run", "first-seen", *options)
        return sorted(row["trip_id"] for row in rows)

    append_parquet_file(tmp_path / "a", "pick_ups", as_log([make_pick_up("1", 0)]))
    assert run_first_seen(tmp_path / "a") == ["1"]
    append_parquet_file(
        tmp_path / "a",
        "pick_ups",
        as_log([make_pick_up("1", 5), make_pick_up("2", 5)], 1),
    )
    assert run_first_seen(tmp_path / "a") == ["1", "2"]
    append_parquet_file(tmp_path / "b", "pick_ups", as_log([make_pick_up("2", 9)]))
    assert run_first_seen(tmp_path / "b", "--fresh") == ["2"]
    assert (tmp_path / "work" / "generation-1" / "output").exists()


def test_finish_emits_last_hourly_window(command, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        pick_ups=as_log([make_pick_up("1", 0)]),
        drop_offs=as_log([make_drop_off("1", 10)]),
        predictions=as_log([prediction("1", "m", 0)]),
        model_store=[make_model_upload("m", 0, 0, None)],
    )
    options = ["run", "best-model", "--data", data_dir, "--work", tmp_path / "work"]
    assert command(*options, "--once") == []
    assert [row["model"] for row in command(*options, "--finish")] == ["m"]
    assert [row["model"] for row in command(*options, "--fresh", "--replay", "6h")] == [
        "m"
    ]


def test_offline_trained_models_score_backfilled_trips(
    spark, command, awkward_dir, tmp_path
):
    topics_dir, training_dir, serving_dir = (
        tmp_path / name for name in ("topics", "trained", "served")
    )
    command("query", "backfill_topics", "--data", awkward_dir, "--work", topics_dir)
    command(
        "query", "offline_model_test", "--data", awkward_dir, "--work", training_dir
    )
    store_arg = (
        f"model_store={Path(training_dir, 'generation-1', 'model_store.parquet')}"
    )
    predictions = command(
        "run",
        "inference",
        "--data",
        topics_dir,
        "--table",
        store_arg,
        "--work",
        serving_dir,
        "--replay",
        2,
    )
    started_trips = [
        trip for trip in read_rows(awkward_dir, "trips") if trip["pickup_datetime"]
    ]
    assert len(predictions) == 3 * len(started_trips)

    topic_arg = f"prediction_topic={Path(serving_dir, 'generation-1', 'prediction_topic.parquet')}"
    metric_rows = command(
        "run",
        "monitoring",
        "--data",
        topics_dir,
        "--table",
        topic_arg,
        "--work",
        tmp_path / "m",
        "--once",
    )
    trip_count = sum(
        row["metric_value"] for row in metric_rows if "trips" in row["metric"]
    )
    assert trip_count == len(started_trips)
    (ops_metrics,) = command("sql", "SELECT * FROM ops_perf", "--data", tmp_path / "m")
    assert ops_metrics["trips_completed"] + ops_metrics["trips_in_progress"] == len(
        started_trips
    )
    service_dir = str(tmp_path / "m" / "generation-1")
    assert register_views(spark.newSession(), service_dir) == ["ops_perf", "model_perf"]
