"""Test the ingest, inference, learning and monitoring services, individually and end to end."""

import json
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import length

from tests.compare import assert_matches_sql, assert_same_rows, rows_of, run_sql
from tests.interruptions import (
    failing_after_each_write_of,
    replay_with_interruptions,
    retry_on_injected_failure,
)
from tests.made_up import (
    append_parquet_file,
    as_log,
    as_record,
    at,
    make_drop_off,
    payload,
    make_pick_up,
    prediction,
    read_rows,
    make_model_upload,
    write_tables,
)
from tripcast.models.payloads import create_untrained_models
from tripcast.plans import models, streams, streams_sql, topics_sql
from tripcast.schemas import FEATURES, RAW_TABLES, RECORD_ID
from tripcast.sources.tables import read_table_streams, read_logs, read_table
from tripcast.streaming.history import run_unordered_backfill, run_ordered_backfill
from tripcast.streaming.inference import InferenceService
from tripcast.streaming.ingest import IngestService
from tripcast.streaming.learning import LearningService
from tripcast.streaming.monitoring import MonitoringService
from tripcast.streaming.rollout import ModelRollout

CONSTANT_MODEL_UPLOAD = make_model_upload(
    "m", 1, 0, payload("tree", nodes=[{"value": 7}])
)


def consume_in_thirds(create_service, data_dir, input_dir):
    """Feed the topics to a service in three unordered parts, injecting failures in the second."""

    def resume():
        service = create_service()
        run_unordered_backfill(service, str(input_dir))
        return service

    with failing_after_each_write_of(1, create_service().folder):
        for part in range(3):
            for table in RAW_TABLES:
                append_parquet_file(
                    input_dir, table, read_rows(data_dir, table)[part::3]
                )
            service = retry_on_injected_failure(resume)
    return service


def assert_quarantined(quarantined_df, data_dir):
    actual_df = quarantined_df.select(
        "topic",
        *RECORD_ID,
        "received_at",
        "reason",
        length("record_value").alias("value_bytes"),
    )
    assert_matches_sql(actual_df, topics_sql.REJECTED_RECORDS, data_dir)


def send(data_dir, table, rows, first_offset=0):
    append_parquet_file(
        data_dir, table, [as_record(row) for row in as_log(rows, first_offset)]
    )


def test_ingest_stores_each_record_once(spark, awkward_dir, folder, tmp_path):
    existing_logs = read_logs(spark, awkward_dir)
    service = consume_in_thirds(
        lambda: IngestService(folder, existing_logs), awkward_dir, tmp_path
    )
    assert_matches_sql(service.result(), streams_sql.INGEST_TOPICS, awkward_dir)
    assert_quarantined(service.quarantine.read(), awkward_dir)
    for table, reference_sql in [
        ("pick_ups", streams_sql.MERGED_PICK_UPS),
        ("drop_offs", streams_sql.MERGED_DROP_OFFS),
        ("predictions", streams_sql.MERGED_PREDICTIONS),
    ]:
        expected = sorted(map(repr, rows_of(run_sql(reference_sql, awkward_dir))))
        assert (
            sorted(map(repr, rows_of(spark.sql(f"SELECT * FROM {table}")))) == expected
        )


def assert_each_trip_logged_once(spark, service, data_dir):
    assert_matches_sql(service.result(), streams_sql.INFERENCE_SERVICE, data_dir)
    assert_quarantined(service.quarantined(), data_dir)

    expected = {
        f"{row['trip_id']}#{row['model']}": {
            "features": {name: row[name] for name in FEATURES},
            "prediction": row["prediction"],
        }
        for row in rows_of(service.result())
    }
    records = rows_of(read_table(spark, service.folder.path, "prediction_topic"))
    assert {
        r["record_key"].decode(): json.loads(r["record_value"]) for r in records
    } == expected
    for partition, size in Counter(
        record["partition_no"] for record in records
    ).items():
        offsets = [
            r["record_offset"] for r in records if r["partition_no"] == partition
        ]
        assert sorted(offsets) == list(range(size))


def test_inference_scores_each_trip_exactly_once_across_interruptions(
    spark, awkward_dir, folder
):
    def create_service():
        return InferenceService(
            folder, lambda: read_table(spark, awkward_dir, "model_store")
        )

    service = replay_with_interruptions(create_service, awkward_dir, slices=5)
    assert_each_trip_logged_once(spark, service, awkward_dir)


def test_inference_bootstraps_from_large_existing_log_in_multiple_batches(
    spark, awkward_dir, folder, tmp_path, monkeypatch
):
    for table in (*RAW_TABLES, "model_store"):
        for part in range(3):
            append_parquet_file(tmp_path, table, read_rows(awkward_dir, table)[part::3])
    monkeypatch.setattr("tripcast.streaming.history.SLICE_BYTES_PER_CORE", 1)
    monkeypatch.setattr("tripcast.streaming.history.MIN_PARTITION_BYTES", 30_000)
    service = InferenceService(
        folder, lambda: read_table(spark, awkward_dir, "model_store")
    )
    run_ordered_backfill(service, str(tmp_path), slices=2)
    assert (folder / "earlier_log" / "decoded").numbered("batch_id=") == [0, 1, 2]
    assert_each_trip_logged_once(spark, service, awkward_dir)


def test_trip_and_features_are_buffered_until_valid_model_exists(
    spark, folder, tmp_path
):
    data_dir = write_tables(
        tmp_path, model_store=[make_model_upload("m", 0, 0, payload("tree"))]
    )

    def resume():
        service = InferenceService(
            folder, lambda: read_table(spark, data_dir, "model_store")
        )
        predictions = run_unordered_backfill(service, data_dir).collect()
        return sorted(
            (row.trip_id, row.avg_speed_by_hour, row.prediction) for row in predictions
        )

    send(
        tmp_path,
        "pick_up_topic",
        [make_pick_up("early", 0, distance=6), make_pick_up("taken", 1)],
    )
    assert resume() == []
    send(tmp_path, "drop_off_topic", [make_drop_off("early", 10)])
    send(tmp_path, "prediction_topic", [prediction("taken", "other", 2)])
    append_parquet_file(tmp_path, "model_store", [CONSTANT_MODEL_UPLOAD])
    assert resume() == [("early", 0.0, 7.0)]
    send(
        tmp_path,
        "pick_up_topic",
        [make_pick_up("early", 0, received=20), make_pick_up("late", 20)],
        2,
    )
    assert resume() == [("early", 0.0, 7.0), ("late", 0.01, 7.0)]


def test_pending_trips_are_scored_without_new_input(spark, folder, tmp_path):
    data_dir = write_tables(tmp_path)
    send(tmp_path, "pick_up_topic", [make_pick_up("1", 0)])
    service = InferenceService(
        folder, lambda: read_table(spark, data_dir, "model_store"), 0, False
    )
    with service.running(read_table_streams(spark, data_dir, service.reads)):
        service.catch_up()
        append_parquet_file(tmp_path, "model_store", [CONSTANT_MODEL_UPLOAD])
        service.tick()
        service.predictor.query.processAllAvailable()
    assert [row.prediction for row in service.result().collect()] == [7]


def test_rollout_recovers_from_interruptions(awkward_dir, folder):
    job = replay_with_interruptions(lambda: ModelRollout(folder), awkward_dir, slices=3)
    assert_matches_sql(job.result(), streams_sql.STREAM_MODEL_ROLLOUT, awkward_dir)


def test_rollout_scores_pending_trips_with_all_models_from_first_reload(
    folder, tmp_path
):
    def make_upload(model, version, second):
        return make_model_upload(
            model, version, second / 60, payload("tree", nodes=[{"value": version}])
        )

    uploads = [
        make_upload("a", 1, 61),
        make_upload("a", 2, 75),
        make_upload("b", 5, 90),
    ]
    data_dir = write_tables(
        tmp_path, pick_ups=as_log([make_pick_up("1", 0.5)]), model_store=uploads
    )
    served_df = run_ordered_backfill(
        ModelRollout(folder), data_dir, timedelta(seconds=10)
    )
    assert sorted(map(tuple, served_df.collect())) == [
        ("1", "a", 2, at(1.5), 60.0, 2.0),
        ("1", "b", 5, at(1.5), 60.0, 5.0),
    ]


@pytest.mark.parametrize(("reload_seconds", "second_value"), [(0, 2.0), (3600, 1.0)])
def test_inference_reloads_models_at_intervals(
    spark, folder, tmp_path, reload_seconds, second_value
):
    data_dir = write_tables(tmp_path)
    service = InferenceService(
        folder, lambda: read_table(spark, data_dir, "model_store"), reload_seconds
    )
    with service.running(read_table_streams(spark, data_dir, service.reads)):
        for version in (1, 2):
            model_payload = payload("tree", nodes=[{"value": version}])
            append_parquet_file(
                tmp_path,
                "model_store",
                [make_model_upload("m", version, 0, model_payload)],
            )
            pick_ups = [make_pick_up(str(version), version), make_pick_up("1", 0)]
            send(tmp_path, "pick_up_topic", pick_ups, 2 * version)
            service.catch_up()
    predictions = sorted(
        (row.trip_id, row.prediction) for row in service.result().collect()
    )
    assert predictions == [("1", 1.0), ("2", second_value)]


def test_learning_recovers_from_interruptions_and_publishes_loadable_models(
    spark, awkward_dir, folder, tmp_path
):
    store_df = read_table(spark, awkward_dir, "model_store")
    service = replay_with_interruptions(
        lambda: LearningService(folder, store_df), awkward_dir, 4
    )
    report = rows_of(service.result())
    uninterrupted_df = run_ordered_backfill(
        LearningService(folder / "straight", store_df), awkward_dir, 4
    )
    assert_same_rows(report, rows_of(uninterrupted_df))

    def get_model_kinds(data_dir):
        return dict(
            models.latest_models(spark, data_dir).select("model", "kind").collect()
        )

    assert get_model_kinds(folder.path) == get_model_kinds(awkward_dir)
    topics = {table: read_rows(awkward_dir, table) for table in RAW_TABLES}
    post_training_dir = write_tables(
        tmp_path / "after", **topics, model_store=rows_of(service.store.read())
    )
    published_df = (
        service.result().select("model", "published_version", "fit_error").dropna()
    )
    assert_matches_sql(published_df, streams_sql.FIT_ERRORS, post_training_dir)


def test_learning_trains_any_number_of_models(spark, tmp_path):
    untrained_models = list(create_untrained_models().values())
    uploads = [
        make_model_upload(f"m{i}", 0, 0, untrained_models[i % 3].payload(0))
        for i in range(300)
    ]
    data_dir = write_tables(tmp_path, model_store=uploads)
    send(tmp_path, "pick_up_topic", [make_pick_up(str(i), 0) for i in range(300)])
    send(tmp_path, "drop_off_topic", [make_drop_off(str(i), i) for i in range(300)])
    send(
        tmp_path,
        "prediction_topic",
        [prediction(str(i), f"m{i}", 0) for i in range(300)],
    )
    report = streams.learning_service(spark, data_dir).collect()
    stats_by_model = {
        row.model: (row.samples_learned, row.mean_duration, row.fit_error)
        for row in report
    }
    assert stats_by_model == {f"m{i}": (1, 60 * i, 0) for i in range(300)}


def test_final_dashboard_matches_reference_sql(spark, any_dir):
    dashboard_df = streams.monitoring_service(spark, any_dir)
    assert_matches_sql(
        dashboard_df.drop("delta"), streams_sql.DASHBOARD_FIGURES, any_dir
    )


def test_monitoring_handles_out_of_order_input_and_failures(
    spark, awkward_dir, folder, tmp_path
):
    service = consume_in_thirds(
        lambda: MonitoringService(folder), awkward_dir, tmp_path
    )
    assert_matches_sql(
        service.result().drop("delta"), streams_sql.DASHBOARD_FIGURES, awkward_dir
    )
    assert (
        service.dashboard.snapshots.read().filter("metric = 'prediction_lag'").count()
        == 3
    )
    assert_matches_sql(spark.table("ops_perf"), streams_sql.TOPIC_OPS_PERF, awkward_dir)
    assert_matches_sql(
        spark.table("model_perf"), streams_sql.TOPIC_MODEL_PERF, awkward_dir
    )


def test_deltas_are_relative_to_previous_refresh(folder, tmp_path):
    prediction_batches = [
        {"steady": 610.0, "improving": 700.0},
        {"improving": 600.5, "new": 0.0},
    ]
    for i, values in enumerate(prediction_batches):
        trip_id = str(i)
        send(tmp_path, "pick_up_topic", [make_pick_up(trip_id, 0)], i)
        send(tmp_path, "drop_off_topic", [make_drop_off(trip_id, 10)], i)
        predictions = [
            prediction(trip_id, model, 0.5, value) for model, value in values.items()
        ]
        send(tmp_path, "prediction_topic", predictions, 2 * i)
        dashboard_df = run_unordered_backfill(MonitoringService(folder), str(tmp_path))
    assert {row.metric: (row.display, row.delta) for row in dashboard_df.collect()} == {
        "prediction_lag": ("30.00s", None),
        "trips_completed": ("2", None),
        "trips_in_progress": ("0", None),
        "steady": ("10.00s", "+0.00"),
        "improving": ("50.25s", "-49.75"),
        "new": ("600.00s", None),
    }


def test_trip_updated_in_every_batch_is_counted_once(folder, tmp_path):
    send(tmp_path, "pick_up_topic", [make_pick_up("stuck", 0)])
    send(tmp_path, "drop_off_topic", [make_drop_off("stuck", 10)])
    # (minute received, value, expected lag, expected error); the third has the earliest timestamp.
    steps = [
        (2, 610.0, 120, 10),
        (3, 620.0, 180, 10),
        (1, 630.0, 180, 30),
        (5, 640.0, 300, 30),
    ]
    for offset, (minute, value, lag, error) in enumerate(steps):
        send(
            tmp_path,
            "prediction_topic",
            [prediction("stuck", "m", minute, value)],
            offset,
        )
        dashboard_df = run_unordered_backfill(MonitoringService(folder), str(tmp_path))
        assert dict(dashboard_df.select("metric", "metric_value").collect()) == {
            "prediction_lag": lag,
            "trips_completed": 1,
            "trips_in_progress": 0,
            "m": error,
        }


def test_superseded_outlier_does_not_affect_mean_error(folder, tmp_path):
    send(tmp_path, "pick_up_topic", [make_pick_up("1", 0), make_pick_up("2", 0)])
    send(tmp_path, "drop_off_topic", [make_drop_off("1", 10), make_drop_off("2", 10)])
    predictions = [prediction("1", "m", 1, 610), prediction("2", "m", 2, 1e18)]
    send(tmp_path, "prediction_topic", predictions)
    run_unordered_backfill(MonitoringService(folder), str(tmp_path))
    send(tmp_path, "prediction_topic", [prediction("2", "m", 1, 630)], 2)
    dashboard_df = run_unordered_backfill(MonitoringService(folder), str(tmp_path))
    assert dashboard_df.filter("metric = 'm'").first().display == "20.00s"


def test_monitoring_refreshes_every_second_by_default(spark, folder, empty_dir):
    service = MonitoringService(folder)
    with service.running(read_table_streams(spark, empty_dir, service.reads)):
        assert service.query._jsq.streamingQuery().trigger().intervalMs() == 1000
