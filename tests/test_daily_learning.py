"""Tests for daily model updates in the learning service, online tree and predict-learn loop."""

from collections import Counter

import numpy as np
import pytest

from tests.brute_force import (
    labelled_trips,
    mean_absolute_error,
    trips_with_valid_features,
)
from tests.compare import assert_matches_sql, assert_same_rows, rows_of, run_sql
from tests.interruptions import replay_with_interruptions
from tests.made_up import MODELS, read_rows
from tests.side_by_side import run_concurrently
from tripcast.models.payloads import MAX_DEPTH
from tripcast.plans import streams, streams_sql
from tripcast.sources.storage import new_scratch_path
from tripcast.streaming.inference import decode_trusted_predictions
from tripcast.streaming.loop import PredictLearnLoop


def interrupted_loop(spark, data_dir):
    work_dir = new_scratch_path(spark, "interrupted")
    step = streams.LEARNING_STEP
    return replay_with_interruptions(
        lambda: PredictLearnLoop(work_dir, 0), data_dir, step
    )


@pytest.fixture(scope="module")
def runs(spark, sample_dir, awkward_dir, empty_dir):
    cases = [
        (interrupted_loop, awkward_dir),
        (streams.adaptive_tree_online, sample_dir),
    ]
    for data_dir in (sample_dir, awkward_dir, empty_dir):
        cases += [
            (streams.predict_learn_loop, data_dir),
            (streams.learning_service, data_dir),
        ]
    return run_concurrently(spark, lambda case: case[0](spark, case[1]), cases)


def test_learning_service_counts_samples_per_model(runs, any_dir):
    report_df = runs[streams.learning_service, any_dir].result()
    counts_df = report_df.drop("published_version", "fit_error")
    assert_matches_sql(counts_df, streams_sql.LEARNING_COUNTS, any_dir)
    uploads = read_rows(any_dir, "model_store")
    for row in rows_of(report_df):
        if row["samples_learned"]:
            stored_versions = [
                upload["model_version"]
                for upload in uploads
                if upload["model"] == row["model"]
            ]
            assert row["published_version"] > max(stored_versions)
        else:
            assert row["published_version"] is row["fit_error"] is None
        if row["samples_learned"] >= 1000:
            assert row["fit_error"] < 0.75 * row["baseline_error"]


def test_online_tree_beats_mean_baseline_on_unseen_samples(runs, sample_dir):
    learning_curve = rows_of(
        runs[streams.adaptive_tree_online, sample_dir].result().orderBy("batch_id")
    )
    samples = labelled_trips(trips_with_valid_features(sample_dir, "decision-tree"))
    assert sum(point["samples"] for point in learning_curve) == len(samples)
    for point in learning_curve[1:]:
        assert point["error_before"] < 0.75 * point["baseline_error"]
        assert 1 < point["depth"] <= MAX_DEPTH
    assert (
        len({point["learned_at"].date() for point in learning_curve})
        == len(learning_curve)
        >= 21
    )
    assert learning_curve[-1]["branches_replaced"] > 0


def assert_no_label_leakage(rows, data_dir):
    trips_by_id = {
        t["trip_id"]: t
        for t in rows_of(run_sql(streams_sql.LABELS_AVAILABLE, data_dir))
    }
    prediction_keys = sorted((row["trip_id"], row["model"]) for row in rows)
    assert prediction_keys == sorted(
        (trip_id, model) for trip_id in trips_by_id for model in MODELS
    )
    for row in rows:
        trip = trips_by_id[row["trip_id"]]
        assert 0 <= row["labels_seen"] <= trip["labels_available"]
        assert (
            0 <= row["prediction"] < np.inf
            if row["labels_seen"]
            else row["prediction"] == 0
        )
        assert row.get("duration", trip["duration"]) == trip["duration"]
    assert sum(row["labels_seen"] > 0 for row in rows) >= 0.6 * len(rows)


def test_loop_learns_from_cold_start(runs, sample_dir):
    rows = rows_of(runs[streams.predict_learn_loop, sample_dir].result())
    assert_no_label_leakage(rows, sample_dir)
    assert len({row["labels_seen"] for row in rows if row["model"] == MODELS[0]}) >= 21
    for model in MODELS:
        post_warmup_rows = [
            r
            for r in labelled_trips(rows)
            if r["model"] == model and r["labels_seen"] >= 1000
        ]
        durations = np.array([row["duration"] for row in post_warmup_rows])
        assert (
            mean_absolute_error(post_warmup_rows, "prediction")
            < 0.75 * np.abs(durations - durations.mean()).mean()
        )


def test_loop_handles_empty_input(runs, empty_dir):
    assert runs[streams.predict_learn_loop, empty_dir].result().isEmpty()


def test_loop_resumes_without_duplicates(runs, awkward_dir):
    loop = runs[interrupted_loop, awkward_dir].result()
    assert_no_label_leakage(rows_of(loop.result()), awkward_dir)

    trips = rows_of(run_sql(streams_sql.LABELS_AVAILABLE, awkward_dir))
    duration_by_trip = {trip["trip_id"]: trip["duration"] for trip in trips}
    predictions = decode_trusted_predictions(loop.inference.output.read())
    logged_rows = rows_of(
        predictions.select("trip_id", "model", "features.*", "prediction")
    )
    joined_rows = [
        row | {"duration": duration_by_trip.get(row["trip_id"])} for row in logged_rows
    ]
    expected_counts = Counter(
        row["model"] for row in joined_rows if None not in row.values()
    )
    assert {
        row.model: row.samples_learned for row in loop.learning.result().collect()
    } == expected_counts
    for metric_row in loop.monitoring.result().filter("section = 'models'").collect():
        predictions = [
            row
            for row in labelled_trips(joined_rows)
            if row["model"] == metric_row.metric
        ]
        assert metric_row.metric_value == pytest.approx(
            mean_absolute_error(predictions, "prediction")
        )


def test_loop_output_is_independent_of_restarts_and_partition_count(runs, awkward_dir):
    resumed_loop = runs[interrupted_loop, awkward_dir].result()
    uninterrupted_df = runs[streams.predict_learn_loop, awkward_dir].result()
    assert_same_rows(
        rows_of(resumed_loop.result()), rows_of(uninterrupted_df), absolute=1e-6
    )
