"""Tests for batch model training, using brute-force references and accuracy on held-out trips."""

from datetime import datetime, time, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor

from tests.brute_force import (
    to_feature_label_arrays,
    trips_completed_before,
    labelled_trips,
    mean_and_sd,
    mean_absolute_error,
    ridge,
    trips_with_valid_features,
)
from tests.compare import assert_same_rows, rows_of
from tests.made_up import create_samples_df, read_rows, write_tables
from tripcast.models.least_absolute import least_absolute
from tripcast.models.linear import TERMS
from tripcast.models.moments import Moments, compute_moments_by_group, compute_moments
from tripcast.models.neighbors import find_similar_trips
from tripcast.models.payloads import MAX_DEPTH, Scaler, TreeModel, parse_payload
from tripcast.models.tree import extract_nodes
from tripcast.plans import models
from tripcast.schemas import FEATURES, TYPED_TABLES
from tripcast.sources.storage import get_current_generation


def test_merged_moments_are_numerically_stable_with_large_mean(spark):
    rng = np.random.default_rng(0)
    x = rng.normal([1e7, 0.1, -74, 0, 0, 0], [1, 0, 1e-3, 1e-9, 1, 1], (900, 6))
    group_moments = compute_moments_by_group(
        create_samples_df(spark, x, np.arange(900.0) % 7), "duration"
    )
    scaler = sum(group_moments.values(), Moments.empty()).scaler()
    np.testing.assert_allclose([scaler.mean, scaler.sd], mean_and_sd(x), rtol=1e-8)


def test_fit_excludes_feature_with_variance_overflow(spark):
    x = np.random.default_rng(0).normal(size=(200, 6))
    x[:, 4] = 0.0
    y = 600 + 50 * x[:, 2]
    intercept, weights = ridge(x, y)
    x[7, 4] = 1e300
    model = parse_payload(
        compute_moments(create_samples_df(spark, x, y)).ridge().payload(len(y))
    )
    assert np.isfinite([model.scaler.mean, model.scaler.sd]).all()
    assert [model.intercept, *model.weights] == pytest.approx(
        [intercept, *weights], abs=1e-9
    )


def test_daily_linear_predictions_match_reference(spark, any_dir):
    trips = trips_with_valid_features(any_dir, "linear-regression")
    expected = []
    dated_trips = [trip for trip in trips if trip["pick_up_at"]]
    for day in {trip["pick_up_at"].date() for trip in dated_trips}:
        x, y = to_feature_label_arrays(trips_completed_before(trips, day))
        day_trips = [trip for trip in dated_trips if trip["pick_up_at"].date() == day]
        predictions = np.zeros(len(day_trips))
        if len(y):
            (mean, sd), (intercept, weights) = mean_and_sd(x), ridge(x, y)
            predictions = np.maximum(
                intercept
                + (to_feature_label_arrays(day_trips)[0] - mean) / sd @ weights,
                0,
            )
        expected += [
            {
                "trip_id": trip["trip_id"],
                "training_samples": len(y),
                "prediction": prediction,
            }
            for trip, prediction in zip(day_trips, predictions.tolist())
        ]
    assert_same_rows(
        rows_of(models.linreg_predict(spark, any_dir)), expected, absolute=1e-8
    )


def test_online_gradient_descent_matches_reference(spark, any_dir):
    samples = labelled_trips(trips_with_valid_features(any_dir, "linear-regression"))
    hours = np.array(
        [s["drop_off_at"].replace(minute=0, second=0, microsecond=0) for s in samples]
    )
    (x, y), coefficients, expected = to_feature_label_arrays(samples), np.zeros(7), []
    for hour in sorted(set(hours)):
        mean, sd = mean_and_sd(x[hours <= hour])
        design = np.insert((x[hours == hour] - mean) / sd, 0, 1.0, axis=1)
        residuals = design @ coefficients - y[hours == hour]
        coefficients = coefficients - 0.01 * 2 * residuals @ design / len(residuals)
        metrics = {
            "samples": len(residuals),
            "error_before": float(np.abs(residuals).mean()),
        }
        expected.append(
            {"hour_start": hour, **metrics, **dict(zip(TERMS, coefficients.tolist()))}
        )
    assert_same_rows(
        rows_of(models.linreg_online_descent(spark, any_dir)), expected, absolute=1e-9
    )


def get_verified_error(row, x, y):
    """Return the row's mean absolute error after verifying it against the row's coefficients."""
    predictions = np.insert(x, 0, 1.0, axis=1) @ [row[term] for term in TERMS]
    assert row["samples"] == len(y)
    assert row["mean_absolute_error"] == pytest.approx(
        np.abs(predictions - y).mean(), 1e-9, 1e-8
    )
    return row["mean_absolute_error"]


def test_least_absolute_error_is_close_to_irls_reference(spark, data_dir):
    x, y = to_feature_label_arrays(
        labelled_trips(trips_with_valid_features(data_dir, "linear-regression"))
    )
    mean, sd = mean_and_sd(x)
    design = np.insert((x - mean) / sd, 0, 1.0, axis=1)
    weights = np.ones(len(y))
    for _ in range(500):
        abs_errors = np.abs(
            design @ np.linalg.lstsq(design * weights[:, None], y * weights)[0] - y
        )
        weights = np.maximum(abs_errors, 1e-6) ** -0.5
    (row,) = rows_of(models.linreg_least_absolute(spark, data_dir))
    assert get_verified_error(row, x, y) <= 1.01 * abs_errors.mean()


@pytest.mark.parametrize("count", [1, 5, 13])
def test_least_absolute_error_is_close_to_brute_force_optimum(spark, count):
    rng = np.random.default_rng(count)
    x = rng.normal(size=(count, 6)) * [1, 1, 0.05, 1e-5, 1, 1]
    y = 600 + 9000 * x[:, 2] + 60 * rng.standard_cauchy(count)
    design = np.insert(x, 0, 1.0, axis=1)
    subsets = map(list, combinations(range(count), 7))
    exact_fits = [np.linalg.solve(design[subset], y[subset]) for subset in subsets]
    min_error = min(
        (np.abs(design @ fit - y).mean() for fit in exact_fits), default=0.0
    )
    (row,) = rows_of(least_absolute(create_samples_df(spark, x, y)))
    assert get_verified_error(row, x, y) <= 1.01 * min_error + 1e-8


def test_least_absolute_fit_without_samples(spark, empty_dir):
    (row,) = rows_of(models.linreg_least_absolute(spark, empty_dir))
    assert list(row.values()) == [0] + [None] * 8


def test_weekly_trees_train_on_prior_weeks(spark, any_dir):
    trips = {
        t["trip_id"]: t
        for t in trips_with_valid_features(any_dir, "decision-tree")
        if t["pick_up_at"]
    }
    rows = rows_of(models.tree_predict(spark, any_dir))
    labels = {}
    predictions = {}
    assert sorted(row["trip_id"] for row in rows) == sorted(trips)
    for row in rows:
        trip = trips[row["trip_id"]]
        week_start = trip["pick_up_at"].date() - timedelta(trip["pick_up_at"].weekday())
        if week_start not in labels:
            labels[week_start] = to_feature_label_arrays(
                trips_completed_before(list(trips.values()), week_start)
            )[1]
        assert (row["training_samples"], row["duration"]) == (
            len(labels[week_start]),
            trip["duration"],
        )
        if row["training_samples"]:
            assert row["baseline"] == pytest.approx(labels[week_start].mean())
            assert 0 <= row["prediction"] <= labels[week_start].max()
        else:
            assert (row["baseline"], row["prediction"]) == (None, 0)
        assert (
            predictions.setdefault((week_start, *trip["x"]), row["prediction"])
            == row["prediction"]
        )


def test_weekly_trees_beat_baseline_without_label_leakage(spark, sample_dir, tmp_path):
    rows = rows_of(models.tree_predict(spark, sample_dir))
    eval_rows = [row for row in labelled_trips(rows) if row["training_samples"] >= 1000]
    assert mean_absolute_error(eval_rows, "prediction") < 0.75 * mean_absolute_error(
        eval_rows, "baseline"
    )

    tables = {name: read_rows(sample_dir, name) for name in TYPED_TABLES}
    last_date = max(
        row["pick_up_at"] for row in tables["pick_ups"] if row["pick_up_at"]
    ).date()
    for row in tables["drop_offs"]:
        if row["drop_off_at"] and row["drop_off_at"].date() >= last_date - timedelta(
            last_date.weekday()
        ):
            row["drop_off_at"] = None
    masked_rows = rows_of(models.tree_predict(spark, write_tables(tmp_path, **tables)))
    predictions = [
        {row["trip_id"]: row["prediction"] for row in run}
        for run in (rows, masked_rows)
    ]
    assert predictions[0] == pytest.approx(predictions[1], rel=1e-12)


def assert_exact_nearest_neighbors(rows, trips):
    samples = labelled_trips(trips)
    query_trips = [trip for trip in trips if trip["duration"] is None]
    assert len(rows) == len(query_trips) * min(5, len(samples))
    if not rows:
        return
    (x, y), index_by_trip_id = to_feature_label_arrays(samples), {
        s["trip_id"]: i for i, s in enumerate(samples)
    }
    by_trip_and_rank = {(row["trip_id"], row["place"]): row for row in rows}
    for query_trip in query_trips:
        distances = np.linalg.norm((x - query_trip["x"]) / mean_and_sd(x)[1], axis=1)
        neighbors = [
            by_trip_and_rank[query_trip["trip_id"], rank + 1]
            for rank in range(min(5, len(y)))
        ]
        neighbor_indices = [
            index_by_trip_id[row["neighbor_trip_id"]] for row in neighbors
        ]
        assert len(set(neighbor_indices)) == len(neighbor_indices)
        assert [row["duration"] for row in neighbors] == y[neighbor_indices].tolist()
        for expected in (distances[neighbor_indices], np.sort(distances)[:5]):
            np.testing.assert_allclose(
                [row["distance"] for row in neighbors], expected, atol=1e-9
            )


def test_full_history_knn_is_exact(spark, any_dir):
    rows = rows_of(models.knn_full_history(spark, any_dir))
    assert_exact_nearest_neighbors(
        rows, trips_with_valid_features(any_dir, "nearest-neighbors")
    )


@pytest.mark.parametrize(
    ("samples", "layout"),
    [
        (3, {}),
        (3000, {}),
        (3000, {"cell_samples": 40}),
        (3000, {"cell_samples": 90, "max_cells": 8}),
    ],
)
def test_full_history_knn_is_exact_across_cells_and_shards(spark, samples, layout):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(samples + 300, 6)).round(1)
    x[::3] = x[0]
    y = [float(i) for i in range(samples)] + [None] * 300
    rows = rows_of(find_similar_trips(create_samples_df(spark, x, y), **layout))
    trips = [
        {"trip_id": str(i), "x": x[i], "duration": label} for i, label in enumerate(y)
    ]
    assert_exact_nearest_neighbors(rows, trips)


def test_offline_evaluation_holds_out_final_week(spark, any_dir, folder):
    def is_valid(trip):
        required = [trip[name] for name in trip.keys() - {"vendor_id", "dispatch_note"}]
        return (
            None not in required
            and np.isfinite([v for v in required if isinstance(v, float)]).all()
        )

    valid_trips = filter(is_valid, read_rows(any_dir, "trips"))
    trips = [(trip["pickup_datetime"], trip["trip_duration"]) for trip in valid_trips]
    cutoff = trips and datetime.combine(max(trips)[0].date() - timedelta(6), time())
    y_train = [
        duration
        for start, duration in trips
        if max(start, start + timedelta(seconds=duration)) < cutoff
    ]
    y_test = np.array([duration for start, duration in trips if start >= cutoff])

    report = rows_of(models.offline_model_test(spark, any_dir, folder))
    predictions = read_rows(get_current_generation(folder).path, "test_predictions")
    assert len(report) == 3
    for row in report:
        assert (row["training_trips"], row["test_trips"]) == (len(y_train), len(y_test))
        model_predictions = [
            prediction
            for prediction in predictions
            if prediction["model"] == row["model"]
        ]
        assert len(model_predictions) == len(y_test)
        if trips:
            assert row["baseline_error"] == pytest.approx(
                np.abs(y_test - np.mean(y_train)).mean()
            )
            assert row["test_error"] == pytest.approx(
                mean_absolute_error(model_predictions, "prediction")
            )
        else:
            assert row["baseline_error"] is row["test_error"] is None


def test_offline_models_beat_baseline_and_meet_store_size_limits(
    spark, sample_dir, folder
):
    for row in rows_of(models.offline_model_test(spark, sample_dir, folder)):
        assert row["test_error"] < 0.75 * row["baseline_error"]
    model_rows = rows_of(
        models.latest_models(spark, get_current_generation(folder).path)
    )
    models_by_kind = {row["kind"]: parse_payload(row["payload"]) for row in model_rows}
    assert models_by_kind["linear"].weights.any()
    assert 1 < models_by_kind["tree"].depth <= MAX_DEPTH
    assert (models_by_kind["neighbors"].k, len(models_by_kind["neighbors"].points)) == (
        5,
        1000,
    )
    assert all(len(row["payload"]) <= 60_000 for row in model_rows)


def test_extracted_tree_matches_spark_ml_predictions(spark):
    x = np.random.default_rng(0).normal(size=(500, 6)) * [1, 1, 1e-7, 1e9, 1, 1]
    y = np.abs(x[:, 2] * 1e9 + x[:, 3] * 1e-7).tolist()
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    features_df = assembler.transform(create_samples_df(spark, x, y))
    spark_model = DecisionTreeRegressor(labelCol="duration", maxDepth=6).fit(
        features_df
    )
    expected = [row.prediction for row in spark_model.transform(features_df).collect()]
    assert (
        TreeModel(Scaler.identity(), extract_nodes(spark_model)).predict(x).tolist()
        == expected
    )


def test_least_absolute_fit_raises_if_not_converged(spark, monkeypatch):
    rng = np.random.default_rng(0)
    samples_df = create_samples_df(
        spark, rng.normal(size=(200, 6)), rng.lognormal(0, 3, 200).tolist()
    )
    monkeypatch.setattr("tripcast.models.least_absolute.MAX_PASSES", 1)
    with pytest.raises(ArithmeticError):
        least_absolute(samples_df)
