"""Check query results against hand-calculated values for a few synthetic trips."""

import math

import pytest

from tests.made_up import (
    as_log,
    make_drop_off,
    payload,
    make_pick_up,
    prediction,
    make_model_upload,
    write_tables,
)
from tripcast.plans import features, models, monitoring

# Standardises (3, weekend, 0.5, 7, 0, 0) to (1, 1, 2, 7, 0, 0); an sd of 0 is treated as 1.
SCALER = {"mean": [1, 0, 0.1, 0, 0, 0], "sd": [2, 1, 0.2, 0, 1, 1]}
LOGGED_FEATURES = {"usual": (3, True, 0.5, 7.0, 0.0, 0.0), "unknown": (None,) * 6}


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


@pytest.fixture(scope="module")
def saturday(tmp_path_factory):
    """Trips a to c have predictions and take 600 s each. x to z have none; z has no drop-off."""
    return write_tables(
        tmp_path_factory.mktemp("saturday"),
        pick_ups=as_log(
            [
                *(
                    make_pick_up(trip_id, minute)
                    for trip_id, minute in [("a", 0), ("b", 20), ("c", 40)]
                ),
                make_pick_up("x", 360, distance=6),
                make_pick_up("y", 370, distance=9, passengers=2),
                make_pick_up("y", 371, distance=99),
                make_pick_up("z", 720, distance=1),
            ]
        ),
        drop_offs=as_log(
            [
                make_drop_off(*args)
                for args in [("a", 10), ("b", 30), ("c", 50), ("x", 370), ("y", 375)]
            ]
        ),
        predictions=as_log(
            [
                prediction("a", "m", 1, 610.0),
                prediction("a", "n", 2, 570.0),
                prediction("b", "m", 21, 700.0),
                prediction("b", "n", 21, 600.0),
                prediction("c", "m", 41, 590.0),
                prediction("c", "n", 41, 630.0),
                prediction("c", "n", 43, 0.0),
            ]
        ),
        model_store=[
            make_model_upload(name, 0, -1, payload("tree", nodes=[{"value": 0}]))
            for name in "mn"
        ],
    )


def test_features(spark, saturday):
    # Hour 6 has speeds of 6 / 600 and 9 / 300; hour 12 has none.
    hour_6_cos_sin, hour_12_cos_sin = (
        (math.cos(angle), math.sin(angle)) for angle in (1.57075, 3.1415)
    )
    assert collect_sorted_rows(features.features(spark, saturday), "*") == [
        pytest.approx(("x", 1, True, 6, 0.02, *hour_6_cos_sin)),
        pytest.approx(("y", 2, True, 9, 0.02, *hour_6_cos_sin)),
        pytest.approx(("z", 1, True, 1, 0, *hour_12_cos_sin)),
    ]


def test_model_perf(spark, saturday):
    errors = collect_sorted_rows(
        monitoring.model_perf(spark, saturday), "model", "mean_absolute_error"
    )
    assert errors == [("m", (10 + 100 + 10) / 3), ("n", (30 + 0 + 30) / 3)]


def test_ops_perf(spark, saturday):
    assert collect_sorted_rows(monitoring.ops_perf(spark, saturday), "*") == [
        ((120 + 60 + 180) / 3, 5, 1)
    ]


def test_best_model_asof(spark, saturday):
    # The mean absolute error is 10 for m and 30 for n after trip a, then 55 and 15 after trip b.
    model_by_trip = dict(
        collect_sorted_rows(
            monitoring.best_model_asof(spark, saturday), "trip_id", "model"
        )
    )
    assert (model_by_trip.get("a"), model_by_trip["b"], model_by_trip["c"]) == (
        None,
        "m",
        "n",
    )


@pytest.mark.parametrize(
    ("query", "kind", "fields", "expected"),
    [
        (
            models.score_linear,
            "linear",
            {"weights": [10, 20, 30, 1, 5, 5], "intercept": -4},
            {"usual": -4 + 10 + 20 + 60 + 7, "unknown": 0},
        ),
        (
            models.score_tree,
            "tree",
            {
                "nodes": [
                    {"feature": 2, "threshold": 0, "left": 1, "right": 2},
                    {"value": 100},
                    {"value": 900},
                ]
            },
            {"usual": 900, "unknown": 100},
        ),
        (
            models.score_neighbors,
            "neighbors",
            {
                "k": 2,
                "points": [[0, 0, 0, speed, 0, 0] for speed in (0, 4, 8)],
                "durations": [100, 200, 600],
            },
            {"usual": (200 + 600) / 2, "unknown": (100 + 200) / 2},
        ),
    ],
)
def test_scoring(spark, tmp_path, query, kind, fields, expected):
    data_dir = write_tables(
        tmp_path,
        predictions=as_log(
            [
                prediction(trip_id, "m", 0, features=LOGGED_FEATURES[trip_id])
                for trip_id in LOGGED_FEATURES
            ]
        ),
        model_store=[make_model_upload("m", 1, 0, payload(kind, **SCALER, **fields))],
    )
    assert dict(
        collect_sorted_rows(query(spark, data_dir), "trip_id", "prediction")
    ) == pytest.approx(expected)
