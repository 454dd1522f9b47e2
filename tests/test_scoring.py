"""Test payloads, broadcast and shuffle scoring, the latest-models table, and batch catch-up."""

import json
from functools import partial
from itertools import pairwise

import numpy as np
import pytest

from tests.compare import assert_same_rows, rows_of
from tests.made_up import payload, read_rows, make_model_upload, write_tables
from tripcast.models.geometry import find_nearest_neighbors
from tripcast.models.payloads import parse_payload, create_untrained_models
from tripcast.models.scoring import Scorer
from tripcast.operators.audits import find_missing_offsets
from tripcast.plans import features, models
from tripcast.sources.tables import read_logs, read_table

LEAF = {"value": 1.0}


def split(left, right, feature=0):
    return {"feature": feature, "threshold": 0.0, "left": left, "right": right}


@pytest.mark.parametrize(
    "text",
    [
        None,
        "[]",
        payload("linear", weights=[0] * 6, intercept=1)[:-1],
        payload("forest", nodes=[LEAF]),
        payload("linear", weights=[0] * 6),
        payload("linear", weights=[0] * 5, intercept=1),
        payload("linear", weights=[None] * 6, intercept=1),
        payload("tree", nodes=[LEAF], sd=None),
        payload("tree", nodes=[]),
        payload("tree", nodes=[{}]),
        payload("tree", nodes=[7]),
        payload("tree", nodes=[split(1, 2), LEAF]),
        payload("tree", nodes=[split(1, -1), LEAF]),
        payload("tree", nodes=[split(1, 0), LEAF]),
        payload("tree", nodes=[split(1, 2, feature=6), LEAF, LEAF]),
        payload("neighbors", points=[], durations=[]),
        payload("neighbors", k=5, points=[[0] * 6], durations=[1, 2]),
    ],
)
def test_invalid_payload_parses_to_none(text):
    assert parse_payload(text) is None


def test_payload_serialization_round_trip(awkward_dir):
    inputs = np.random.default_rng(0).normal(size=(50, 6))
    payloads = [row["payload"] for row in read_rows(awkward_dir, "model_store")]
    stored_models = filter(None, map(parse_payload, payloads))
    for model in stored_models:
        assert json.loads(model.payload(12))["samples"] == 12
        assert (
            parse_payload(model.payload(12)).predict(inputs) == model.predict(inputs)
        ).all()
    assert not any(
        model.predict(inputs).any() for model in create_untrained_models().values()
    )


@pytest.mark.parametrize("offset", [0.0, 1e6])
def test_nearest_neighbors_match_brute_force_and_break_ties_by_index(offset):
    rng = np.random.default_rng(1)
    points, queries = (
        rng.integers(0, 3, (size, 6)) / 10 + offset for size in (700, 400)
    )
    distances = np.linalg.norm(queries[:, None] - points, axis=2).round(9)
    expected = np.argsort(distances, axis=1, kind="stable")[:, :5]
    assert (find_nearest_neighbors(points, queries, 5)[0] == expected).all()


def test_shuffle_scoring_matches_broadcast_scoring(spark, awkward_dir):
    store_df = read_table(spark, awkward_dir, "model_store")
    features_df = features.features(spark, awkward_dir)
    broadcast_scorer = Scorer(store_df)
    shuffle_scorer = Scorer(store_df, max_broadcast_bytes=0)
    expected = rows_of(broadcast_scorer.score(broadcast_scorer.fan_out(features_df)))
    assert len({(row["model"], row["model_version"]) for row in expected}) == 10
    assert_same_rows(
        rows_of(shuffle_scorer.score(shuffle_scorer.fan_out(features_df))), expected
    )


def test_offsets_are_contiguous_and_match_for_broadcast_and_shuffle_scoring(
    spark, awkward_dir, folder, monkeypatch
):
    def score_and_collect_offsets(name):
        models.score_all_models(spark, awkward_dir, folder / name)
        appended_df = spark.read.parquet(
            (folder / name / "predictions.parquet/batch_id=0").path
        )
        return sorted(
            appended_df.select(
                "partition_no", "record_offset", "trip_id", "model"
            ).collect()
        )

    broadcast_offsets = score_and_collect_offsets("broadcast")
    monkeypatch.setattr(
        "tripcast.models.catch_up.Scorer", partial(Scorer, max_broadcast_bytes=0)
    )
    assert score_and_collect_offsets("shuffled") == broadcast_offsets
    for previous, current in pairwise(broadcast_offsets):
        assert (
            current.partition_no > previous.partition_no
            or current[1] == previous[1] + 1
        )


def test_latest_model_versions_never_decrease(spark, tmp_path, folder):
    def upsert(name, *versions):
        uploads = [
            make_model_upload(*version, 0, payload("tree", nodes=[LEAF]))
            for version in versions
        ]
        data_dir = write_tables(tmp_path / name, model_store=uploads)
        latest_df = models.latest_models(spark, data_dir, folder)
        return sorted((row.model, row.model_version) for row in latest_df.collect())

    assert upsert("first", ("a", 2), ("b", 1)) == [("a", 2), ("b", 1)]
    files = sorted((tmp_path / "work").rglob("*"))
    assert (
        upsert("again", ("a", 2), ("b", 1))
        == upsert("older", ("a", 1))
        == [("a", 2), ("b", 1)]
    )
    assert sorted((tmp_path / "work").rglob("*")) == files
    assert upsert("newer", ("a", 1), ("b", 4), ("c", 0)) == [
        ("a", 2),
        ("b", 4),
        ("c", 0),
    ]


def test_catch_up_appends_predictions_exactly_once(
    spark, awkward_dir, folder, tmp_path
):
    scored_rows = rows_of(models.score_all_models(spark, awkward_dir, folder))
    assert scored_rows
    assert models.score_all_models(spark, awkward_dir, folder).isEmpty()

    before_df, after_df = (
        read_table(spark, path, "predictions") for path in (awkward_dir, folder.path)
    )
    appended_df = after_df.exceptAll(before_df)
    assert (
        appended_df.count() == len(scored_rows) == after_df.count() - before_df.count()
    )
    logged_features_df = appended_df.select("trip_id", "features.*").distinct()
    assert_same_rows(
        rows_of(logged_features_df), rows_of(features.features(spark, awkward_dir))
    )

    id_cols = ["partition_no", "record_offset"]
    assert appended_df.select(id_cols).subtract(
        before_df.select(id_cols)
    ).count() == len(scored_rows)
    gaps = [
        rows_of(
            find_missing_offsets(read_logs(spark, awkward_dir)._replace(predictions=df))
        )
        for df in (before_df, after_df)
    ]
    assert_same_rows(*gaps)
