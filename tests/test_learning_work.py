"""Tests that online learning keeps one state row per trip and merges partial moments correctly."""

import numpy as np
from pyspark.sql.functions import col

from tests.made_up import (
    MODELS,
    as_log,
    as_record,
    create_samples_df,
    make_drop_off,
    make_pick_up,
    prediction,
    write_tables,
)
from tripcast.models.moments import (
    Moments,
    compute_moments_by_group,
    summarize_by_model,
)
from tripcast.models.versions import create_untrained_store
from tripcast.streaming.history import run_ordered_backfill
from tripcast.streaming.learning import LearningService


def test_only_unknown_models_use_separate_state_rows(spark, folder, tmp_path):
    predictions = [
        prediction("a", model, minute)
        for model in [*MODELS, "other"]
        for minute in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        pick_up_topic=list(map(as_record, as_log([make_pick_up("a", 0)]))),
        drop_off_topic=list(map(as_record, as_log([make_drop_off("a", 10)]))),
        prediction_topic=list(map(as_record, as_log(predictions))),
    )
    service = LearningService(folder, create_untrained_store(spark))
    report = run_ordered_backfill(service, data_dir, 1).collect()
    counts = {row.model: (row.samples_learned, row.samples_skipped) for row in report}
    assert counts == {**dict.fromkeys(MODELS, (1, 0)), "other": (0, 1)}
    state_operators = [
        op
        for progress in service.query.recentProgress
        for op in progress.stateOperators
    ]
    assert sum(op.numRowsUpdated for op in state_operators) == 2


def test_merged_task_summaries_match_overall_moments(spark):
    x = np.random.default_rng(0).normal(
        [1e7, 0.1, -74, 0, 0, 0], [1, 0, 1e-3, 1, 1, 1], (900, 6)
    )
    x[0, 4] = 1e200
    model_col = (col("duration") % 2).cast("string")
    samples_df = (
        create_samples_df(spark, x, np.arange(900.0))
        .withColumn("model", model_col)
        .repartition(3)
    )
    expected_by_model = compute_moments_by_group(samples_df, "model")
    summaries = dict(summarize_by_model(samples_df).collect())
    assert summaries.keys() == expected_by_model.keys()
    for model, expected in expected_by_model.items():
        merged = sum(map(Moments.from_summary, summaries[model]), Moments.empty())
        assert merged.count == expected.count
        np.testing.assert_allclose(merged.scaler().sd, expected.scaler().sd, rtol=1e-8)
        np.testing.assert_allclose(
            merged.ridge().weights, expected.ridge().weights, atol=1e-5
        )
