"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from tripcast.plans import features, models, monitoring, topics
from tripcast.session import temporary_settings


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast joins disabled."""

    def explain(query) -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with temporary_settings(spark, settings):
            query(spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan: str) -> list[str]:
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


def test_decoding_uses_no_shuffles_or_python_udfs(plan_of):
    plan = plan_of(topics.decode_predictions)
    assert "Exchange" not in plan
    assert "Python" not in plan
    # Two from_json calls run only on records that fail the first parse; no filter duplicates a call.
    assert [
        line.count("from_json") for line in plan.splitlines() if "from_json" in line
    ] == [2, 1]


def test_model_perf_prunes_feature_and_coordinate_columns(plan_of):
    plan = plan_of(monitoring.model_perf)
    assert "features" not in plan
    assert "longitude" not in plan


def test_single_model_training_samples_shuffle_each_log_once(plan_of):
    plan = plan_of(models.linreg_suffstats)
    assert "EqualTo(model,linear-regression)" in plan
    assert shuffle_keys(plan) == ["drop_off_date", "trip_id", "trip_id", "trip_id"]
    assert plan.count("partial_min(") == 3


def test_ops_perf_history_scans_each_log_once(plan_of):
    plan = plan_of(monitoring.ops_perf_history)
    assert plan.count("FileScan") == 3
    assert "Join" not in plan


def test_linear_scoring_uses_no_python_udfs(plan_of):
    plan = plan_of(models.score_linear)
    assert "Python" not in plan
    assert shuffle_keys(plan) == ["trip_id, model"]


@pytest.mark.parametrize("query", [monitoring.worst_predictions, models.knn_predict])
def test_top_k_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        features.features_point_in_time,
        monitoring.rolling_model_perf,
        monitoring.best_model_asof,
        monitoring.missing_predictions,
        models.scaled_features,
        models.replay_model_versions,
        models.linreg_predict,
        topics.trip_event_log,
    ],
)
def test_rows_are_not_shuffled_on_low_cardinality_keys(plan_of, query):
    # Ignore the shuffle of block totals in running sums, which moves only one row per task.
    plan = re.sub(
        r"Exchange .*\n.*HashAggregate\(keys=\[.*_block.*", "", plan_of(query)
    )
    assert not {"model", "model, hour", "pick_up_hour", "period"} & set(
        shuffle_keys(plan)
    )
    assert not re.search("SinglePartition|CartesianProduct|NestedLoopJoin", plan)
