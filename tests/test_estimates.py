"""Tests that sketch-based approximations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col

from tests.compare import rows_of, run_sql
from tripcast.operators.operations import daily_distinct_trips
from tripcast.operators.quantiles import QUANTILES, summarize_quantiles
from tripcast.plans import monitoring, monitoring_sql, topics, topics_sql

# Maps each query to its count column and the reference SQL for its sorted input values.
QUANTILE_REFERENCES = {
    monitoring.error_quantiles: ("samples", monitoring_sql.SORTED_ERRORS),
    monitoring.prediction_lag_quantiles: (
        "trip_count",
        monitoring_sql.SORTED_PREDICTION_LAGS,
    ),
    topics.arrival_delay_quantiles: ("row_count", topics_sql.SORTED_ARRIVAL_DELAYS),
}


def assert_quantiles(row, sorted_values):
    for name, probability in QUANTILES.items():
        lower_rank = bisect_left(sorted_values, row[name])
        upper_rank = bisect_right(sorted_values, row[name])
        assert lower_rank < upper_rank
        assert lower_rank / len(sorted_values) <= probability + 0.001
        assert upper_rank / len(sorted_values) >= probability - 0.001
    assert row.get("longest", sorted_values[-1]) == sorted_values[-1]


@pytest.mark.parametrize("query", QUANTILE_REFERENCES, ids=lambda query: query.__name__)
def test_quantiles_are_within_rank_error_bound(spark, any_dir, query):
    count_column, reference_sql = QUANTILE_REFERENCES[query]
    groups = run_sql(reference_sql, any_dir)
    keys = groups.drop_columns("sorted_values").column_names
    expected = {
        tuple(map(group.get, keys)): group["sorted_values"] for group in rows_of(groups)
    }
    rows = rows_of(query(spark, any_dir))
    assert len(rows) == len(expected)
    for row in rows:
        sorted_values = expected[tuple(row[key] for key in keys)]
        assert row[count_column] == len(sorted_values)
        assert_quantiles(row, sorted_values)


def test_quantiles_stay_accurate_when_input_exceeds_sketch_capacity(spark):
    num_rows = 300_000
    permuted_df = spark.range(num_rows, numPartitions=7).selectExpr(
        "0 AS k", f"id * 7919 % {num_rows} AS x"
    )
    (row,) = rows_of(summarize_quantiles(permuted_df, ["k"], col("x"), "n"))
    assert_quantiles(row, range(num_rows))


def test_approx_distinct_counts_are_close_to_exact_counts(spark, any_dir):
    exact_counts = run_sql(monitoring_sql.EXACT_DISTINCT_TRIPS, any_dir)
    estimates_df = monitoring.daily_distinct_trips(spark, any_dir).orderBy(
        "model", "received_date"
    )
    for row, expected in zip(rows_of(estimates_df), rows_of(exact_counts), strict=True):
        for name in ("trips_that_day", "trips_so_far"):
            assert row.pop(name) == pytest.approx(expected.pop(name), rel=0.05, abs=2)
        assert row == expected


def test_approx_distinct_counts_ignore_duplicates_at_high_cardinality(spark):
    log_df = spark.range(240_000).selectExpr(
        "string(id % 150000) AS trip_id",
        "'m' AS model",
        "TIMESTAMP_NTZ '2025-03-08' + INTERVAL '1' DAY * (id div 80000) AS received_at",
    )
    duplicated_df = log_df.union(log_df.filter("hash(trip_id) % 3 = 0")).repartition(5)
    baseline = rows_of(daily_distinct_trips(log_df).orderBy("received_date"))
    with_duplicates = rows_of(
        daily_distinct_trips(duplicated_df).orderBy("received_date")
    )
    for name, expected in [
        ("trips_that_day", [80e3] * 3),
        ("trips_so_far", [80e3, 150e3, 150e3]),
    ]:
        assert [row[name] for row in baseline] == [row[name] for row in with_duplicates]
        assert [row[name] for row in baseline] == pytest.approx(expected, rel=0.05)
