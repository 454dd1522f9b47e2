"""Test that blockwise running aggregates match sequential ones and split hot keys evenly."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.compare import rows_of
from tripcast.operators.running import (
    BLOCK_COLUMN,
    number_rows,
    assign_ordered_blocks,
    running_sums,
    with_prior_totals,
    rolling_sum,
)
from tripcast.session import create_local_dataframe


@pytest.fixture(scope="module")
def events():
    """Generate skewed events: most share one key, and about half of those share a timestamp."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot"] * 8 + ["warm", f"rare-{event_id}"]),
            rng.choice([50, rng.randrange(100)]),
            event_id,
            rng.choice([None, 1, 2, -7]),
        )
        for event_id in range(6000)
    ]


@pytest.fixture(scope="module")
def frame(spark, events):
    return create_local_dataframe(
        spark, events, "key string, time int, id int, value bigint"
    )


def test_hot_key_is_split_into_balanced_blocks(frame, events):
    block_sizes = Counter(
        row[BLOCK_COLUMN]
        for row in rows_of(assign_ordered_blocks(frame, ["key", "time", "id"]))
    )
    assert max(block_sizes.values()) < len(events) / 3


def test_running_sums_and_row_numbers(frame, events):
    totals = Counter()
    counts = Counter()
    expected = {}
    for key, _, event_id, value in sorted(events):
        totals[key] += value or 0
        expected[event_id] = totals[key], counts[key]
        counts[key] += 1
    order_cols = ["time", "id"]
    summed_df = running_sums(frame, ["key"], order_cols, {"total": col("value")})
    numbered_df = number_rows(summed_df, ["key"], order_cols, "place")
    assert {
        row["id"]: (row["total"], row["place"]) for row in rows_of(numbered_df)
    } == expected


def test_prior_totals_include_only_values_known_strictly_earlier(frame, events):
    values_by_key_and_time = defaultdict(lambda: defaultdict(list))
    for key, time, _, value in events:
        if value is not None:
            values_by_key_and_time[key][time + 5].append(value)
    totals_df = with_prior_totals(
        frame, "key", col("value"), col("time") + 5, col("time"), keep=["id", "time"]
    )
    rows = rows_of(totals_df)
    assert len(rows) == len(events)
    for row in rows:
        prior_values = [
            values
            for time, values in values_by_key_and_time[row["key"]].items()
            if time < row["time"]
        ]
        assert row["known_count"] == sum(map(len, prior_values))
        assert row["known_sum"] == sum(map(sum, prior_values))


def test_outlier_does_not_affect_rolling_sums_after_leaving_window(spark):
    values = [1e30 if i == 3 else i / 4 for i in range(30)]
    df = create_local_dataframe(
        spark,
        [("k", *pair) for pair in enumerate(values)],
        "key string, place int, value double",
    )
    actual = rows_of(
        rolling_sum(df, "key", "place", "value", 7, "total").orderBy("place")
    )
    expected = [sum(values[max(0, i - 6) : i + 1]) for i in range(30)]
    assert [row["total"] for row in actual] == expected
