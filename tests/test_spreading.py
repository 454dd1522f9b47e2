"""Test that large-input join strategies match the small-input results and mitigate skew."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows, rows_of
from tripcast.operators.spreading import salted_cogroup, join_lookup, cross_join_models
from tripcast.session import create_local_dataframe, temporary_settings


def test_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(3000).selectExpr(
        "if(id < 2900, 0, nullif(id % 7, 6)) AS key", "id"
    )
    lookup_df = spark.range(6).selectExpr("id % 5 AS key", "id AS found")
    expected = rows_of(skewed_df.join(lookup_df, "key"))
    assert_same_rows(rows_of(join_lookup(skewed_df, lookup_df, ["key"])), expected)

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        salted_df = join_lookup(skewed_df, lookup_df, ["key"], max_rows=5)
        actual = rows_of(salted_df.withColumn("task", spark_partition_id()))
    assert max(Counter(row.pop("task") for row in actual).values()) < len(actual) / 3
    assert_same_rows(actual, expected)


def test_long_model_list_is_joined_instead_of_inlined(spark):
    models_df = create_local_dataframe(
        spark, [("", 0), ("a", 1), ("bb", 2)], "model string, n int"
    )
    inlined, joined = (
        rows_of(cross_join_models(spark.range(4), models_df, limit)) for limit in (3, 2)
    )
    assert len(inlined) == 12
    assert_same_rows(joined, inlined)


def test_salted_cogroup_splits_hot_key_and_replicates_lookup_rows(spark):
    skewed_df = spark.range(1000).selectExpr("if(id < 900, 0, id % 2 + 1) AS key", "id")
    lookup_df = spark.range(6).selectExpr("id % 2 AS key")

    def count_group_rows(group, lookup_group):
        return type(group).from_pydict(
            {"rows": [len(group)], "found": [len(lookup_group)]}
        )

    calls = rows_of(
        salted_cogroup(
            skewed_df,
            lookup_df,
            ["key"],
            count_group_rows,
            "rows long, found long",
            100,
        )
    )
    assert sum(call["rows"] for call in calls) == 1000
    assert max(call["rows"] for call in calls) < 150
    assert sorted(call["found"] for call in calls) == [0] + [3] * 10
