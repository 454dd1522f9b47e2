"""Deduplication and aggregation of log records by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tripcast.functions.columns import all_not_null
from tripcast.schemas import ARRIVAL


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_first_records(
    log: DataFrame, keys: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Return the keys, arrival columns and ``columns`` of the earliest record per non-null key.

    This uses an aggregate rather than a ranking window, so a hot key is reduced to one row per
    input partition before the shuffle.
    """
    first = F.min(struct(*ARRIVAL, *columns)).alias("first")
    return (
        log.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(first)
        .select(*keys, "first.*")
    )


def first_per_trip(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``trip_id`` and the given columns from each trip's first record."""
    return get_first_records(log, ["trip_id"], *columns).drop(*ARRIVAL)


def get_first_predictions(predictions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``trip_id``, ``model`` and ``columns`` from the first record per trip and model."""
    return get_first_records(predictions, ["trip_id", "model"], *columns).drop(*ARRIVAL)


def received_at_as(name: str) -> Column:
    return col("received_at").alias(name)


def aggregate_per_trip(log: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate all records of each trip, including duplicates."""
    return log.filter(col("trip_id").isNotNull()).groupBy("trip_id").agg(*aggregates)
