"""Approximate median and tail quantiles per group, computed with mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Each reported quantile is an input value, with a relative rank error of at most 1 / ACCURACY.
ACCURACY = 10_000


def summarize_quantiles(
    df: DataFrame, keys: Sequence[Column | str], value: Column, count_as: str
) -> DataFrame:
    """Return each group's exact count and max (``longest``) and approximate p50, p90 and p99."""
    stats = df.groupBy(*keys).agg(
        count(value).alias(count_as),
        percentile_approx(value, list(QUANTILES.values()), ACCURACY).alias("quantiles"),
        F.max(value).alias("longest"),
    )
    quantile_cols = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return stats.select(
        *stats.columns[: len(keys)], count_as, *quantile_cols, "longest"
    )
