"""Running scaler statistics for each model, accumulated in drop-off order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    greatest,
    lit,
    sqrt,
    struct,
    to_date,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tripcast.functions.features import features_as_doubles
from tripcast.operators.running import assign_ordered_blocks, running_sums_over_blocks
from tripcast.operators.spreading import join_lookup
from tripcast.schemas import FEATURES

LEARNING_ORDER = ("drop_off_at", "trip_id")


def compute_scaler_state(samples: DataFrame) -> DataFrame:
    """Compute each feature's cumulative count, mean and population variance per day with samples."""
    daily_df = (
        samples.select(
            "model", to_date("drop_off_at").alias("state_date"), *features_as_doubles()
        )
        .unpivot(["model", "state_date"], list(FEATURES), "feature", "value")
        .groupBy("model", "feature", "state_date")
        .agg(
            count("*").alias("count"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    window = Window.partitionBy("model", "feature").orderBy("state_date")
    running_count = F.sum("count").over(window)

    def weighted_mean(value):
        return F.sum(col("count") * value).over(window) / running_count

    # Subtract the first day's mean from the daily means to avoid catastrophic cancellation.
    delta = col("mean") - col("origin")
    variance = (
        weighted_mean(col("variance") + delta * delta) - weighted_mean(delta) ** 2
    )
    has_variance = F.min("lowest").over(window) < F.max("highest").over(window)
    return daily_df.withColumn("origin", first("mean").over(window)).select(
        "model",
        "feature",
        "state_date",
        running_count.alias("samples"),
        when(has_variance, weighted_mean(col("mean")))
        .otherwise(col("lowest"))
        .alias("mean_value"),
        when(has_variance, greatest(variance, lit(0.0)))
        .otherwise(0.0)
        .alias("variance_value"),
    )


def scale_features(samples: DataFrame) -> DataFrame:
    """Standardise each sample using its model's running statistics, including that sample.

    The model's first sample is subtracted from all values. This keeps the running sums at exactly 0
    while a feature is constant, and avoids precision loss in the variance when the mean is large.
    """
    features_df = samples.select("model", *LEARNING_ORDER, *features_as_doubles())
    blocks_df = assign_ordered_blocks(features_df, ["model", *LEARNING_ORDER])
    first_sample = F.min(struct(*LEARNING_ORDER, *FEATURES)).alias("origin")
    shifted_df = join_lookup(
        blocks_df, blocks_df.groupBy("model").agg(first_sample), ["model"]
    ).withColumns({name: col(name) - col(f"origin.{name}") for name in FEATURES})
    sum_exprs = {"sample_no": lit(1)}
    for name in FEATURES:
        sum_exprs |= {
            f"{name}_sum": col(name),
            f"{name}_squares": col(name) * col(name),
        }

    def standardize(name: str):
        mean = col(f"{name}_sum") / col("sample_no")
        sd = sqrt(col(f"{name}_squares") / col("sample_no") - mean * mean)
        return zeroifnull(try_divide(col(name) - mean, sd)).alias(name)

    running_sums_df = running_sums_over_blocks(
        shifted_df, ["model"], LEARNING_ORDER, sum_exprs
    )
    return running_sums_df.select(
        "model", "trip_id", "sample_no", *map(standardize, FEATURES)
    )
