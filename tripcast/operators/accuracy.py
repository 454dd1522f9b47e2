"""Model error metrics: overall, over time, by segment and ranked across models.

``samples`` are predictions with a known error, as returned by :func:`.labels.get_error_samples`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    hour,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    to_date,
    when,
)

from tripcast.functions.display import format_delta, format_seconds
from tripcast.functions.features import is_weekend
from tripcast.functions.times import hour_end
from tripcast.operators.quantiles import summarize_quantiles
from tripcast.operators.running import running_sums, rolling_sum

# Round mean errors before ranking so that floating-point summation order cannot affect ties.
RANKING_DECIMALS = 6
RECENT_SAMPLES = 1000
WORST_PER_DAY = 10


def mean_errors(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the count and mean of non-null errors, grouped by model and ``keys``."""
    return df.groupBy("model", *keys).agg(
        F.count("absolute_error").alias("samples"),
        avg("absolute_error").alias("mean_absolute_error"),
    )


def error_totals(samples: DataFrame, period: Column) -> DataFrame:
    """Aggregate ``samples`` and ``error_sum`` per model and ``period``.

    The result scales with the number of periods, not event volume, so plain windows are safe on it.
    """
    return samples.groupBy("model", period.alias("period")).agg(
        F.count("*").alias("samples"), F.sum("absolute_error").alias("error_sum")
    )


def _with_cumulative_error(totals: DataFrame) -> DataFrame:
    window = Window.partitionBy("model").orderBy("period")
    count = F.sum("samples").over(window)
    mean = F.sum("error_sum").over(window) / count
    history = totals.withColumns({"samples": count, "mean_absolute_error": mean})
    delta = col("mean_absolute_error") - lag("mean_absolute_error").over(window)
    return history.withColumn("delta", delta).drop("error_sum")


def rank_models(totals: DataFrame) -> DataFrame:
    """Rank models by cumulative error at the end of each period in which any model has samples.

    ``totals`` is the output of :func:`error_totals`. Metrics for a model without new samples are
    forward-filled, with a ``delta`` of 0.
    """
    numbered = totals.withColumn("turn", dense_rank().over(Window.orderBy("period")))
    next_period_index = lead("turn").over(Window.partitionBy("model").orderBy("period"))
    forward_filled = (
        _with_cumulative_error(
            numbered.withColumn("last_turn", F.max("turn").over(Window.partitionBy()))
        )
        .withColumn("holds_until", coalesce(next_period_index - 1, "last_turn"))
        .withColumn("turn", explode(sequence("turn", "holds_until")))
        .withColumnRenamed("period", "changed_in")
    )
    period_window = Window.partitionBy("turn")
    rank_window = period_window.orderBy(
        F.round("mean_absolute_error", RANKING_DECIMALS), "model"
    )
    has_new_samples = col("changed_in") == col("period")
    return forward_filled.withColumn(
        "period", F.max("changed_in").over(period_window)
    ).select(
        "period",
        "model",
        row_number().over(rank_window).alias("standing"),
        "samples",
        "mean_absolute_error",
        when(has_new_samples, col("delta")).otherwise(0.0).alias("delta"),
    )


def hourly_history(samples: DataFrame) -> DataFrame:
    """Compute each model's cumulative error and its delta after every hour with samples."""
    history = _with_cumulative_error(error_totals(samples, hour_end("drop_off_at")))
    return history.withColumnRenamed("period", "snapshot_at")


def daily_report(samples: DataFrame) -> DataFrame:
    """Build the leaderboard for every day with samples, formatted for the dashboard."""
    return rank_models(error_totals(samples, to_date("drop_off_at"))).select(
        col("period").alias("report_date"),
        "model",
        "standing",
        format_seconds(col("mean_absolute_error")).alias("error_text"),
        format_delta(col("delta")).alias("delta_text"),
    )


def learning_curves(samples: DataFrame, window_size: int = RECENT_SAMPLES) -> DataFrame:
    """Compute each model's cumulative and rolling (``window_size`` rows) mean error per sample."""
    numbered = running_sums(
        samples.select("model", "drop_off_at", "trip_id", "absolute_error"),
        keys=["model"],
        order=["drop_off_at", "trip_id"],
        sums={"sample_no": lit(1), "error_sum": col("absolute_error")},
    )
    curves = rolling_sum(
        numbered, "model", "sample_no", "absolute_error", window_size, "recent_sum"
    )
    return curves.select(
        "model",
        "trip_id",
        "sample_no",
        "absolute_error",
        (col("error_sum") / col("sample_no")).alias("running_error"),
        (col("recent_sum") / least("sample_no", lit(window_size))).alias(
            "recent_error"
        ),
    )


def errors_by_segment(samples: DataFrame) -> DataFrame:
    """Compute error and bias per model: overall, by hour, by day type and by passenger count."""
    subtotals = samples.groupBy(
        "model",
        hour("pick_up_at").alias("hour"),
        is_weekend("pick_up_at").alias("is_weekend"),
        "passenger_count",
    ).agg(
        F.count("*").alias("samples"),
        F.sum("absolute_error").alias("error_sum"),
        F.sum(col("prediction") - col("duration")).alias("excess_sum"),
    )
    segments = {
        "all": lit("all"),
        "hour": col("hour").cast("string"),
        "day_type": when(col("is_weekend"), "weekend").otherwise("weekday"),
        "passengers": coalesce(col("passenger_count").cast("string"), lit("unknown")),
    }
    id_columns = ["model", "samples", "error_sum", "excess_sum"]
    return (
        subtotals.withColumns(segments)
        .unpivot(id_columns, list(segments), "dimension", "segment")
        .groupBy("model", "dimension", "segment")
        .agg(
            F.sum("samples").alias("samples"),
            (F.sum("error_sum") / F.sum("samples")).alias("mean_absolute_error"),
            (F.sum("excess_sum") / F.sum("samples")).alias("bias"),
        )
    )


def worst_predictions(samples: DataFrame, top_n: int = WORST_PER_DAY) -> DataFrame:
    """Return each model's largest daily errors. Spark also applies the limit before the shuffle."""
    rank_window = Window.partitionBy("model", "drop_off_date").orderBy(
        desc("absolute_error"), "trip_id"
    )
    columns = ["trip_id", "prediction", "duration", "absolute_error"]
    return (
        samples.withColumn("drop_off_date", to_date("drop_off_at"))
        .select(
            "model",
            "drop_off_date",
            row_number().over(rank_window).alias("place"),
            *columns
        )
        .filter(col("place") <= top_n)
    )


def error_quantiles(samples: DataFrame) -> DataFrame:
    return summarize_quantiles(
        samples, ["model"], col("absolute_error"), "samples"
    ).drop("longest")
