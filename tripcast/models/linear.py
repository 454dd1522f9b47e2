"""Incremental linear regression: daily sums of products and online gradient descent."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    avg,
    col,
    count,
    expr,
    inline_outer,
    lit,
    struct,
    to_date,
)

from tripcast.functions.features import features_as_doubles
from tripcast.functions.times import hour_start
from tripcast.models.moments import VARIABLES, Moments, compute_moments_by_group
from tripcast.models.payloads import NUM_FEATURES, LinearModel
from tripcast.models.scoring import COEFFICIENTS_COLUMN, coefficients, linear_estimate
from tripcast.operators.spreading import join_lookup
from tripcast.schemas import FEATURES
from tripcast.session import create_local_dataframe
from tripcast.sources.storage import materialize

LEARNING_RATE = 0.01
TERMS = ("intercept", *FEATURES)
TERM_COLUMNS = ", ".join(f"{term} double" for term in TERMS)


def daily_product_sums(samples: DataFrame) -> DataFrame:
    """Sum the pairwise products of the intercept term, features and label per drop-off date."""
    pairs = list(combinations_with_replacement(("intercept", *VARIABLES), 2))
    terms_df = samples.select(
        to_date("drop_off_at").alias("drop_off_date"),
        lit(1.0).alias("intercept"),
        *features_as_doubles(),
        "duration",
    )
    sum_exprs = [
        expr(f"struct('{a}' AS term_a, '{b}' AS term_b, sum({a} * {b}) AS product_sum)")
        for a, b in pairs
    ]
    daily_df = terms_df.groupBy("drop_off_date").agg(array(*sum_exprs).alias("sums"))
    return daily_df.select("drop_off_date", inline_outer("sums"))


def _gradient_step(
    model: LinearModel, moments: Moments, learning_rate: float
) -> LinearModel:
    """Take one gradient descent step on a batch's mean squared error, using only its moments."""
    scaled_mean = model.scaler.standardize(moments.mean[:NUM_FEATURES])
    mean_residual = (
        model.intercept + scaled_mean @ model.weights - moments.mean_duration
    )
    gram, label_scatter = moments.scaled_scatter(model.scaler)
    gradient = (
        mean_residual * scaled_mean
        + (gram @ model.weights - label_scatter) / moments.count
    )
    return LinearModel(
        model.scaler,
        model.weights - 2 * learning_rate * gradient,
        model.intercept - 2 * learning_rate * mean_residual,
    )


def run_online_gradient_descent(
    samples: DataFrame, learning_rate: float = LEARNING_RATE
) -> DataFrame:
    """Evaluate the model on each hourly batch, then update it with one gradient step.

    The samples are scanned twice regardless of the number of hours: once for the hourly moments,
    which determine every update, and once to compute each hour's error before its update.
    """
    hourly_df = materialize(
        samples.select(hour_start("drop_off_at").alias("hour_start"), *VARIABLES)
    )
    running_moments = Moments.empty()
    model = Moments.empty().ridge()
    history = []
    for hour, moments in sorted(
        compute_moments_by_group(hourly_df, "hour_start").items()
    ):
        running_moments += moments
        model_before = LinearModel(
            running_moments.scaler(), model.weights, model.intercept
        )
        model = _gradient_step(model_before, moments, learning_rate)
        history.append(
            (hour, coefficients(model_before), model.intercept, *model.weights.tolist())
        )

    schema = f"hour_start timestamp_ntz, {COEFFICIENTS_COLUMN}, {TERM_COLUMNS}"
    models_df = create_local_dataframe(samples.sparkSession, history, schema).select(
        "hour_start", "coefficients", struct(*TERMS).alias("after")
    )
    return (
        join_lookup(hourly_df, models_df, ["hour_start"])
        .groupBy("hour_start")
        .agg(
            count("*").alias("samples"),
            avg(F.abs(linear_estimate() - col("duration"))).alias("error_before"),
            *(any_value(f"after.{term}").alias(term) for term in TERMS),
        )
    )
