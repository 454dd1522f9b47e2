"""Least absolute deviations (LAD) linear regression.

The absolute loss is smoothed near 0 to make it differentiable. Each pass over the samples sums a
few small matrices, which give both the next step and a guaranteed lower bound on the error.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripcast.functions.features import features_as_doubles
from tripcast.models.geometry import feature_matrix
from tripcast.models.linear import TERM_COLUMNS, TERMS
from tripcast.models.moments import Moments, compute_moments
from tripcast.models.payloads import NUM_FEATURES, LinearModel, Scaler
from tripcast.session import create_local_dataframe
from tripcast.sources.storage import materialize, scratch_folder

# The fit has converged once its error is within this relative gap of the lower bound.
OPTIMALITY_GAP = 0.005
# Smoothing width for |residual| near zero, as a fraction of the mean error.
SMOOTHING = 0.01
MAX_PASSES = 200


class _CandidateStats(NamedTuple):
    """Sums over all samples for one candidate coefficient vector.

    Below, r is the residual, s is its smoothed absolute value, and x is the standardized feature
    vector with a leading 1 for the intercept.
    """

    coefficients: np.ndarray
    absolute: float  # |r|
    smoothed: float  # s
    aligned: float  # r * r / s
    pull: np.ndarray  # x * r / s, the negative gradient of the smoothed loss
    residuals: np.ndarray  # x * r
    reweighted: np.ndarray  # x * x / s
    curvature: np.ndarray  # x * x * the second derivative of s (the Hessian)


def _evaluate_candidates(
    samples: DataFrame,
    scaler: Scaler,
    candidates: list[np.ndarray],
    smoothing_width: float,
) -> list[_CandidateStats]:
    """Evaluate several candidates in a single pass over the samples."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack(
                [np.ones(len(batch)), scaler.standardize(feature_matrix(batch))]
            )
            y, sums = batch["duration"].to_numpy(), []
            for candidate in candidates:
                r = y - x @ candidate
                s = np.sqrt(r * r + smoothing_width * smoothing_width)
                sums += [np.abs(r).sum(), s.sum(), r @ (r / s), (r / s) @ x, r @ x]
                sums += [
                    (x.T / s) @ x,
                    (x.T * (np.square(smoothing_width / s) / s)) @ x,
                ]
            flat = np.concatenate(sums, axis=None)
            yield pa.record_batch({"position": np.arange(len(flat)), "value": flat})

    partial_sums = samples.mapInArrow(
        compute_partial_sums, "position bigint, value double"
    )
    totals = [
        value
        for _, value in sorted(partial_sums.groupBy("position").sum("value").collect())
    ]
    results, size = [], len(TERMS)
    for candidate, sums in zip(candidates, np.reshape(totals, (len(candidates), -1))):
        scalars, vectors, matrices = np.split(sums, [3, 3 + 2 * size])
        results.append(
            _CandidateStats(
                candidate,
                *scalars,
                *vectors.reshape(2, size),
                *matrices.reshape(2, size, size),
            )
        )
    return results


def _solve(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Solve a linear system that may be singular due to constant or collinear features."""
    return np.linalg.lstsq(matrix, vector, rcond=1e-12)[0]


def _error_lower_bound(stats: _CandidateStats, moments: Moments) -> float:
    """Return a lower bound on the total absolute error of any linear model.

    By duality, any weights in [-1, 1] that are orthogonal to every term give a bound: their dot
    product with the residuals. The candidate's r / s are projected and rescaled to be feasible.
    """
    scaler = moments.scaler()
    gram, _ = moments.scaled_scatter(scaler)
    projection = np.append(stats.pull[0] / moments.count, _solve(gram, stats.pull[1:]))
    feature_bounds = scaler.standardize(
        np.array([moments.lowest, moments.highest])[:, :NUM_FEATURES]
    )
    max_violation = np.abs(projection) @ np.append(
        1.0, np.abs(feature_bounds).max(axis=0)
    )
    return (stats.aligned - projection @ stats.residuals) / (1 + max_violation)


def _fit_least_absolute(
    samples: DataFrame, moments: Moments
) -> tuple[LinearModel, float]:
    """Minimize the smoothed absolute loss, starting from the least-squares fit.

    Each pass evaluates iteratively reweighted least squares (IRLS) steps, which always reduce the
    loss, and Newton steps, which converge quickly near the optimum, then continues from the best.
    """
    ols_model = moments.ridge(penalty=0.0)
    tolerance = 1e-12 * max(
        1.0, -moments.lowest[NUM_FEATURES], moments.highest[NUM_FEATURES]
    )
    error = max(
        np.sqrt(moments.scatter[NUM_FEATURES, NUM_FEATURES] / moments.count), tolerance
    )
    candidates = [np.append(ols_model.intercept, ols_model.weights)]
    lower_bound = 0.0
    for _ in range(MAX_PASSES):
        results = _evaluate_candidates(
            samples, ols_model.scaler, candidates, SMOOTHING * error
        )
        lower_bound = max(
            lower_bound,
            *(_error_lower_bound(stats, moments) / moments.count for stats in results),
        )
        best = min(results, key=lambda stats: stats.smoothed)
        error = best.absolute / moments.count
        if error <= max(lower_bound * (1 + OPTIMALITY_GAP), tolerance):
            break
        irls, newton = _solve(best.reweighted, best.pull), _solve(
            best.curvature, best.pull
        )
        damped = _solve(best.curvature + best.reweighted / 20, best.pull)
        candidates = [
            best.coefficients + step
            for step in (irls, 2 * irls, damped, newton, newton / 2)
        ]
    else:
        raise ArithmeticError(
            f"no proof that a mean error of {error:g} is near the smallest"
        )
    return LinearModel(
        ols_model.scaler, best.coefficients[1:], best.coefficients[0]
    ), float(error)


def least_absolute(samples: DataFrame) -> DataFrame:
    """Fit a LAD regression and return one row with its coefficients in unscaled feature units."""
    spark = samples.sparkSession
    with scratch_folder(spark) as scratch:
        numeric_samples = materialize(
            samples.select(*features_as_doubles(), "duration"), scratch
        )
        moments = compute_moments(numeric_samples)
        values = [None] * (len(TERMS) + 1)
        if moments.count:
            model, error = _fit_least_absolute(numeric_samples, moments)
            slopes = model.weights / model.scaler.sd
            values = [
                float(model.intercept - slopes @ model.scaler.mean),
                *slopes.tolist(),
                error,
            ]
    schema = f"samples bigint, {TERM_COLUMNS}, mean_absolute_error double"
    return create_local_dataframe(spark, [(moments.count, *values)], schema)
