"""Walk-forward backtests: score each period with a model fitted on previously completed trips.

``model_trips`` holds one model's trips, from :func:`tripcast.operators.labels.get_trips_for_model`.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, desc, isnotnull, lit, row_number, when

from tripcast.functions.features import features_as_doubles
from tripcast.functions.times import day_number, week_number
from tripcast.models.geometry import feature_matrix
from tripcast.models.moments import Moments, compute_moments_by_group
from tripcast.models.payloads import MAX_POINTS, NUM_NEIGHBORS, Model, NeighborModel
from tripcast.models.scoring import Scorer
from tripcast.models.tree import fit_tree
from tripcast.operators.labels import finished_at
from tripcast.operators.spreading import salted_cogroup, join_lookup
from tripcast.session import run_concurrently, create_local_dataframe
from tripcast.sources.storage import materialize


def _assign_periods(
    model_trips: DataFrame, period_fn: Callable[[Column], Column]
) -> DataFrame:
    """Add the scoring ``period`` and ``known_from``, the first period with the label, if any."""
    period_cols = {
        "period": period_fn(col("pick_up_at")),
        "known_from": when(isnotnull("duration"), period_fn(finished_at()) + 1),
    }
    return materialize(
        model_trips.filter(isnotnull("pick_up_at")).withColumns(period_cols)
    )


def _moments_by_period(
    trips: DataFrame, for_scaler: bool = False
) -> dict[int, Moments]:
    """Return the cumulative moments of the samples available at each scoring period's start."""
    increments = compute_moments_by_group(
        trips.filter(isnotnull("known_from")), "known_from", for_scaler
    )
    periods = {row.period for row in trips.select("period").distinct().collect()}
    cumulative, history = Moments.empty(), {}
    for period in sorted(periods | set(increments)):
        cumulative += increments.get(period, Moments.empty())
        history[period] = cumulative
    return {period: history[period] for period in periods}


def _score_by_period(trips: DataFrame, fits: DataFrame) -> DataFrame:
    """Score trips with the ``payload`` of their period, and join the other columns of ``fits``."""
    version_cols = {"model": lit("backtest"), "model_version": col("period")}
    scored = Scorer(fits.withColumns(version_cols)).score(
        trips.withColumns(version_cols)
    )
    return join_lookup(scored, fits.drop("payload"), ["period"])


def _build_fits_df(
    trips: DataFrame, period_moments: Mapping[int, Moments], models: list[Model]
) -> DataFrame:
    rows = [
        (period, model.payload(moments.count), moments.count, moments.mean_duration)
        for (period, moments), model in zip(period_moments.items(), models)
    ]
    schema = "period bigint, payload string, training_samples bigint, baseline double"
    return create_local_dataframe(trips.sparkSession, rows, schema)


def backtest_linear_daily(model_trips: DataFrame) -> DataFrame:
    """Score each day's trips with a ridge model fitted on all trips completed before that day."""
    trips = _assign_periods(model_trips, day_number)
    period_moments = _moments_by_period(trips)
    fits = _build_fits_df(
        trips, period_moments, [moments.ridge() for moments in period_moments.values()]
    )
    return _score_by_period(trips, fits).select(
        "trip_id", "training_samples", "prediction"
    )


def backtest_tree_weekly(model_trips: DataFrame) -> DataFrame:
    """Score each week's trips with a tree fitted on all trips completed before that week."""
    trips = _assign_periods(model_trips, week_number)
    period_moments = _moments_by_period(trips)
    trees = run_concurrently(
        trips.sparkSession,
        (
            partial(fit_tree, trips.filter(col("known_from") <= week), moments)
            for week, moments in period_moments.items()
        ),
    )
    scored = _score_by_period(trips, _build_fits_df(trips, period_moments, trees))
    return scored.select(
        "trip_id", "training_samples", "baseline", "duration", "prediction"
    )


def _iter_window_days(
    samples: DataFrame, periods: Iterable[int]
) -> Iterator[tuple[int, int]]:
    """Yield (``known_from``, ``period``) for each day that can contribute to a period's window.

    The lookback extends until the window is guaranteed to be full. Samples with a drop-off day
    before their pick-up day do not count towards this, because older samples may rank above them.
    """
    is_valid = col("known_from") == day_number("drop_off_at") + 1
    valid_counts = dict(samples.groupBy("known_from").agg(count_if(is_valid)).collect())
    days = sorted(valid_counts)
    for period in periods:
        remaining = MAX_POINTS
        for day in reversed(days[: bisect_right(days, period)]):
            yield day, period
            remaining -= valid_counts[day]
            if remaining <= 0:
                break


def _build_daily_windows(samples: DataFrame, periods: Iterable[int]) -> DataFrame:
    """Return the samples in each period's window. Spark also applies the limit before shuffling."""
    pairs = _iter_window_days(samples, periods)
    window_days = create_local_dataframe(
        samples.sparkSession, pairs, "known_from bigint, period bigint"
    )
    recency_window = Window.partitionBy("period").orderBy(
        desc("drop_off_at"), desc("trip_id")
    )
    return (
        join_lookup(samples.drop("period"), window_days, ["known_from"])
        .withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") <= MAX_POINTS)
        .select("period", "trip_id", *features_as_doubles(), "duration")
    )


def backtest_neighbors_daily(model_trips: DataFrame) -> DataFrame:
    """Score each day's trips with k-NN over the latest trips completed before that day."""
    trips = _assign_periods(model_trips, day_number)
    period_moments = _moments_by_period(trips, for_scaler=True)
    scalers = {day: moments.scaler() for day, moments in period_moments.items()}

    def predict(queries: pa.Table, window: pa.Table) -> pa.Table:
        scaler = scalers[queries["period"][0].as_py()]
        sorted_window = window.sort_by("trip_id")
        points = scaler.standardize(feature_matrix(sorted_window))
        model = NeighborModel(
            scaler, NUM_NEIGHBORS, points, sorted_window["duration"].to_numpy()
        )
        return pa.table(
            {
                "trip_id": queries["trip_id"],
                "window_size": np.full(len(queries), len(window), np.int32),
                "prediction": model.predict(feature_matrix(queries)),
            }
        )

    return salted_cogroup(
        trips.select("period", "trip_id", *features_as_doubles()),
        _build_daily_windows(trips.filter(isnotnull("known_from")), scalers),
        ["period"],
        predict,
        "trip_id string, window_size int, prediction double",
    )
