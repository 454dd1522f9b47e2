"""NumPy reference implementations of model fitting, for data that fits in memory."""

import numpy as np

from tests.compare import rows_of, run_sql
from tripcast.plans.models_sql import TRIPS_SHOWN


def trips_with_valid_features(data_dir: str, model: str) -> list[dict]:
    """Return trips where ``model`` logged six valid features ``x``, with times and duration."""
    return [
        trip
        for trip in rows_of(run_sql(TRIPS_SHOWN, data_dir))
        if trip["model"] == model
    ]


def labelled_trips(trips: list[dict]) -> list[dict]:
    return [trip for trip in trips if trip["duration"] is not None]


def trips_completed_before(trips: list[dict], day) -> list[dict]:
    return [
        t
        for t in labelled_trips(trips)
        if max(t["pick_up_at"], t["drop_off_at"]).date() < day
    ]


def to_feature_label_arrays(samples: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([s["x"] for s in samples]), np.array(
        [s["duration"] for s in samples]
    )


def mean_and_sd(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_constant = np.ptp(x, axis=0) == 0
    return np.where(is_constant, x[0], x.mean(axis=0)), np.where(
        is_constant, 1.0, x.std(axis=0)
    )


def ridge(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the ridge intercept and weights for standardised features, via least squares."""
    mean, sd = mean_and_sd(x)
    design = np.vstack(
        [np.column_stack([np.ones(len(y)), (x - mean) / sd]), np.eye(7)[1:]]
    )
    solution = np.linalg.lstsq(design, np.append(y, np.zeros(6)))[0]
    return solution[0], solution[1:]


def mean_absolute_error(rows: list[dict], prediction_col: str) -> float:
    return float(np.mean([abs(row[prediction_col] - row["duration"]) for row in rows]))
