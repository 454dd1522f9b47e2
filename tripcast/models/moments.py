"""Sufficient statistics for scaling and linear regression: feature and label means and co-moments.

Spark aggregates any number of samples into one summary per group. Summaries merge losslessly,
so training over many days or micro-batches never reads a sample twice.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tripcast.functions.features import features_as_doubles
from tripcast.models.geometry import as_matrix, group_indices_by_label
from tripcast.models.payloads import NUM_FEATURES, LinearModel, Scaler
from tripcast.schemas import FEATURES

VARIABLES = (*FEATURES, "duration")
RIDGE_PENALTY = 1.0
# A task flushes its partial summaries once it has buffered more than this many models.
MODELS_PER_TASK = 1024
_VECTOR_FIELDS = dict.fromkeys(
    ["mean", "scatter", "lowest", "highest"], pa.list_(pa.float64())
)
_PARTIAL_SUMMARY_SCHEMA = pa.schema(
    {
        "model": pa.string(),
        "summary": pa.struct({"count": pa.int64(), **_VECTOR_FIELDS}),
    }
)


@dataclass(frozen=True)
class Moments:
    """Mergeable summary statistics of the features and the label, with the label last.

    ``scatter`` holds the sums of products of deviations from ``mean``.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def empty(cls) -> Moments:
        size = len(VARIABLES)
        return cls(
            0, np.zeros(size), np.zeros((size, size)), np.zeros(size), np.zeros(size)
        )

    @classmethod
    def from_values(cls, values: np.ndarray) -> Moments:
        """Compute moments from a matrix with one row per sample and one column per variable."""
        mean = values.mean(axis=0)
        centered = values - mean
        return cls(
            len(values),
            mean,
            centered.T @ centered,
            values.min(axis=0),
            values.max(axis=0),
        )

    @classmethod
    def from_summary(cls, summary: Mapping) -> Moments:
        """Build moments from the output of :func:`summary_column` or :meth:`to_summary`."""
        if not summary["count"]:
            return cls.empty()
        min_values = np.array(summary["lowest"])
        max_values = np.array(summary["highest"])
        scatter = np.zeros((len(VARIABLES), len(VARIABLES)))
        scatter[np.triu_indices_from(scatter)] = summary["scatter"]
        # Force constant variables to zero variance so a scaler never divides by rounding error.
        has_variance = min_values < max_values
        scatter = np.where(
            np.outer(has_variance, has_variance), scatter + np.triu(scatter, 1).T, 0.0
        )
        mean = np.where(has_variance, summary["mean"], min_values)
        return cls(summary["count"], mean, scatter, min_values, max_values)

    def to_summary(self) -> dict:
        return {
            "count": self.count,
            "mean": self.mean.tolist(),
            "scatter": self.scatter[np.triu_indices_from(self.scatter)].tolist(),
            "lowest": self.lowest.tolist(),
            "highest": self.highest.tolist(),
        }

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of samples (Chan, Golub and LeVeque, 1979)."""
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
        )

    @property
    def mean_duration(self) -> float | None:
        return float(self.mean[NUM_FEATURES]) if self.count else None

    def _is_measurable(self) -> np.ndarray:
        """Return a mask of the features with finite variance.

        Squaring an extreme outlier can overflow. Such features are ignored when fitting.
        """
        return np.isfinite(np.diag(self.scatter)[:NUM_FEATURES])

    def scaler(self) -> Scaler:
        variance = np.diag(self.scatter)[:NUM_FEATURES] / max(self.count, 1)
        mean, variance = np.where(
            self._is_measurable(), [self.mean[:NUM_FEATURES], variance], 0.0
        )
        return Scaler(mean, np.sqrt(variance))

    def scaled_scatter(self, scaler: Scaler) -> tuple[np.ndarray, np.ndarray]:
        """Return the standardised features' scatter matrix and their co-moments with the label."""
        mask = np.append(self._is_measurable(), True)
        rows = (
            np.where(np.outer(mask, mask), self.scatter, 0.0)[:NUM_FEATURES]
            / scaler.sd[:, None]
        )
        return rows[:, :NUM_FEATURES] / scaler.sd, rows[:, NUM_FEATURES]

    def ridge(self, penalty: float = RIDGE_PENALTY) -> LinearModel:
        """Fit ridge regression on the standardised features. The intercept is not penalised."""
        scaler = self.scaler()
        gram, label_scatter = self.scaled_scatter(scaler)
        weights, *_ = np.linalg.lstsq(
            gram + penalty * np.eye(NUM_FEATURES), label_scatter
        )
        return LinearModel(
            scaler, np.where(np.diag(gram) > 0, weights, 0.0), self.mean[NUM_FEATURES]
        )


def summary_column(for_scaler: bool) -> Column:
    """Aggregate complete samples into the struct that :meth:`Moments.from_summary` reads.

    ``for_scaler`` sets the off-diagonal scatter terms to 0, since they account for most of the
    cost and a scaler does not need them.
    """
    value_exprs = [f"double({name})" for name in VARIABLES]
    scatter_exprs = [
        (
            f"count(*) * covar_pop({first}, {second})"
            if first == second or not for_scaler
            else "0D"
        )
        for index, first in enumerate(value_exprs)
        for second in value_exprs[index:]
    ]

    def to_array(aggregates) -> Column:
        return F.expr(f"array({', '.join(aggregates)})")

    return struct(
        F.count("*").alias("count"),
        to_array(f"avg({expr})" for expr in value_exprs).alias("mean"),
        to_array(scatter_exprs).alias("scatter"),
        to_array(f"min({expr})" for expr in value_exprs).alias("lowest"),
        to_array(f"max({expr})" for expr in value_exprs).alias("highest"),
    ).alias("summary")


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: dict[str, Moments] = {}

    def flush() -> pa.RecordBatch:
        rows = [
            {"model": name, "summary": buffer.pop(name).to_summary()}
            for name in list(buffer)
        ]
        return pa.RecordBatch.from_pylist(rows, _PARTIAL_SUMMARY_SCHEMA)

    for batch in batches:
        values = as_matrix(batch[name] for name in VARIABLES)
        models = batch["model"].dictionary_encode(null_encoding="encode")
        for model_index, row_indices in group_indices_by_label(
            models.indices.to_numpy()
        ):
            name = models.dictionary[model_index].as_py()
            with np.errstate(over="ignore", invalid="ignore"):
                buffer[name] = buffer.get(name, Moments.empty()) + Moments.from_values(
                    values[row_indices]
                )
        if len(buffer) > MODELS_PER_TASK:
            yield flush()
    if buffer:
        yield flush()


def summarize_by_model(samples: DataFrame) -> DataFrame:
    """Aggregate complete samples into per-task ``summaries`` for each ``model``, to be merged later.

    One matrix product per Arrow batch is much cheaper than one aggregate per pair of variables.
    """
    values_df = samples.select("model", *features_as_doubles(), "duration")
    partials_df = values_df.mapInArrow(
        _summarize, from_arrow_schema(_PARTIAL_SUMMARY_SCHEMA)
    )
    return partials_df.groupBy("model").agg(
        sort_array(collect_list("summary")).alias("summaries")
    )


def compute_moments(samples: DataFrame, for_scaler: bool = False) -> Moments:
    return Moments.from_summary(samples.agg(summary_column(for_scaler)).first().summary)


def compute_moments_by_group(
    samples: DataFrame, group_col: Column | str, for_scaler: bool = False
) -> dict:
    """Compute the moments of each group and collect them to the driver.

    ``group_col`` must have low cardinality, such as known models or calendar days.
    """
    summaries = samples.groupBy(group_col).agg(summary_column(for_scaler)).collect()
    return {key: Moments.from_summary(summary) for key, summary in summaries}
