"""Scoring feature rows with stored model versions."""

from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    greatest,
    lit,
    octet_length,
    zeroifnull,
)

from tripcast.functions.columns import finite
from tripcast.functions.features import features_as_doubles, logged_features
from tripcast.models.geometry import as_matrix, feature_matrix, group_indices_by_label
from tripcast.models.payloads import LinearModel, parse_payload
from tripcast.models.versions import (
    VERSION_KEYS,
    get_current_versions,
    build_version_intervals,
    with_version_asof,
)
from tripcast.operators.records import get_first_predictions, get_first_records
from tripcast.operators.spreading import salted_cogroup, join_lookup, cross_join_models
from tripcast.session import create_local_dataframe

MAX_BROADCAST_BYTES = 64 << 20
COEFFICIENTS_COLUMN = (
    "coefficients struct<mean array<double>, sd array<double>, weights array<double>, "
    "intercept double>"
)
_VERSION_COLUMNS = "model string, model_version bigint"


def coefficients(model: LinearModel) -> dict:
    """Convert a linear model to a value for the ``coefficients`` struct column."""
    return {
        "mean": model.scaler.mean.tolist(),
        "sd": model.scaler.sd.tolist(),
        "weights": model.weights.tolist(),
        "intercept": model.intercept,
    }


def linear_estimate() -> Column:
    """Apply each row's ``coefficients`` to its features. The estimate may be negative."""
    model = col("coefficients")
    estimate = model["intercept"]
    for index, feature in enumerate(features_as_doubles()):
        standardized = (finite(feature) - model["mean"][index]) / model["sd"][index]
        estimate += model["weights"][index] * zeroifnull(standardized)
    return estimate


def _make_broadcast_scorer(payloads: Broadcast):
    @arrow_udf("double")
    def predict(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        load_model = cache(lambda index: parse_payload(payloads.value[index]))
        for model_indices, *columns in batches:
            features = as_matrix(columns)
            predictions = np.empty(len(model_indices))
            for model_index, row_indices in group_indices_by_label(
                model_indices.to_numpy()
            ):
                predictions[row_indices] = load_model(model_index).predict(
                    features[row_indices]
                )
            yield pa.array(predictions)

    return predict


def can_score(payload_col: Column | str = "payload") -> Column:
    """Return a boolean column that is true when the payload parses to a valid model."""

    @arrow_udf("boolean")
    def is_valid_payload(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [parse_payload(payload.as_py()) is not None for payload in payloads],
            pa.bool_(),
        )

    return is_valid_payload(payload_col)


def _score_group(rows: pa.Table, version: pa.Table) -> pa.Table:
    model = parse_payload(version["payload"][0].as_py()) if len(version) else None
    if model is None:
        return rows.slice(0, 0).append_column("prediction", pa.array([], pa.float64()))
    return rows.append_column(
        "prediction", pa.array(model.predict(feature_matrix(rows)))
    )


class Scorer:
    """Scores feature rows with a set of versions from the model store.

    Payloads are broadcast if they fit within ``max_broadcast_bytes``, with no Python UDF needed
    when all models are linear. Otherwise rows and payloads are cogrouped, with salting to spread
    skewed versions over many tasks. Versions with invalid payloads are excluded in both cases.
    """

    def __init__(
        self, versions: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self._versions = versions.select(*VERSION_KEYS, "payload")
        self._catalog: DataFrame | None = None
        self._payloads: Broadcast | None = None
        row_bytes = octet_length(concat_ws(" ", *VERSION_KEYS, "payload"))
        if (
            self._versions.agg(zeroifnull(F.sum(row_bytes))).first()[0]
            <= max_broadcast_bytes
        ):
            payloads = {
                (model, version): payload
                for model, version, payload in self._versions.collect()
            }
            self._prepare(versions.sparkSession, payloads)
        else:
            self._versions = self._versions.filter(can_score())
            self.is_empty = self._versions.isEmpty()

    def _prepare(
        self, spark: SparkSession, payloads: Mapping[tuple[str, int], str]
    ) -> None:
        models = {
            key: model
            for key, payload in payloads.items()
            if (model := parse_payload(payload))
        }
        self.is_empty = not models
        if all(model.kind == LinearModel.kind for model in models.values()):
            rows = [(*key, coefficients(model)) for key, model in models.items()]
            self._catalog = create_local_dataframe(
                spark, rows, f"{_VERSION_COLUMNS}, {COEFFICIENTS_COLUMN}"
            )
            self._prediction = greatest(linear_estimate(), lit(0.0))
        else:
            rows = [(*key, index) for index, key in enumerate(models)]
            self._catalog = create_local_dataframe(
                spark, rows, f"{_VERSION_COLUMNS}, _slot int"
            )
            self._payloads = spark.sparkContext.broadcast(
                [payloads[key] for key in models]
            )
            self._prediction = _make_broadcast_scorer(self._payloads)(
                "_slot", *features_as_doubles()
            )

    def versions(self) -> DataFrame:
        """Return the ``model`` and ``model_version`` pairs available for scoring."""
        if self._catalog is None:
            return self._versions.select(*VERSION_KEYS).distinct()
        return self._catalog.select(*VERSION_KEYS)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with ``model``, ``model_version`` and the six features."""
        if self._catalog is None:
            schema = f"{rows.schema.toNullable().toDDL()}, prediction double"
            return salted_cogroup(
                rows, self._versions.distinct(), VERSION_KEYS, _score_group, schema
            )
        joined_df = rows.join(broadcast(self._catalog), list(VERSION_KEYS))
        return joined_df.select(*rows.columns, self._prediction.alias("prediction"))

    def fan_out(self, rows: DataFrame, renumber: str | None = None) -> DataFrame:
        """Cross join feature rows with the available versions to prepare them for :meth:`score`.

        For ``renumber``, see :func:`cross_join_models`.
        """
        return cross_join_models(rows, self.versions(), renumber=renumber)

    def release(self) -> None:
        """Destroy the broadcast payloads. The scorer must not be used afterwards."""
        if self._payloads is not None:
            self._payloads.destroy()


def rescore(predictions: DataFrame, model_store: DataFrame, kind: str) -> DataFrame:
    """Rescore the logged features with each model's current version, if it matches ``kind``."""
    scorer = Scorer(get_current_versions(model_store).filter(col("kind") == kind))
    matched_df = join_lookup(predictions, scorer.versions(), ["model"])
    features_df = get_first_predictions(matched_df, "model_version", *logged_features())
    return scorer.score(features_df).select("trip_id", *VERSION_KEYS, "prediction")


def replay_versions(predictions: DataFrame, model_store: DataFrame) -> DataFrame:
    """Score the logged features with the version that was current when they were logged."""
    features_df = get_first_records(
        predictions, ["trip_id", "model"], *logged_features()
    )
    versioned_df = with_version_asof(
        features_df, build_version_intervals(model_store, predictions)
    )
    return (
        Scorer(model_store)
        .score(versioned_df)
        .select("trip_id", *VERSION_KEYS, "prediction")
    )
