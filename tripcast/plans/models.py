"""Model store queries, scoring with stored models, and batch training and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tripcast.functions.features import is_trainable
from tripcast.models import backtests, linear, scaling, scoring, versions
from tripcast.models.catch_up import catch_up
from tripcast.models.least_absolute import least_absolute
from tripcast.models.neighbors import find_similar_trips
from tripcast.models.offline import train_and_test
from tripcast.models.payloads import LinearModel, NeighborModel, TreeModel
from tripcast.operators.labels import training_samples, get_trips_for_model
from tripcast.schemas import DECISION_TREE, LINEAR_REGRESSION, NEAREST_NEIGHBORS
from tripcast.sources.storage import Location, new_scratch_path, create_next_generation
from tripcast.sources.tables import read_logs, read_table, read_tables


def latest_models(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Upsert the model store into the current-models table in ``folder`` and return that table.

    A model's current version is its highest version with a readable payload.
    """
    current_models = versions.CurrentModelsTable(
        folder or new_scratch_path(spark, "current-models")
    )
    current_models.upsert(read_table(spark, data_dir, "model_store"))
    return current_models.read()


def _rescore_by_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return scoring.rescore(
        *read_tables(spark, data_dir, "predictions", "model_store"), kind
    )


def score_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each linear model's logged features with its current version."""
    return _rescore_by_kind(spark, data_dir, LinearModel.kind)


def score_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each tree model's logged features with its current version."""
    return _rescore_by_kind(spark, data_dir, TreeModel.kind)


def score_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each nearest-neighbor model's logged features with its current version."""
    return _rescore_by_kind(spark, data_dir, NeighborModel.kind)


def score_all_models(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Score the inference backlog in one batch and return the new predictions.

    They are appended to a copy of the prediction log in ``folder``, so a rerun with the same
    folder produces no new predictions.
    """
    logs = read_logs(spark, data_dir)
    model_store = read_table(spark, data_dir, "model_store")
    return catch_up(logs, model_store, folder or new_scratch_path(spark, "catch-up"))


def replay_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each logged prediction from the model store's version history.

    Features are scored by the highest usable version uploaded before their record arrived.
    """
    return scoring.replay_versions(
        *read_tables(spark, data_dir, "predictions", "model_store")
    )


def model_version_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction volume, age at serving time and error of each model version.

    This shows whether an upload caused a regression, and whether uploads are frequent enough.
    """
    model_store = read_table(spark, data_dir, "model_store")
    return versions.compute_version_performance(read_logs(spark, data_dir), model_store)


def scaler_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running mean and variance of each feature per model, at the end of each day."""
    return scaling.compute_scaler_state(training_samples(read_logs(spark, data_dir)))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each training sample with running statistics, as an online scaler would."""
    return scaling.scale_features(training_samples(read_logs(spark, data_dir)))


def _load_model_trips(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return get_trips_for_model(read_logs(spark, data_dir), model)


def _load_linear_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_model_trips(spark, data_dir, LINEAR_REGRESSION).filter(is_trainable())


def linreg_suffstats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sufficient statistics X'X, X'y and y'y per drop-off day.

    They are additive across days, so these 36 values per day are enough to fit any period.
    """
    return linear.daily_product_sums(_load_linear_samples(spark, data_dir))


def linreg_online_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear model by online gradient descent, with one step per hour of drop-offs.

    Each row has the error on that hour before the step, and the coefficients after it.
    """
    return linear.run_online_gradient_descent(_load_linear_samples(spark, data_dir))


def linreg_least_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the linear model that minimizes mean absolute error, to within 1%.

    Unlike least squares, this fit is robust to a few extremely long trips.
    """
    return least_absolute(_load_linear_samples(spark, data_dir))


def linreg_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of the linear model, refit every midnight on all prior labels."""
    return backtests.backtest_linear_daily(
        _load_model_trips(spark, data_dir, LINEAR_REGRESSION)
    )


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of the tree model, refit every Monday on all prior labels.

    Each row also has the actual duration, and the mean training label as a baseline.
    """
    return backtests.backtest_tree_weekly(
        _load_model_trips(spark, data_dir, DECISION_TREE)
    )


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of the k-NN model, using its 1,000-trip window as of midnight."""
    return backtests.backtest_neighbors_daily(
        _load_model_trips(spark, data_dir, NEAREST_NEIGHBORS)
    )


def knn_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each unlabeled trip among all labeled trips.

    The search is exact and returns one row per trip and neighbor.
    """
    return find_similar_trips(_load_model_trips(spark, data_dir, NEAREST_NEIGHBORS))


def offline_model_test(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> DataFrame:
    """Train all three models on the trip archive, holding out the last seven days for evaluation.

    The fitted models are written as a model store, so services can avoid a cold start.
    """
    output_path = create_next_generation(
        folder or new_scratch_path(spark, "offline-test")
    )
    return train_and_test(read_table(spark, data_dir, "trips"), output_path)
