"""Batch jobs for model error and operational metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tripcast.operators import accuracy, operations, selection
from tripcast.operators.labels import get_error_samples, evaluate_predictions
from tripcast.sources.tables import read_logs, read_table, read_tables


def model_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's mean absolute error (MAE) in seconds and its labelled sample count."""
    return accuracy.mean_errors(evaluate_predictions(read_logs(spark, data_dir)))


def model_perf_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's cumulative MAE and its delta at the end of every hour with new labels."""
    return accuracy.hourly_history(get_error_samples(read_logs(spark, data_dir)))


def model_perf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by cumulative MAE at the end of each day, with values formatted for display."""
    return accuracy.daily_report(get_error_samples(read_logs(spark, data_dir)))


def rolling_model_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's cumulative MAE and 1,000-trip rolling MAE after every trip.

    The gap between the two curves shows whether a model is still improving.
    """
    return accuracy.learning_curves(get_error_samples(read_logs(spark, data_dir)))


def model_perf_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MAE and bias per model, segmented by hour, day type and passenger count.

    A positive bias means that the model overestimates trip duration.
    """
    samples = get_error_samples(
        read_logs(spark, data_dir), pick_up_columns=["passenger_count"]
    )
    return accuracy.errors_by_segment(samples)


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten trips with the largest absolute error per model and day, for triage."""
    return accuracy.worst_predictions(get_error_samples(read_logs(spark, data_dir)))


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's p50, p90 and p99 absolute errors, which are robust to outliers."""
    return accuracy.error_quantiles(get_error_samples(read_logs(spark, data_dir)))


def best_model_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest serving each trip with the best model as of its pick-up time.

    Returns one row per pick-up. Models are ranked only on trips completed before that time.
    """
    return selection.best_model_asof(read_logs(spark, data_dir))


def served_model_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's MAE with the MAE of always serving the best model.

    Both are measured on the same trips. Served predictions come from :func:`best_model_asof`.
    """
    return selection.served_model_perf(read_logs(spark, data_dir))


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins, draws and MAE for each pair of models, on the trips that both scored.

    Overall MAE is misleading when a challenger receives only part of the traffic.
    """
    return selection.compare_models_pairwise(
        get_error_samples(read_logs(spark, data_dir))
    )


def ops_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the mean prediction lag and the completed and in-progress trip counts.

    A trip's lag is measured from its pick-up record to its last prediction record.
    """
    return operations.ops_perf(read_logs(spark, data_dir))


def ops_perf_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the operational metrics into three dashboard tiles (name, value, display text)."""
    return ops_perf(spark, data_dir).select(inline(operations.operation_tiles()))


def ops_perf_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots of lag and trip counts, each using only records received by then."""
    return operations.ops_perf_history(read_logs(spark, data_dir))


def prediction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last prediction timestamps and the lag for each predicted trip.

    ``too_late`` flags trips whose drop-off was received before any prediction.
    """
    return operations.prediction_times(read_logs(spark, data_dir))


def prediction_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantiles and maximum of first-prediction lag, in seconds, per model and day."""
    logs = read_tables(spark, data_dir, "pick_ups", "predictions")
    return operations.prediction_lag_quantiles(*logs)


def missing_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (trip, model) pairs with no valid prediction, for models in the store at the time.

    ``reason`` distinguishes skipped trips, skipped models and invalid prediction values.
    """
    tables = read_tables(spark, data_dir, "pick_ups", "predictions", "model_store")
    return operations.find_missing_predictions(*tables)


def daily_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and approximate daily and cumulative distinct trip counts per model.

    A row count far above the trip count indicates that a producer is emitting duplicates.
    """
    return operations.daily_distinct_trips(read_table(spark, data_dir, "predictions"))
