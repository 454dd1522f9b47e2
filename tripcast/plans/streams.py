"""Run each streaming job from empty state as a backfill over the stored tables.

Jobs that depend on arrival order consume an ordered replay; the others stream directly from
the table files. Use the CLI to run a job continuously or to resume one.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripcast.sources.storage import new_scratch_path
from tripcast.sources.tables import read_logs, read_table
from tripcast.streaming.accuracy import BestModel, ModelPerf, WindowedModelPerf
from tripcast.streaming.feature_feed import FeatureChanges
from tripcast.streaming.features import HourlySpeed
from tripcast.streaming.history import run_unordered_backfill, run_ordered_backfill
from tripcast.streaming.inference import InferenceService
from tripcast.streaming.ingest import IngestService
from tripcast.streaming.labels import BoundedLearningQueue, LearningQueue
from tripcast.streaming.learning import LearningService
from tripcast.streaming.loop import PredictLearnLoop
from tripcast.streaming.monitoring import MonitoringService
from tripcast.streaming.rollout import ModelRollout
from tripcast.streaming.single_models import OnlineLinear, OnlineNeighbors, OnlineTree
from tripcast.streaming.tracking import (
    FirstSeenTrips,
    HotKeys,
    LabelTimeouts,
    TripStatus,
)

# Trees grow and models are published between replay batches. Jobs sensitive to this are batched
# by log timestamp, so their output does not depend on the cluster or the data volume.
LEARNING_STEP = timedelta(days=1)


def ingest_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topics into copies of the typed tables; return record counts per partition."""
    service = IngestService(
        new_scratch_path(spark, "ingest"), read_logs(spark, data_dir)
    )
    return run_ordered_backfill(service, data_dir)


def inference_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score trips missing from the prediction log with every stored model; return the new rows."""
    service = InferenceService(
        new_scratch_path(spark, "inference"),
        lambda: read_table(spark, data_dir, "model_store"),
    )
    return run_ordered_backfill(service, data_dir)


def learning_service(
    spark: SparkSession, data_dir: str, step: timedelta = LEARNING_STEP
) -> DataFrame:
    """Train the stored models on the topics and publish them; return a per-model report."""
    model_store = read_table(spark, data_dir, "model_store")
    return run_ordered_backfill(
        LearningService(new_scratch_path(spark, "learning"), model_store),
        data_dir,
        step,
    )


def monitoring_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the three topics; return the final dashboard tiles."""
    return run_unordered_backfill(
        MonitoringService(new_scratch_path(spark, "monitoring")), data_dir
    )


def predict_learn_loop(
    spark: SparkSession, data_dir: str, step: timedelta = LEARNING_STEP
) -> DataFrame:
    """Run inference, training and monitoring from untrained models; return labelled predictions."""
    # A replay batch spans far more than the usual refresh interval, so publish after every batch.
    loop = PredictLearnLoop(new_scratch_path(spark, "loop"), refresh_seconds=0)
    return run_ordered_backfill(loop, data_dir, step)


def stream_model_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip with the model versions live on receipt, waiting if none is live yet."""
    return run_ordered_backfill(
        ModelRollout(new_scratch_path(spark, "rollout")), data_dir
    )


def stream_first_seen_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the pick-up stream, keeping each trip's first record."""
    return run_ordered_backfill(
        FirstSeenTrips(new_scratch_path(spark, "first-seen")), data_dir
    )


def stream_trip_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row per trip with its status and its minimum and maximum prediction."""
    return run_unordered_backfill(
        TripStatus(new_scratch_path(spark, "trip-status")), data_dir
    )


def stream_label_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each trip with no drop-off two hours after its pick-up was received."""
    return run_ordered_backfill(
        LabelTimeouts(new_scratch_path(spark, "label-timeouts")), data_dir
    )


def stream_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys (at least 1% of the prediction topic's records) using bounded memory."""
    return run_unordered_backfill(
        HotKeys(new_scratch_path(spark, "hot-keys")), data_dir
    )


def stream_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mean speed per hour of day as trips complete."""
    return run_ordered_backfill(
        HourlySpeed(new_scratch_path(spark, "hourly-speed")), data_dir
    )


def stream_feature_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a change feed for the feature view so that subscribers can maintain a replica."""
    return run_ordered_backfill(
        FeatureChanges(new_scratch_path(spark, "feature-changes")), data_dir
    )


def stream_learning_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw topics into labelled samples, each appended when its last record arrives."""
    return run_ordered_backfill(
        LearningQueue(new_scratch_path(spark, "learning-queue")), data_dir
    )


def stream_late_eviction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label predictions, evicting expired trips from state; return outcomes and late records."""
    return run_ordered_backfill(
        BoundedLearningQueue(new_scratch_path(spark, "bounded-queue")), data_dir
    )


def stream_model_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's cumulative mean absolute error (MAE) as labels arrive."""
    return run_ordered_backfill(
        ModelPerf(new_scratch_path(spark, "model-perf")), data_dir
    )


def stream_windowed_model_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's MAE over one-hour sliding windows to surface sudden degradation."""
    return run_ordered_backfill(
        WindowedModelPerf(new_scratch_path(spark, "windowed-perf")), data_dir
    )


def stream_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored models hourly; return the hours at which the best model changed."""
    model_store = read_table(spark, data_dir, "model_store")
    return run_ordered_backfill(
        BestModel(new_scratch_path(spark, "best-model"), model_store), data_dir
    )


def stream_linreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear model on the stream; return its final weights and scaler state."""
    return run_ordered_backfill(
        OnlineLinear(new_scratch_path(spark, "online-linear")), data_dir
    )


def stream_neighbor_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the k-NN model on the stream; return its window of the latest 1,000 samples."""
    return run_ordered_backfill(
        OnlineNeighbors(new_scratch_path(spark, "online-neighbors")), data_dir
    )


def adaptive_tree_online(
    spark: SparkSession, data_dir: str, step: timedelta = LEARNING_STEP
) -> DataFrame:
    """Train the adaptive tree on the stream; return its error and shape after each step."""
    return run_ordered_backfill(
        OnlineTree(new_scratch_path(spark, "online-tree")), data_dir, step
    )
