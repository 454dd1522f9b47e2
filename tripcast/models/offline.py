"""Offline training of the three models on archived trips, with the final week as the test set."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    lit,
    to_date,
    when,
    xxhash64,
)

from tripcast.functions.columns import all_not_null
from tripcast.functions.features import pick_up_feature_inputs, features_as_doubles
from tripcast.functions.times import EPOCH, plus_seconds, time_literal
from tripcast.models.geometry import feature_matrix
from tripcast.models.learners import POINT_DECIMALS
from tripcast.models.moments import Moments, compute_moments
from tripcast.models.payloads import MAX_POINTS, NUM_NEIGHBORS, Model, NeighborModel
from tripcast.models.scoring import Scorer
from tripcast.models.tree import fit_tree
from tripcast.models.versions import create_uploads_df
from tripcast.operators.decoding import FIELDS
from tripcast.operators.features import features_with_speeds
from tripcast.operators.labels import absolute_error, finished_at
from tripcast.schemas import (
    DECISION_TREE,
    LINEAR_REGRESSION,
    NEAREST_NEIGHBORS,
    PICK_UPS,
)
from tripcast.session import create_local_dataframe
from tripcast.sources.storage import Location, materialize, scratch_folder, write_table
from tripcast.sources.tables import table_file_name

TEST_DAYS = 7


def _select_complete_trips(archive: DataFrame) -> DataFrame:
    """Map archived trips to the typed tables' column names and drop rows with nulls."""
    renamed_df = archive.withColumnsRenamed(
        {field.path: field.column for field in FIELDS[PICK_UPS]}
    )
    trips = renamed_df.select(
        col("trip_no").cast("string").alias("trip_id"),
        *pick_up_feature_inputs(),
        plus_seconds("pick_up_at", col("trip_duration")).alias("drop_off_at"),
        col("trip_duration").cast("double").alias("duration"),
    )
    return trips.filter(all_not_null(*trips.columns))


def _get_test_start(trips: DataFrame) -> datetime:
    start_date = date_sub(to_date(F.max("pick_up_at")), TEST_DAYS - 1)
    return trips.agg(start_date.cast("timestamp_ntz")).first()[0] or EPOCH


def _fit_neighbors(train_df: DataFrame, moments: Moments) -> NeighborModel:
    """Fit a k-NN model on up to ``MAX_POINTS`` trips, sampled by hash to span the whole period."""
    sampled_df = train_df.orderBy(xxhash64("trip_id"), "trip_id").limit(MAX_POINTS)
    trips = sampled_df.select(*features_as_doubles(), "duration").toArrow()
    scaler = moments.scaler()
    points = scaler.standardize(feature_matrix(trips)).round(POINT_DECIMALS)
    return NeighborModel(scaler, NUM_NEIGHBORS, points, trips["duration"].to_numpy())


def _fit_models(train_df: DataFrame, moments: Moments) -> dict[str, Model]:
    return {
        LINEAR_REGRESSION: moments.ridge(),
        DECISION_TREE: fit_tree(train_df, moments),
        NEAREST_NEIGHBORS: _fit_neighbors(train_df, moments),
    }


def train_and_test(archive: DataFrame, output_dir: Location) -> DataFrame:
    """Train on trips that ended before the final week and report each model's error on that week.

    Writes two tables to ``output_dir``: ``model_store``, which can warm-start the services, and
    ``test_predictions``. Hourly speeds and scaling are computed from the training trips only.
    """
    spark = archive.sparkSession
    trips = _select_complete_trips(archive)
    test_start = _get_test_start(trips)
    is_training = finished_at() < time_literal(test_start)
    is_test = col("pick_up_at") >= time_literal(test_start)
    labelled_df = features_with_speeds(
        trips, trips.filter(is_training), keep=["pick_up_at", "drop_off_at", "duration"]
    )

    with scratch_folder(spark) as scratch_dir:
        samples = materialize(labelled_df, scratch_dir)
        train_df = samples.filter(is_training)
        moments = compute_moments(train_df)
        models = _fit_models(train_df, moments)
        payloads = [
            (name, 1, model.payload(moments.count)) for name, model in models.items()
        ]
        model_store = create_uploads_df(spark, payloads, test_start)
        write_table(model_store, output_dir / table_file_name("model_store"))
        scorer = Scorer(model_store)
        scored_df = scorer.score(scorer.fan_out(samples.filter(is_test)))
        predictions = write_table(
            scored_df.select("trip_id", "model", "prediction", "duration"),
            output_dir / table_file_name("test_predictions"),
        )

    baseline = lit(moments.mean_duration).cast("double")
    metrics_df = predictions.groupBy("model").agg(
        count("*").alias("test_trips"),
        avg(F.abs(col("duration") - baseline)).alias("baseline_error"),
        when(baseline.isNotNull(), avg(absolute_error())).alias("test_error"),
    )
    train_counts = [(name, moments.count) for name in models]
    report_df = create_local_dataframe(
        spark, train_counts, "model string, training_trips bigint"
    )
    return report_df.join(metrics_df, "model", "left").fillna({"test_trips": 0})
