"""Test that the rollout resolves model versions without rescanning trips, using synthetic data."""

from pyspark.sql.functions import col, lit

from tests.executions import rows_read
from tests.made_up import (
    as_log,
    at,
    payload,
    make_pick_up,
    make_model_upload,
    write_tables,
)
from tripcast.models.scoring import Scorer
from tripcast.plans import streams
from tripcast.schemas import FEATURE_TYPES
from tripcast.sources.tables import read_table
from tripcast.streaming import rollout

NUM_TRIPS = 1000


def make_constant_model_upload(model, version, minute):
    """Build an upload for a model that always predicts its own version number."""
    return make_model_upload(
        model, version, minute, payload("tree", nodes=[{"value": version}])
    )


def test_batch_scans_stored_trips_twice_and_loads_only_required_versions(
    spark, folder, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        pick_ups=as_log([make_pick_up(str(i), 50 + i % 21) for i in range(NUM_TRIPS)]),
        model_store=[
            make_constant_model_upload("m", version, 10 * version)
            for version in range(12)
        ],
    )
    features = (lit(1).cast(dtype).alias(name) for name, dtype in FEATURE_TYPES.items())
    asked_at = col("received_at").alias("asked_at")
    trips_df = read_table(spark, data_dir, "pick_ups").select(
        "trip_id", asked_at, *features
    )
    store_df = read_table(spark, data_dir, "model_store")
    job, loaded_dfs = rollout.ModelRollout(folder), []
    job._live.append(0, store_df)
    assert job.can_serve(
        store_df.selectExpr("*", "updated_at AS known_at", "false AS is_reminder")
    )
    monkeypatch.setattr(
        rollout, "Scorer", lambda df: loaded_dfs.append(df) or Scorer(df)
    )

    def serve_batch():
        assert len(job.serve(trips_df, 0, folder / "scratch").collect()) == NUM_TRIPS

    # One scan of the input and two of the materialized copy: to list trip hours and to score.
    assert rows_read(spark, serve_batch) < 3.5 * NUM_TRIPS
    assert sorted(row.model_version for row in loaded_dfs[0].collect()) == [5, 6, 7]


def test_resolves_versions_at_batch_boundaries_with_duplicates_and_null_keys(
    spark, tmp_path
):
    minute_by_trip = {"early": 0, None: 5, "on-reload": 60, "between": 61, "last": 120}
    uploads = [
        make_constant_model_upload("m", 1, 10),
        make_constant_model_upload("m", 2, 59.75),
        make_constant_model_upload("m", 4, 60),
        make_constant_model_upload("m", 3, 60.5),
        make_model_upload("m", 9, 61, None),
        make_constant_model_upload("n", 1, 120),
        make_constant_model_upload("m", 5, 120.25),
    ]
    log = as_log(
        [make_pick_up(trip_id, minute) for trip_id, minute in minute_by_trip.items()]
    )
    data_dir = write_tables(tmp_path, pick_ups=log * 2, model_store=uploads * 2)
    served_df = streams.stream_model_rollout(spark, data_dir).drop("waited_seconds")
    assert sorted(map(tuple, served_df.collect())) == [
        ("between", "m", 4, at(61), 4),
        ("early", "m", 1, at(10), 1),
        ("last", "m", 4, at(120), 4),
        ("last", "n", 1, at(120), 1),
        ("on-reload", "m", 4, at(60), 4),
    ]
