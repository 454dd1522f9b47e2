"""Tests that inference avoids redundant work. All trips, models and records are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from tests.executions import rows_read
from tests.made_up import (
    as_log,
    as_record,
    payload,
    make_pick_up,
    prediction,
    make_model_upload,
    write_tables,
)
from tripcast.operators.encoding import assign_offsets
from tripcast.operators.spreading import cross_join_models
from tripcast.schemas import FEATURE_TYPES
from tripcast.session import create_local_dataframe
from tripcast.sources.tables import read_table
from tripcast.streaming.history import run_unordered_backfill
from tripcast.streaming.inference import InferenceService, Predictor

NUM_TRIPS = 300
CONSTANT_MODEL_PAYLOAD = payload("tree", nodes=[{"value": 7}])


def test_model_store_and_trips_are_not_rescanned_per_model(spark, folder, tmp_path):
    uploads = [
        make_model_upload(model, version, 0, CONSTANT_MODEL_PAYLOAD)
        for model in "abcde"
        for version in range(40)
    ]
    data_dir = write_tables(tmp_path / "data", model_store=uploads)
    features = (
        lit(1).cast(data_type).alias(name) for name, data_type in FEATURE_TYPES.items()
    )
    source_df = spark.range(NUM_TRIPS).select(
        col("id").cast("string").alias("trip_id"), *features
    )
    source_df.write.parquet(str(tmp_path / "trips"))
    trips_df = spark.read.parquet(str(tmp_path / "trips"))
    predictor = Predictor(folder, lambda: read_table(spark, data_dir, "model_store"), 0)

    def serve():
        assert (
            len(predictor.serve(trips_df, 0, folder / "scratch").collect())
            == 5 * NUM_TRIPS
        )

    assert (
        len(uploads)
        <= rows_read(spark, lambda: predictor.can_serve(trips_df))
        < 1.5 * len(uploads)
    )
    # Expect one scan of the input and two of the sorted trips: to count each block and to score it.
    assert rows_read(spark, serve) < 3.5 * NUM_TRIPS


@pytest.mark.parametrize("max_inline", [1, 10])
def test_offsets_are_unchanged_when_fan_out_follows_sort(spark, folder, max_inline):
    trips_df = spark.range(20).select(col("id").cast("string").alias("trip_id"))
    model_names = ["b", "\U0001f695", "", None, "B", "Ａ"]
    models_df = create_local_dataframe(spark, zip(model_names), "model string")

    def fan_out(df, renumber):
        return cross_join_models(df, models_df, max_inline, renumber)

    def collect_offsets(df):
        rows = df.select("partition_no", "record_offset", "trip_id", "model").collect()
        return sorted(rows, key=lambda row: row[:2])

    end_offsets = [5, 0, 2**40]
    expected = collect_offsets(
        assign_offsets(trips_df.crossJoin(models_df), end_offsets, folder)
    )
    assert (
        collect_offsets(assign_offsets(trips_df, end_offsets, folder, fan_out))
        == expected
    )


def test_existing_predictions_are_fully_validated_but_stored_without_payloads(
    spark, folder, tmp_path
):
    log = as_log(
        [prediction(trip_id, "other", 0) for trip_id in ("taken", "spoilt", "keyless")]
    )
    valid, corrupt, null_key = map(as_record, log)
    corrupt["record_value"] = b'{"features": {"hour_cos": "noon"}, "prediction": 1}'
    null_key["record_key"] = None
    pick_ups = as_log(
        [make_pick_up(trip_id, 1) for trip_id in ("taken", "spoilt", "new", "new")]
    )
    data_dir = write_tables(
        tmp_path / "data",
        prediction_topic=[valid, corrupt, null_key] * 2,
        pick_up_topic=list(map(as_record, pick_ups)) * 2,
        model_store=[
            make_model_upload("m", 1, 0, CONSTANT_MODEL_PAYLOAD),
            make_model_upload("m", 2, 0, None),
        ]
        * 2,
    )
    service = InferenceService(
        folder, lambda: read_table(spark, data_dir, "model_store")
    )
    predictions = run_unordered_backfill(service, data_dir).collect()
    assert sorted((row.trip_id, row.prediction) for row in predictions) == [
        ("new", 7),
        ("spoilt", 7),
    ]
    assert sorted(row.reason for row in service.quarantined().collect()) == [
        "bad_field",
        "bad_key",
    ]
    assert (
        "features"
        not in spark.read.parquet((folder / "earlier_log" / "decoded").path).columns
    )


@pytest.mark.parametrize("taken", [["", "a"], []])
def test_existing_predictions_are_deduplicated_by_trip(spark, folder, tmp_path, taken):
    log = as_log(
        [prediction(trip_id, model, 0) for trip_id in (*taken, None) for model in "xyz"]
    )
    pick_ups = as_log([make_pick_up(trip_id, 1) for trip_id in (*taken, "A")])
    data_dir = write_tables(
        tmp_path / "data",
        prediction_topic=list(map(as_record, log)) * 2,
        pick_up_topic=list(map(as_record, pick_ups)),
        model_store=[make_model_upload("m", 1, 0, CONSTANT_MODEL_PAYLOAD)],
    )
    service = InferenceService(
        folder, lambda: read_table(spark, data_dir, "model_store")
    )
    assert [
        row.trip_id for row in run_unordered_backfill(service, data_dir).collect()
    ] == ["A"]
    assert [row.reason for row in service.quarantined().collect()] == ["bad_key"] * 3
    decoded_df = spark.read.parquet((folder / "earlier_log" / "decoded").path)
    assert sorted(row.trip_id for row in decoded_df.collect()) == taken
