"""Tests that the predict-learn loop scores each trip once and runs independent stages concurrently."""

import threading
from datetime import timedelta

from tests.made_up import (
    MODELS,
    as_log,
    as_record,
    at,
    make_drop_off,
    make_pick_up,
    write_tables,
)
from tripcast.models.versions import create_untrained_store
from tripcast.schemas import FEATURE_COLUMNS
from tripcast.session import create_local_dataframe
from tripcast.streaming.history import run_ordered_backfill
from tripcast.streaming.inference import Predictor
from tripcast.streaming.loop import PredictLearnLoop

MINUTES_PER_DAY = 24 * 60


def test_scoring_udf_is_evaluated_once_per_prediction(spark, folder, capsys):
    trip = ("a", 1, False, 0.05, 0.0, 1.0, 0.0)
    trips_df = create_local_dataframe(
        spark, [trip], f"trip_id string, {FEATURE_COLUMNS}"
    )
    predictor = Predictor(folder, lambda: create_untrained_store(spark), 0)
    assert predictor.can_serve(trips_df)
    predictor.serve(trips_df, 0, folder / "scratch").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_next_batch_is_decoded_during_training_and_scored_afterwards(folder, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        pick_up_topic=list(
            map(
                as_record,
                as_log([make_pick_up("a", 0), make_pick_up("b", MINUTES_PER_DAY)]),
            )
        ),
        drop_off_topic=list(map(as_record, as_log([make_drop_off("a", 10)]))),
    )
    loop = PredictLearnLoop(folder, 0)
    next_batch_decoded = threading.Event()
    decode = loop.decoder.process
    learn = loop.learning.process

    def decode_and_signal(batch_df, batch_id):
        decode(batch_df, batch_id)
        if batch_id == 1:
            next_batch_decoded.set()

    def wait_and_learn(batch_df, batch_id):
        assert next_batch_decoded.wait(120)
        learn(batch_df, batch_id)

    loop.decoder.process, loop.learning.process = decode_and_signal, wait_and_learn
    rows = run_ordered_backfill(loop, data_dir, timedelta(days=1)).collect()
    label_counts = sorted((row.trip_id, row.labels_seen) for row in rows)
    assert label_counts == sorted([("a", 0), ("b", 1)] * len(MODELS))
    uploads = loop.learning.store.read().filter("model_version > 0").collect()
    assert {row.updated_at.date() for row in uploads} == {at(0).date()}
