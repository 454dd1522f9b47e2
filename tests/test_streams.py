"""Streaming jobs must end with the same rows, however they are batched, stopped or made to fail."""

import random
from collections import Counter
from datetime import datetime, time, timedelta
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tests.brute_force import (
    to_feature_label_arrays,
    labelled_trips,
    mean_and_sd,
    ridge,
    trips_with_valid_features,
)
from tests.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.interruptions import replay_with_interruptions
from tests.made_up import (
    append_parquet_file,
    as_log,
    at,
    make_drop_off,
    make_pick_up,
    prediction,
    read_rows,
    write_tables,
)
from tests.side_by_side import run_concurrently
from tripcast.models.payloads import parse_payload
from tripcast.plans import features_sql, streams, streams_sql
from tripcast.schemas import FEATURES, TYPED_TABLES
from tripcast.sources.replay import Replay
from tripcast.sources.storage import Location
from tripcast.sources.tables import read_table_streams, read_table
from tripcast.streaming.accuracy import BestModel, ModelPerf, WindowedModelPerf
from tripcast.streaming.feature_feed import FeatureChanges
from tripcast.streaming.features import HourlySpeed
from tripcast.streaming.history import run_unordered_backfill, run_ordered_backfill
from tripcast.streaming.jobs import Every, RunOptions
from tripcast.streaming.labels import BoundedLearningQueue, LearningQueue
from tripcast.streaming.single_models import OnlineLinear, OnlineNeighbors, OnlineTree
from tripcast.streaming.tracking import (
    FirstSeenTrips,
    HotKeys,
    LabelTimeouts,
    TripStatus,
)

REFERENCE_SQL_BY_JOB = {
    FirstSeenTrips: features_sql.FIRST_SEEN_TRIPS,
    HourlySpeed: features_sql.HOURLY_SPEED,
    LabelTimeouts: streams_sql.STREAM_LABEL_TIMEOUTS,
    LearningQueue: streams_sql.STREAM_LEARNING_QUEUE,
    ModelPerf: streams_sql.STREAM_MODEL_PERF,
    OnlineNeighbors: streams_sql.STREAM_NEIGHBOR_WINDOW,
    TripStatus: streams_sql.STREAM_TRIP_STATUS,
    WindowedModelPerf: streams_sql.STREAM_WINDOWED_MODEL_PERF,
}


@pytest.fixture(scope="module")
def interrupted(spark, awkward_dir, tmp_path_factory):
    root = Location(spark, str(tmp_path_factory.mktemp("interrupted")))

    def run(job):
        return replay_with_interruptions(
            lambda: job(root / job.__name__), awkward_dir, slices=5
        )

    return run_concurrently(spark, run, REFERENCE_SQL_BY_JOB)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_interruptions_change_no_row(awkward_dir, interrupted, job):
    assert_matches_sql(
        interrupted[job].result().result(), REFERENCE_SQL_BY_JOB[job], awkward_dir
    )


def test_each_change_of_leader_is_logged_once(spark, awkward_dir, folder):
    store = read_table(spark, awkward_dir, "model_store")
    job = replay_with_interruptions(
        lambda: BestModel(folder, store), awkward_dir, slices=7
    )
    job.end_of_input()
    assert job.result().count() > 1
    assert_matches_sql(job.result(), streams_sql.STREAM_BEST_MODEL, awkward_dir)


@pytest.mark.parametrize("slices", [6, 10, timedelta(days=1)])
def test_a_replay_keeps_every_record_and_their_order(
    spark, awkward_dir, folder, slices
):
    log = read_table(spark, awkward_dir, "drop_offs")
    replay = Replay(folder, {"drop_offs": log}, slices)
    ends = []
    while replay.remaining():
        replay.release()
        ends.append(replay.now())
        arrived = spark.read.parquet((folder / "released").path).select(log.columns)
        due = [row for row in rows_of(log) if row["received_at"] <= ends[-1]]
        assert_same_rows(rows_of(arrived), due)
    assert ends == sorted(set(ends))
    if isinstance(slices, int):
        assert len(ends) == slices
    else:
        days = {row["received_at"].date() for row in rows_of(log)}
        assert ends == sorted(datetime.combine(day, time.max) for day in days)


def test_a_job_refuses_to_resume_while_the_clock_is_behind(
    folder, tmp_path, monkeypatch
):
    append_parquet_file(tmp_path, "pick_ups", as_log([make_pick_up("1", 0)]))
    an_hour_ago = SimpleNamespace(time=lambda: datetime.now().timestamp() - 3600)
    run_unordered_backfill(FirstSeenTrips(folder), str(tmp_path))
    monkeypatch.setattr("tripcast.streaming.jobs.time", an_hour_ago)
    with pytest.raises(RuntimeError, match="behind the last batch"):
        run_unordered_backfill(FirstSeenTrips(folder), str(tmp_path))


def test_a_clock_set_back_during_a_run_repeats_no_trip(folder, tmp_path, monkeypatch):
    append_parquet_file(tmp_path, "pick_ups", as_log([make_pick_up("1", 0)]))
    run_unordered_backfill(FirstSeenTrips(folder), str(tmp_path))
    append_parquet_file(
        tmp_path, "pick_ups", as_log([make_pick_up("1", 5), make_pick_up("2", 5)])
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="set back"
    ):
        patch.setattr(
            "tripcast.streaming.jobs._batch_time", lambda _, batch_id: -batch_id
        )
        run_unordered_backfill(FirstSeenTrips(folder), str(tmp_path))
    assert FirstSeenTrips(folder).result().count() == 1

    Path(folder.path, "checkpoint", "offsets", "1").unlink()
    resumed = run_unordered_backfill(FirstSeenTrips(folder), str(tmp_path))
    assert sorted(row.trip_id for row in resumed.collect()) == ["1", "2"]


def test_a_job_refuses_to_resume_without_its_checkpoint(awkward_dir, folder):
    (folder / "_started").make_folder()
    with pytest.raises(FileNotFoundError, match="fresh start"):
        run_unordered_backfill(FirstSeenTrips(folder), awkward_dir)


def test_trip_status_needs_no_order_of_arrival(awkward_dir, folder, tmp_path):
    for part in range(3):
        for table in TYPED_TABLES:
            append_parquet_file(tmp_path, table, read_rows(awkward_dir, table)[part::3])
        status = run_unordered_backfill(TripStatus(folder), str(tmp_path))
    assert_matches_sql(status, streams_sql.STREAM_TRIP_STATUS, awkward_dir)


def test_a_trip_is_not_passed_on_again_for_an_earlier_record_read_later(
    folder, tmp_path
):
    for offset, minute in enumerate([20, 10]):
        append_parquet_file(
            tmp_path, "pick_ups", as_log([make_pick_up("1", minute)], offset)
        )
        seen = run_unordered_backfill(FirstSeenTrips(folder), str(tmp_path))
    assert [row.pick_up_at for row in seen.collect()] == [at(20)]


def test_timeouts_at_the_edges_of_the_wait(spark, tmp_path):
    departures = ["just-in-time", "just-late", "never", "ended-first"]
    data_dir = write_tables(
        tmp_path,
        pick_ups=as_log(
            [
                *(make_pick_up(name, 0) for name in departures),
                make_pick_up("never", 119),
            ]
        )
        + as_log(
            [
                make_pick_up("due-at-the-end", 180),
                make_pick_up("due-before-the-end", 179),
            ],
            9,
        ),
        drop_offs=as_log(
            [
                make_drop_off("ended-first", None, received=-500),
                make_drop_off("just-in-time", 120),
                make_drop_off("just-late", 10, received=120.001),
                make_drop_off(None, 300),
            ]
        ),
    )
    overdue = streams.stream_label_timeouts(spark, data_dir)
    alerts = {row.trip_id: row.deadline for row in overdue.collect()}
    assert alerts == {
        "just-late": at(120),
        "never": at(120),
        "due-before-the-end": at(299),
    }


def test_hot_keys_among_more_keys_than_the_sketch_holds(folder, tmp_path):
    counts = Counter({b"probe#m": 20_000, b"stuck#m": 1000, b"busy#m": 490})
    counts.update({None: 3000, b"\xff": 3000})
    keys = [*counts.elements(), *(b"%d#m" % number for number in range(78_510))]
    random.Random(0).shuffle(keys)
    keys.sort(key=lambda key: key != b"stuck#m")
    for start in range(0, len(keys), 40_000):
        rows = [
            {"record_key": key, "received_at": at(0)}
            for key in keys[start : start + 40_000]
        ]
        append_parquet_file(tmp_path, "prediction_topic", as_log(rows, start))
        report = rows_of(run_unordered_backfill(HotKeys(folder), str(tmp_path)))
    assert {row["record_key"] for row in report} == {"probe#m", "stuck#m"}
    for row in report:
        assert row["total_rows"] == 100_000
        assert row["estimated_rows"] == pytest.approx(
            counts[row["record_key"].encode()], abs=250
        )


def test_the_probe_is_the_only_hot_key_of_the_sample(spark, sample_dir, empty_dir):
    found = [
        row.record_key for row in streams.stream_hot_keys(spark, sample_dir).collect()
    ]
    assert found == ["0000000000#linear-regression"]
    assert streams.stream_hot_keys(spark, empty_dir).isEmpty()


def assert_change_feed_matches_view(feed, data_dir):
    view = {}
    for change in rows_of(feed.orderBy("changed_at", "diff")):
        features = [change[name] for name in FEATURES]
        if change["diff"] == -1:
            assert view.pop(change["trip_id"]) == features
        else:
            assert change["diff"] == 1
            assert view.setdefault(change["trip_id"], features) is features
    net = (
        feed.groupBy("trip_id", *FEATURES)
        .agg(F.sum("diff").alias("diff"))
        .filter("diff != 0")
    )
    assert_matches_sql(net.drop("diff"), features_sql.FEATURES, data_dir)

    left_at = when(F.sum("diff") == 0, F.max("changed_at")).alias("left_at")
    stays = feed.groupBy("trip_id").agg(
        F.min("changed_at").alias("entered_at"), left_at
    )
    assert_matches_sql(stays, streams_sql.FEATURE_VIEW_INTERVALS, data_dir)


def test_the_feature_feed_adds_up_to_the_view(spark, any_dir):
    assert_change_feed_matches_view(
        streams.stream_feature_changes(spark, any_dir), any_dir
    )


def test_the_feature_feed_survives_interruptions(spark, awkward_dir, folder):
    feed = replay_with_interruptions(
        lambda: FeatureChanges(folder), awkward_dir, slices=6
    ).result()
    assert not feed.filter("diff = -1").isEmpty()
    assert_change_feed_matches_view(feed, awkward_dir)
    assert_same_rows(
        rows_of(feed), rows_of(streams.stream_feature_changes(spark, awkward_dir))
    )


def test_the_bounded_queue_forgets_old_trips_and_accounts_for_late_records(
    folder, tmp_path
):
    minutes = range(0, 6000, 20)
    pick_ups = [make_pick_up(str(minute), minute) for minute in minutes]
    drop_offs = [make_drop_off(str(minute), minute + 15) for minute in minutes]
    odd = {
        "late": (15, 76),
        "barely-on-time": (15, 75),
        "long": (181, 181),
        "longest": (180, 180),
    }
    pick_ups += [make_pick_up(name, 1000) for name in odd] + [
        make_pick_up("future", 9e6, received=900)
    ]
    drop_offs += [
        make_drop_off(name, 1000 + end, 1000 + sent)
        for name, (end, sent) in odd.items()
    ]
    predictions = [prediction(str(minute), "m", minute) for minute in minutes]
    predictions += [prediction(name, "m", 1000) for name in odd] + [
        prediction("0", "m", 5000)
    ]
    pick_ups.append(make_pick_up("20", 20, received=4000))
    logs = dict(zip(TYPED_TABLES, map(as_log, (pick_ups, drop_offs, predictions))))
    data_dir = write_tables(tmp_path, **logs)

    job = BoundedLearningQueue(folder / "straight")
    rows = rows_of(run_ordered_backfill(job, data_dir, slices=10))
    assert Counter(
        (row["outcome"], row["trip_id"], row["duration"]) for row in rows
    ) == Counter(
        [
            *(("labelled", str(minute), 900) for minute in minutes),
            ("labelled", "barely-on-time", 900),
            ("labelled", "longest", 10_800),
            ("unlabelled", "long", None),
            ("unlabelled", "late", None),
            ("too_late", "late", None),
            ("too_late", "20", None),
        ]
    )
    assert_same_rows(rows_of(job.output.read()), rows)
    decided = job.output.history().filter("outcome = 'unlabelled'").collect()
    assert {(row.decided_at, row.batch_id < 4) for row in decided} == {
        (at(1240 + 1 / 60), True)
    }
    operators = [
        state for batch in job.query.recentProgress for state in batch.stateOperators
    ]
    written = sum(state.numRowsUpdated for state in operators)
    evicted = sum(state.numRowsRemoved for state in operators)
    assert evicted > 0.7 * written

    resumed = replay_with_interruptions(
        lambda: BoundedLearningQueue(folder / "again"), data_dir, 3
    )
    assert_same_rows(rows_of(resumed.result()), rows)


def test_the_bounded_queue_has_one_outcome_per_prediction(spark, any_dir):
    outcomes = rows_of(streams.stream_late_eviction(spark, any_dir))
    pairs = {
        (row["trip_id"], row["model"]) for row in read_rows(any_dir, "predictions")
    }
    settled = [
        (row["trip_id"], row["model"])
        for row in outcomes
        if row["outcome"] != "too_late"
    ]
    assert sorted(settled) == sorted(pair for pair in pairs if None not in pair)
    late = {
        (table, row["partition_no"], row["record_offset"])
        for table, time in [("pick_ups", "pick_up_at"), ("drop_offs", "drop_off_at")]
        for row in read_rows(any_dir, table)
        if row[time] and row["received_at"] - row[time] > timedelta(hours=1)
    }
    assert len(outcomes) - len(settled) == len(late)


def expected_terms(data_dir):
    x, y = to_feature_label_arrays(
        labelled_trips(trips_with_valid_features(data_dir, "linear-regression"))
    )
    if not len(y):
        return []
    intercept, weights = ridge(x, y)
    terms = [
        ("intercept", intercept, None, None),
        *zip(FEATURES, weights, *mean_and_sd(x)),
    ]
    names = ["term", "weight", "mean_value", "sd_value", "samples"]
    return [dict(zip(names, (*term, len(y)))) for term in terms]


def test_the_online_linear_model_equals_a_fit_on_all_samples(spark, any_dir):
    terms = rows_of(streams.stream_linreg(spark, any_dir))
    assert_same_rows(terms, expected_terms(any_dir), absolute=1e-10)


def test_the_online_linear_model_learns_no_sample_twice(awkward_dir, folder):
    job = replay_with_interruptions(lambda: OnlineLinear(folder), awkward_dir, slices=4)
    assert_same_rows(rows_of(job.result()), expected_terms(awkward_dir), absolute=1e-10)


@pytest.mark.parametrize(("seconds", "versions"), [(0, [1, 2, 3, 4]), (3600, [1, 4])])
def test_models_are_published_at_intervals_and_at_the_stop(
    awkward_dir, folder, seconds, versions
):
    job = OnlineLinear(folder, publish_seconds=seconds)
    run_ordered_backfill(job, awkward_dir, slices=4)
    published = job.store.read().orderBy("model_version").collect()
    assert [row.model_version for row in published] == versions
    weights = [term["weight"] for term in expected_terms(awkward_dir)[1:]]
    np.testing.assert_allclose(
        parse_payload(published[-1].payload).weights, weights, atol=1e-9
    )


def test_a_model_is_published_when_due_even_if_no_batch_follows(
    spark, awkward_dir, folder, monkeypatch
):
    job = OnlineLinear(folder)
    monkeypatch.setattr(Every, "due", lambda self: False)
    with job.running(
        read_table_streams(spark, awkward_dir, job.reads), RunOptions(max_partitions=2)
    ):
        job.catch_up()
        job.tick()
        assert job.store.read().isEmpty()
        monkeypatch.setattr(Every, "due", lambda self: True)
        job.tick()
        assert job.store.read().count() == 1
    assert job.store.read().count() == 1


def test_the_online_tree_survives_interruptions(sample_dir, folder):
    straight = run_ordered_backfill(
        OnlineTree(folder / "straight"), sample_dir, slices=3
    )
    resumed = replay_with_interruptions(
        lambda: OnlineTree(folder / "again"), sample_dir, slices=3
    )
    assert_same_rows(rows_of(resumed.result()), rows_of(straight))
