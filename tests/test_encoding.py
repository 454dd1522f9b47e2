"""Tests for topic encoding: wire format round trips, backfills and Kafka column mapping."""

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.compare import assert_same_rows, rows_of
from tests.made_up import as_record, read_rows
from tripcast.operators.decoding import decode
from tripcast.plans import topics
from tripcast.schemas import DROP_OFFS, PICK_UPS, PREDICTIONS
from tripcast.sources.kafka import from_kafka, to_kafka
from tripcast.sources.storage import get_current_generation
from tripcast.sources.tables import read_table


def finite_only(value):
    if isinstance(value, dict):
        return {name: finite_only(field) for name, field in value.items()}
    return None if isinstance(value, float) and not math.isfinite(value) else value


def parse_strict_json(text):
    return json.loads(text, parse_constant=pytest.fail)


@pytest.mark.parametrize(
    ("topic", "rebuild"),
    [
        (PICK_UPS, topics.encode_pick_ups),
        (DROP_OFFS, topics.encode_drop_offs),
        (PREDICTIONS, topics.encode_predictions),
    ],
)
def test_encode_decode_round_trip_matches_typed_table(
    spark, any_dir, folder, topic, rebuild
):
    rows = map(finite_only, read_rows(any_dir, topic.typed_table))
    required_columns = ("trip_id", "model", "prediction")
    valid_rows = [
        row
        for row in rows
        if all(row.get(name, "") is not None for name in required_columns)
    ]

    def normalize(record):
        value = json.dumps(parse_strict_json(record["record_value"]), sort_keys=True)
        key = record["record_key"]
        decoded_key = key if isinstance(key, str) else key.decode()
        return {**record, "record_key": decoded_key, "record_value": value}

    encoded = rows_of(rebuild(spark, any_dir, folder))
    assert_same_rows(
        list(map(normalize, encoded)), [normalize(as_record(row)) for row in valid_rows]
    )

    if topic == PREDICTIONS:
        # A '#' in a trip ID is not escaped, so the decoder treats it as the key delimiter.
        for row in valid_rows:
            row["trip_id"], row["model"], *_ = f"{row['trip_id']}#{row['model']}".split(
                "#"
            )
    written_df = read_table(spark, get_current_generation(folder).path, topic.raw_table)
    assert sorted(map(repr, rows_of(decode(topic, written_df)))) == sorted(
        map(repr, valid_rows)
    )


def test_backfill_publishes_all_trip_events(spark, any_dir):
    trips, expected = read_rows(any_dir, "trips"), {}
    for trip in trips:
        key = str(trip.pop("trip_no")).zfill(len(str(len(trips))))
        start = trip["pickup_datetime"]
        duration = trip.pop("trip_duration")
        if start is not None:
            payload = finite_only(trip) | {"pickup_datetime": start.isoformat()}
            expected["pick-ups", key] = start, payload
            if duration is not None:
                end = start + timedelta(seconds=duration)
                expected["drop-offs", key] = end, {"drop_off_datetime": end.isoformat()}

    records = rows_of(topics.backfill_topics(spark, any_dir))
    assert len(records) == len(expected)
    partitions = defaultdict(list)
    partition_by_key = {}
    for record in records:
        actual = record["event_at"], parse_strict_json(record["record_value"])
        assert actual == expected[record["topic"], record["record_key"]]
        assert record["partition_no"] in (0, 1, 2)
        partition = partition_by_key.setdefault(
            record["record_key"], record["partition_no"]
        )
        assert record["partition_no"] == partition
        partitions[record["topic"], partition].append(
            (record["record_offset"], record["event_at"])
        )
    for entries in partitions.values():
        offsets, event_times = zip(*sorted(entries))
        assert list(offsets) == list(range(len(entries)))
        assert list(event_times) == sorted(event_times)


def test_backfill_replaces_previous_output(spark, sample_dir, awkward_dir, folder):
    topics.backfill_topics(spark, sample_dir, folder)
    topics.backfill_topics(spark, awkward_dir, folder, partitions=5)
    generation_path = get_current_generation(folder).path
    trips = read_rows(awkward_dir, "trips")
    undated_count = sum(trip["pickup_datetime"] is None for trip in trips)
    pick_ups = read_rows(generation_path, "pick_up_topic")
    assert len(pick_ups) == len(trips) - undated_count
    assert {record["partition_no"] for record in pick_ups} == set(range(5))
    assert len(read_rows(generation_path, "undated_trips")) == undated_count > 0


def test_kafka_messages_map_to_records_and_back(spark):
    messages_df = spark.sql(
        """SELECT X'31' AS key, X'7B7D' AS value, 'drop-offs' AS topic, 2 AS partition,
        7L AS offset, TIMESTAMP '2025-03-09 02:30:00.25 UTC' AS timestamp, 0 AS timestampType"""
    )
    records_df = from_kafka(messages_df)
    assert tuple(records_df.first()) == (
        b"1",
        b"{}",
        datetime(2025, 3, 9, 2, 30, 0, 250_000),
        2,
        7,
    )
    assert tuple(to_kafka(DROP_OFFS, records_df).first()) == ("drop-offs", b"1", b"{}")
