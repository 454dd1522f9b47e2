"""Tests that ingestion counts records without rereading its output. All records are synthetic."""

from tests.executions import rows_read
from tests.made_up import as_log, as_record, make_pick_up, write_tables
from tripcast.plans import streams
from tripcast.schemas import RAW_TABLES
from tripcast.sources.sinks import CompactingTable
from tripcast.sources.tables import read_logs, read_table
from tripcast.streaming.ingest import _OUTCOME_COUNTS_SCHEMA, IngestService

NUM_RECORDS = 500


def test_batch_and_outcome_counts_each_read_records_once(spark, folder, tmp_path):
    log = as_log([make_pick_up(str(i), i) for i in range(2 * NUM_RECORDS)])
    data_dir = write_tables(
        tmp_path / "data",
        pick_ups=log[:NUM_RECORDS],
        pick_up_topic=list(map(as_record, log[NUM_RECORDS:])),
    )
    service = IngestService(folder, read_logs(spark, data_dir))
    batch_df = service.changes(
        {table: read_table(spark, data_dir, table) for table in RAW_TABLES}
    )
    assert (
        NUM_RECORDS
        <= rows_read(spark, lambda: service.process(batch_df, 0))
        < 1.5 * NUM_RECORDS
    )
    # The result scans the pre-existing records plus one aggregate row for the batch.
    assert rows_read(spark, service.result().collect) == NUM_RECORDS + 1
    assert list(map(tuple, service.result().collect())) == [
        (
            "pick-ups",
            0,
            NUM_RECORDS,
            0,
            0,
            NUM_RECORDS,
            2 * NUM_RECORDS,
            2 * NUM_RECORDS,
        )
    ]


def test_outcome_counts_handle_duplicates_null_keys_and_null_offsets(spark, tmp_path):
    existing = as_log(
        [make_pick_up(None, 0), make_pick_up("held", 1), make_pick_up("spoilt", 2)]
    )
    incoming = as_log(
        [
            make_pick_up(trip_id, 3)
            for trip_id in ("held", "spoilt", "new", "keyless", "blank")
        ],
        1,
    )
    duplicate, corrupt, new, null_key, null_value = map(as_record, incoming)
    records = [
        duplicate,
        {**corrupt, "record_value": b"{"},
        new,
        {**new, "record_offset": None},
        {**null_key, "record_key": None},
        {**null_value, "record_value": None},
    ]
    existing += [
        {**existing[1], "record_offset": None},
        {**existing[1], "partition_no": 1},
    ]
    data_dir = write_tables(tmp_path, pick_ups=existing * 2, pick_up_topic=records * 2)
    assert sorted(map(tuple, streams.ingest_topics(spark, data_dir).collect())) == [
        ("pick-ups", 0, 6, 3, 1, 2, 5, 6),
        ("pick-ups", 1, 0, 0, 0, 0, 1, 2),
    ]


def test_restart_recovers_missing_outcome_counts(spark, folder, tmp_path):
    log = as_log(
        [make_pick_up(trip_id, 0) for trip_id in ("old", "held", "new", None, "later")]
    )
    data_dir = write_tables(
        tmp_path / "data",
        pick_ups=log[:2] * 2,
        pick_up_topic=list(map(as_record, log[1:])) * 2,
    )
    previous_service = IngestService(folder, read_logs(spark, data_dir))
    previous_service._tallies = CompactingTable(
        folder / "elsewhere", _OUTCOME_COUNTS_SCHEMA
    )
    batch_df = previous_service.changes(
        {table: read_table(spark, data_dir, table) for table in RAW_TABLES}
    )
    previous_service.process(batch_df.filter("record_offset < 4"), 0)

    service = IngestService(folder, read_logs(spark, data_dir))
    assert list(map(tuple, service.result().collect())) == [
        ("pick-ups", 0, 3, 1, 1, 1, 3, 4)
    ]
    for _ in range(2):
        service.process(batch_df, 1)
    assert list(map(tuple, service.result().collect())) == [
        ("pick-ups", 0, 4, 1, 1, 2, 4, 5)
    ]
    assert spark.table("pick_ups").count() == 4
