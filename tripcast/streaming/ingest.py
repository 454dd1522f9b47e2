"""Ingest service that loads raw topics into typed tables and quarantines invalid records."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from tripcast.operators.decoding import decode_topics
from tripcast.operators.records import union_by_name
from tripcast.schemas import (
    RAW_TABLES,
    RECORD_ID,
    REJECTED_RECORD_SCHEMA,
    TABLE_SCHEMAS,
    TOPICS,
    Topic,
)
from tripcast.session import cached, run_concurrently
from tripcast.sources.sinks import BATCH_ID, SEED_BATCH, AppendTable, CompactingTable
from tripcast.sources.storage import Location
from tripcast.sources.tables import TripLogs, table_file_name
from tripcast.streaming.jobs import Inputs, StreamJob

RECORD_KEY = ("topic", *RECORD_ID)
# Ingest outcomes. SEEDED marks the records that the typed tables were initialized with.
SEEDED = "seeded"
REJECTED = "rejected"
ALREADY_STORED = "already_stored"
INSERTED = "inserted"
_OUTCOME_COUNTS_SCHEMA = (
    "topic string, partition_no int, outcome string, records bigint, with_offset bigint, "
    "last_offset bigint"
)


def _with_topic_name(topic: Topic, records: DataFrame) -> DataFrame:
    return records.withColumn("topic", lit(topic.name))


def _get_receipts_table(folder: Location) -> CompactingTable:
    schema = "topic string, partition_no int, record_offset bigint, outcome string"
    return CompactingTable(folder / "receipts", schema)


def _has_offset() -> Column:
    """Check for an offset. Records without one cannot be deduplicated and only get a receipt."""
    return isnotnull("record_offset")


def _count_outcomes(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("topic", "partition_no", "outcome").agg(
        count("*").alias("records"),
        count_if(_has_offset()).alias("with_offset"),
        F.max("record_offset").alias("last_offset"),
    )


def _sum_outcome_counts(count_column: str, *outcomes: str) -> Column:
    """Sum ``count_column`` over the given outcomes, defaulting to zero."""
    return zeroifnull(F.sum(when(col("outcome").isin(*outcomes), col(count_column))))


class IngestService(StreamJob):
    """Deduplicates the topics' valid records and merges them into copies of the typed tables.

    The copies make ``folder`` usable as a data folder and are registered as SQL views under their
    table names. A narrow receipts table stores every record's outcome. Each batch looks up only its
    own offset ranges there, using the sorted files' statistics for data skipping, so the service
    keeps no state in memory. Records are decoded before any shuffle, and only rejected records
    retain their raw bytes.
    """

    reads = RAW_TABLES

    def __init__(self, folder: Location, stored_logs: TripLogs):
        super().__init__(folder)
        self.tables = {
            topic: AppendTable(
                folder / table_file_name(topic.typed_table),
                TABLE_SCHEMAS[topic.typed_table],
            )
            for topic in TOPICS
        }
        self.quarantine = AppendTable(folder / "quarantine", REJECTED_RECORD_SCHEMA)
        self.receipts = _get_receipts_table(folder)
        self._tallies = CompactingTable(folder / "tallies", _OUTCOME_COUNTS_SCHEMA)
        logs = dict(zip(TOPICS, stored_logs))
        record_keys = union_by_name(
            _with_topic_name(topic, log).select(*RECORD_KEY)
            for topic, log in logs.items()
        )
        seeds = {self.receipts: record_keys.withColumn("outcome", lit(SEEDED))}
        seeds |= {
            self.tables[t]: log.dropDuplicates(list(RECORD_ID))
            for t, log in logs.items()
        }
        run_concurrently(
            self.spark, (partial(table.seed, df) for table, df in seeds.items())
        )
        self._tally_earlier_batches()
        self._register_views()

    def _tally_earlier_batches(self) -> None:
        """Backfill outcome counts from the receipts if the folder has batches but no counts yet."""
        last_batch = self.receipts.last_batch()
        if last_batch is not None and self._tallies.last_batch() is None:
            existing_receipts = self.receipts.read().filter(col("outcome") != SEEDED)
            self._tallies.append(last_batch, _count_outcomes(existing_receipts))

    def _register_views(self) -> None:
        for topic, table in self.tables.items():
            table.read().createOrReplaceTempView(topic.typed_table)

    def changes(self, inputs: Inputs) -> DataFrame:
        return decode_topics({topic: inputs[topic.raw_table] for topic in TOPICS})

    def _known(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the existing record keys in the batch's offset ranges, with a ``was_read`` flag."""
        offset_ranges = batch.groupBy("topic", "partition_no").agg(
            F.min("record_offset"), F.max("record_offset")
        )
        range_predicate = " OR ".join(
            f"topic = '{topic}' AND partition_no = {partition} "
            f"AND record_offset BETWEEN {min_offset} AND {max_offset}"
            for topic, partition, min_offset, max_offset in offset_ranges.collect()
        )
        # Read through the stream's session to use the same shuffle partition count as the batch.
        receipts = _get_receipts_table(Location(batch.sparkSession, self.folder.path))
        return (
            receipts.history()
            .filter((col(BATCH_ID) < batch_id) & expr(range_predicate or "false"))
            .groupBy(*RECORD_KEY)
            .agg(bool_or(col("outcome") != SEEDED).alias("was_read"))
        )

    @staticmethod
    def _new_receipts(records: DataFrame, existing_keys: DataFrame) -> DataFrame:
        """Return the records not seen in any earlier batch, each with its ``outcome``."""
        outcome = (
            when(isnotnull("rejected"), REJECTED)
            .when(isnotnull("was_read"), ALREADY_STORED)
            .otherwise(INSERTED)
        )
        # Both sides are already partitioned by the join key, so a sort-merge join needs no shuffle.
        joined = records.join(existing_keys.hint("merge"), list(RECORD_KEY), "left")
        return joined.filter("was_read IS NOT TRUE").withColumn("outcome", outcome)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with (
            cached(batch.dropDuplicates(list(RECORD_KEY))) as records,
            cached(self._known(records, batch_id)) as existing_keys,
        ):
            new_records = self._new_receipts(records, existing_keys)
            receipts = new_records.select(*RECORD_KEY, "outcome").sortWithinPartitions(
                *RECORD_KEY
            )
            self.receipts.append(batch_id, receipts)
            records_with_offsets = new_records.filter(_has_offset())
            inserted = records_with_offsets.filter(col("outcome") == INSERTED)
            appends = {
                self.tables[t]: inserted.filter(col("topic") == t.name) for t in TOPICS
            }
            rejected = records_with_offsets.filter(col("outcome") == REJECTED)
            appends[self.quarantine] = rejected.select("rejected.*")
            actions = (
                partial(table.append, batch_id, df) for table, df in appends.items()
            )
            run_concurrently(self.spark, actions)
            # Write the counts last, so a batch is counted only after all its records are written.
            self._tallies.append(batch_id, _count_outcomes(new_records))
        self._register_views()

    def result(self) -> DataFrame:
        """Return the outcome counts and the next offset to read for each topic and partition.

        Seeded records are counted from the typed tables, and all others from the per-batch counts.
        """
        seeds = union_by_name(
            _with_topic_name(t, table.read_batch(SEED_BATCH))
            for t, table in self.tables.items()
        )
        counts = union_by_name(
            [
                _count_outcomes(seeds.withColumn("outcome", lit(SEEDED))),
                self._tallies.read(),
            ]
        )
        outcomes = [REJECTED, ALREADY_STORED, INSERTED]
        return counts.groupBy("topic", "partition_no").agg(
            _sum_outcome_counts("records", *outcomes).alias("records_read"),
            *(
                _sum_outcome_counts("records", outcome).alias(outcome)
                for outcome in outcomes
            ),
            (
                _sum_outcome_counts("records", SEEDED)
                + _sum_outcome_counts("with_offset", INSERTED)
            ).alias("table_records"),
            (F.max("last_offset") + 1).alias("next_offset"),
        )
