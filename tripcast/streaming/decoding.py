"""Stateless first stage of a service: parses raw records once for all downstream jobs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull
from pyspark.sql.types import StructType

from tripcast.functions.times import time_literal
from tripcast.operators.decoding import decode_topics
from tripcast.schemas import RECORD_ID, REJECTED_RECORD_SCHEMA, TABLE_SCHEMAS, Topic
from tripcast.session import cached
from tripcast.sources.sinks import AppendTable
from tripcast.sources.storage import Location
from tripcast.streaming.jobs import Inputs, StreamJob

logger = logging.getLogger(__name__)


class TopicDecoder(StreamJob):
    """Appends the topics' valid records to ``decoded`` and their invalid records to ``quarantine``.

    All topics share one table, so downstream jobs receive a batch's records together. The typed
    columns in ``unused_columns`` are validated and then dropped.
    """

    def __init__(
        self,
        folder: Location,
        topics: Sequence[Topic],
        unused_columns: Sequence[str] = (),
    ):
        super().__init__(folder)
        self.topics = topics
        self._unused = unused_columns
        topic_schemas = (
            StructType.fromDDL(TABLE_SCHEMAS[topic.typed_table]) for topic in topics
        )
        fields = {
            field.name: field
            for schema in topic_schemas
            for field in schema
            if field.name not in unused_columns
        }
        merged_schema = StructType(list(fields.values()))
        self.decoded = AppendTable(
            folder / "decoded", f"topic string, {merged_schema.toDDL()}"
        )
        self.quarantine = AppendTable(folder / "quarantine", REJECTED_RECORD_SCHEMA)

    def changes(self, inputs: Inputs) -> DataFrame:
        records = {topic: inputs[topic.raw_table] for topic in self.topics}
        return decode_topics(records).drop(*self._unused)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            rejected_metrics = Observation()
            observed = batch.observe(
                rejected_metrics,
                count("rejected").alias("count"),
                F.min("rejected.received_at").alias("oldest"),
            )
            self.decoded.append(batch_id, observed.filter(isnull("rejected")))
            rejected_count = rejected_metrics.get["count"]
            min_received_at = rejected_metrics.get["oldest"]
            if rejected_count:
                logger.info("batch %d has %d invalid records", batch_id, rejected_count)
                rejected = batch.filter(isnotnull("rejected")).select("rejected.*")
                # Duplicates have the same received_at, so older files can be skipped.
                quarantined = self.quarantine.read().filter(
                    col("received_at") >= time_literal(min_received_at)
                )
                newly_rejected = rejected.distinct().join(
                    quarantined, ["topic", *RECORD_ID], "left_anti"
                )
                self.quarantine.append(batch_id, newly_rejected)

    def follow(self, **options: str | int) -> Inputs:
        """Return streams of the decoded records, keyed by typed table name."""
        records = self.decoded.follow(**options)
        return {
            t.typed_table: records.filter(col("topic") == t.name) for t in self.topics
        }
