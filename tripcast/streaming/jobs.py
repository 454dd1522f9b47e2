"""Base classes for streaming jobs: storage, checkpointing and lifecycle management."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tripcast.functions.columns import pushdown_barrier
from tripcast.functions.times import utc_now
from tripcast.operators.records import union_by_name
from tripcast.session import create_local_dataframe, runs_locally, temporary_settings
from tripcast.sources.sinks import AppendTable, UpsertTable
from tripcast.sources.storage import Location

Inputs = Mapping[str, DataFrame]

# How often training publishes its models and inference reloads them.
MODEL_REFRESH_SECONDS = 30.0

_STREAMING = "org.apache.spark.sql.execution.streaming"
STREAM_SETTINGS = {
    # Trips wait indefinitely for their labels, so keep state on disk with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Spark rejects chained aggregations in update mode because the second would double-count rows
    # that the first re-emits. Ours emit only what is new in the batch; see .trips.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Without a trigger interval, an idle stream would list its folders a hundred times a second.
    "spark.sql.streaming.pollingDelay": "100ms",
}
LOCAL_DISK_SETTINGS = {
    # The default manager spawns several processes for each rename on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Hadoop already writes a checksum for every local file.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    # Listing local folders on the driver is faster than launching a Spark job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


@dataclass(frozen=True)
class RunOptions:
    """Runtime options for a service. The defaults suit live traffic."""

    # Provides the timestamps for predictions, uploads and snapshots.
    clock: Callable[[], datetime] = utc_now
    # Trigger interval: seconds between the starts of consecutive micro-batches.
    interval: float = 1.0
    # Caps state partitions for input of known size. Defaults to the session's shuffle partitions.
    max_partitions: int | None = None
    # For replays: each stage waits for its upstream stages, so results do not depend on timing.
    in_step: bool = False


def _build_stream_settings(folder: Location, options: RunOptions) -> dict[str, str]:
    """Build the Spark settings for a stream, capping the number of shuffle partitions.

    Streams cannot coalesce shuffle partitions, and each partition needs its own state store.
    """
    spark = folder.spark
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if runs_locally(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    return {
        **STREAM_SETTINGS,
        **(LOCAL_DISK_SETTINGS if folder.is_local() else {}),
        "spark.sql.shuffle.partitions": str(
            min(num_partitions, options.max_partitions or num_partitions)
        ),
    }


class Every:
    """A timer that fires on the first check, then once ``seconds`` have passed since it last fired."""

    def __init__(self, seconds: float):
        self.seconds = seconds
        self._last = -math.inf

    def due(self) -> bool:
        now = time.monotonic()
        if now - self._last < self.seconds:
            return False
        self._last = now
        return True


class Service:
    """Base class for a streaming service that persists all state in ``folder`` and resumes from it."""

    # Input tables, read as streams.
    reads: tuple[str, ...] = ()
    # Input tables whose existing data is read in full, in any order, before the other inputs.
    reads_first: tuple[str, ...] = ()
    # Wide input columns that the service never uses.
    ignores: tuple[str, ...] = ()

    def __init__(self, folder: Location):
        self.folder = folder
        self.spark = folder.spark

    def needed(self, log: DataFrame) -> DataFrame:
        """Prune a stored log to the data needed for a replay."""
        return log.drop(*self.ignores)

    def start(self, inputs: Inputs, options: RunOptions) -> None:
        """Start consuming ``inputs``, which holds one stream for each table in ``reads``."""
        raise NotImplementedError

    def catch_up(self) -> None:
        """Block until all available input is processed."""
        raise NotImplementedError

    def await_next_slice(self) -> None:
        """Block until new input can arrive without sharing a micro-batch with earlier input."""
        self.catch_up()

    def stop(self) -> None:
        raise NotImplementedError

    def tick(self) -> None:
        """Run any scheduled work that is due. Call periodically, since batches may be infrequent."""

    def end_of_input(self) -> None:
        """Finalize work that was waiting for later records. Call after the last input, before stopping."""

    def result(self) -> DataFrame:
        raise NotImplementedError

    @contextmanager
    def running(
        self, inputs: Inputs, options: RunOptions | None = None
    ) -> Iterator[None]:
        try:
            self.start(inputs, options or RunOptions())
            yield
        finally:
            self.stop()


class ServiceChain(Service):
    """A pipeline of services, each of which reads only from the inputs and from upstream services."""

    parts: tuple[Service, ...] = ()

    def catch_up(self) -> None:
        for service in self.parts:
            service.catch_up()

    def tick(self) -> None:
        for service in self.parts:
            service.tick()

    def stop(self) -> None:
        with ExitStack() as stack:
            for service in self.parts:
                stack.callback(service.stop)


class TriggerStream:
    """A stream that lets a job trigger a micro-batch when no records arrive.

    This gives work driven by other events a batch id, so it is also written exactly once.
    """

    def __init__(self, folder: Location):
        self._table = AppendTable(folder / "reminders", "is_reminder boolean")

    def added_to(self, stream: DataFrame) -> DataFrame:
        """Union ``stream`` with one row per trigger, in which only ``is_reminder`` is set."""
        combined = union_by_name([stream, self._table.follow()])
        # Spark fails to cache a sorted batch after pruning an empty side of a union from its plan.
        return combined.select(pushdown_barrier(*map(col, combined.columns)))

    def send(self) -> None:
        table = self._table
        table.append(
            table.next_batch(),
            create_local_dataframe(table.spark, [(True,)], table.schema),
        )


def _batch_time(checkpoint: Location, batch_id: int) -> float:
    _, metadata, *_ = (checkpoint / "offsets" / str(batch_id)).read_text().splitlines()
    return json.loads(metadata)["batchTimestampMs"] / 1000


def _validate_clock_monotonic(checkpoint: Location) -> None:
    """Raise unless the clock is past the last batch. Deduplication needs increasing batch times."""
    for batch_id in (checkpoint / "offsets").numbered("")[-1:]:
        lag_seconds = _batch_time(checkpoint, batch_id) - time.time()
        if lag_seconds >= 0:
            raise RuntimeError(
                f"this clock is {lag_seconds:.1f} s behind the last batch; start later"
            )


def _validate_batch_time_monotonic(checkpoint: Location, batch_id: int) -> None:
    """Raise before anything is written if the clock moved backwards while the job was running."""
    if batch_id and _batch_time(checkpoint, batch_id) <= _batch_time(
        checkpoint, batch_id - 1
    ):
        offset_file = checkpoint / "offsets" / str(batch_id)
        raise RuntimeError(
            f"the clock was set back; remove {offset_file.path} to have it planned anew"
        )


class StreamJob(Service):
    """A single streaming query: :meth:`changes` defines it and :meth:`process` handles each batch."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.clock = utc_now
        self.query: StreamingQuery | None = None

    def changes(self, inputs: Inputs) -> DataFrame:
        raise NotImplementedError

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Implementations must read the whole batch and be idempotent."""
        raise NotImplementedError

    def start(self, inputs: Inputs, options: RunOptions) -> None:
        checkpoint = self.folder / "checkpoint"
        marker = self.folder / "_started"
        if marker.exists() and not checkpoint.exists():
            # Batch ids would restart from 0, and the sinks would treat new batches as retries.
            raise FileNotFoundError(f"{checkpoint.path} is gone; make a fresh start")
        _validate_clock_monotonic(checkpoint)
        self.clock = options.clock

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            _validate_batch_time_monotonic(checkpoint, batch_id)
            self.process(batch, batch_id)

        writer = (
            self.changes(inputs)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        writer = writer.trigger(
            processingTime=f"{round(options.interval * 1000)} milliseconds"
        )
        with temporary_settings(
            self.spark, _build_stream_settings(self.folder, options)
        ):
            self.query = writer.start(checkpointLocation=checkpoint.path)
        marker.make_folder()

    def catch_up(self) -> None:
        self.query.processAllAvailable()

    def stop(self) -> None:
        if self.query is not None:
            self.query.stop()


class AppendJob(StreamJob):
    """Appends the stream's rows to the ``output`` table exactly once."""

    schema: str

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.output = AppendTable(folder / "output", self.schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.output.append(batch_id, batch)

    def result(self) -> DataFrame:
        return self.output.read()


class UpsertJob(StreamJob):
    """Upserts the stream's rows into the ``output`` table, keeping the latest row per ``keys``."""

    schema: str
    keys: tuple[str, ...]

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.output = UpsertTable(folder / "output", self.schema, self.keys)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.output.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self.output.read()
