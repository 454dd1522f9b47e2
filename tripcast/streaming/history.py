"""Backfill and replay helpers that run a service over the full history of stored tables."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripcast.sources.replay import Replay, Slicing
from tripcast.sources.storage import Location, scratch_folder
from tripcast.sources.tables import read_table_streams, read_table, table_file_name
from tripcast.streaming.jobs import Inputs, RunOptions, Service

MIN_SLICES = 2
# In compressed bytes per micro-batch: the input per core, and the minimum input that justifies a
# state partition, since each partition adds task and file overhead to every batch.
SLICE_BYTES_PER_CORE = 64 << 20
MIN_PARTITION_BYTES = 1 << 19
# Use more partitions than cores only when each partition would otherwise exceed this size.
MAX_PARTITION_BYTES = 32 << 20


def _get_input_bytes(service: Service, data_dir: str) -> int:
    folder = Location(service.spark, data_dir)
    return sum((folder / table_file_name(table)).size() for table in service.reads)


def _estimate_state_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Estimate the minimum number of state partitions that keeps all cores busy.

    Every task that reads a batch reports a metric for each state partition, so the total task
    result size grows quadratically with the partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions_per_core = 1 + input_bytes // (cores * MAX_PARTITION_BYTES)
    return min(1 + input_bytes // MIN_PARTITION_BYTES, cores * partitions_per_core)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch, for jobs whose result is independent of batching."""
    return SLICE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def create_replay(
    service: Service,
    folder: Location,
    load_table: Callable[[str], DataFrame],
    slices: Slicing,
) -> Replay:
    """Create a replay of the tables a service reads in order. ``load_table`` loads each by name."""
    ordered_tables = [
        table for table in service.reads if table not in service.reads_first
    ]
    return Replay(
        folder,
        {table: service.needed(load_table(table)) for table in ordered_tables},
        slices,
    )


def run_replay(
    service: Service,
    replay: Replay,
    other_inputs: Inputs,
    max_slices: int | None = None,
    max_partitions: int | None = None,
) -> None:
    """Run a service over the remaining slices of a replay, up to ``max_slices``."""
    slice_count = (
        replay.remaining()
        if max_slices is None
        else min(replay.remaining(), max_slices)
    )
    if slice_count and not replay.has_begun():
        # Release the first slice early to avoid a micro-batch with only the other inputs. Skip this
        # on resume, when the service must first finish the interrupted slice.
        replay.release()
        slice_count -= 1
    options = RunOptions(
        replay.now, interval=0, max_partitions=max_partitions, in_step=True
    )
    with service.running({**replay.streams(), **other_inputs}, options):
        for _ in range(slice_count):
            service.await_next_slice()
            replay.release()
        service.catch_up()
        if not replay.remaining():
            service.end_of_input()


def run_ordered_backfill(
    service: Service, data_dir: str, slices: Slicing | None = None
) -> DataFrame:
    """Run a new service over the tables in ``data_dir`` in arrival order and return its result.

    If ``slices`` is omitted, micro-batches are sized to the cluster, which is only safe when the
    result is independent of batch boundaries. For a resumable run, use :func:`run_replay`.
    """
    spark = service.spark
    input_bytes = _get_input_bytes(service, data_dir)
    slices = slices or max(
        MIN_SLICES, math.ceil(input_bytes / get_max_batch_bytes(spark))
    )
    load_table = partial(read_table, spark, data_dir)
    with scratch_folder(spark) as scratch:
        replay = create_replay(service, scratch, load_table, slices)
        bootstrap_inputs = _read_rate_limited_streams(
            spark, data_dir, service.reads_first
        )
        num_partitions = _estimate_state_partitions(
            spark, input_bytes // max(replay.remaining(), 1)
        )
        run_replay(service, replay, bootstrap_inputs, max_partitions=num_partitions)
    return service.result()


def run_unordered_backfill(service: Service, data_dir: str) -> DataFrame:
    """Run an order-independent service directly on the files in ``data_dir`` and return its result."""
    inputs = _read_rate_limited_streams(service.spark, data_dir, service.reads)
    num_partitions = _estimate_state_partitions(
        service.spark, _get_input_bytes(service, data_dir)
    )
    with service.running(inputs, RunOptions(interval=0, max_partitions=num_partitions)):
        service.catch_up()
    return service.result()


def _read_rate_limited_streams(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...]
) -> Inputs:
    return read_table_streams(
        spark, data_dir, tables, maxBytesPerTrigger=get_max_batch_bytes(spark)
    )
