"""Replay stored logs as streams in arrival order.

The files of a stored log are unordered, and Spark's file source ignores the record timestamps
inside them. A replay therefore partitions the logs into time slices by ``received_at`` and moves
one slice at a time into the streaming source directory.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    percentile_approx,
    pmod,
    when,
)

from tripcast.functions.times import EPOCH, epoch_micros
from tripcast.operators.records import union_by_name
from tripcast.sources.storage import Location, ManagedTempDir

# Each slice is identified by its inclusive end time, in epoch microseconds.
SLICE_END_COLUMN = "until"
MIN_FILE_ROWS = 5000
# Up to this many slices, each task writes its own part of every slice, which avoids a shuffle.
MAX_SLICES_PER_TASK = 8

# Either a number of roughly equal-sized slices, or the duration of each slice in arrival time.
Slicing = int | timedelta


def _find_slice_end(arrival_micros: Column, slice_ends: Sequence[int]) -> Column:
    if len(slice_ends) == 1:
        return lit(slice_ends[0]).cast("bigint")
    lower_half = slice_ends[: len(slice_ends) // 2]
    upper_half = slice_ends[len(slice_ends) // 2 :]
    lower_branch = when(
        arrival_micros <= lower_half[-1], _find_slice_end(arrival_micros, lower_half)
    )
    return lower_branch.otherwise(_find_slice_end(arrival_micros, upper_half))


def _compute_slice_ends(records: DataFrame, slices: Slicing) -> tuple[Column, int, int]:
    """Return the slice end expression, the non-empty slice count and the record count."""
    arrival_micros = epoch_micros("received_at")
    if isinstance(slices, timedelta):
        slice_micros = slices // timedelta(microseconds=1)
        slice_end = (
            arrival_micros
            - pmod(arrival_micros, lit(slice_micros))
            + (slice_micros - 1)
        )
        slice_count, record_count = records.agg(
            count_distinct(slice_end), count("*")
        ).first()
        return slice_end, max(slice_count, 1), record_count
    probabilities = [(i + 1) / slices for i in range(slices)]
    quantiles, max_arrival, record_count = records.agg(
        percentile_approx(arrival_micros, probabilities, 100 * slices),
        F.max(arrival_micros),
        count("*"),
    ).first()
    slice_ends = sorted({*quantiles[:-1], max_arrival}) if record_count else [0]
    return _find_slice_end(arrival_micros, slice_ends), len(slice_ends), record_count


class Replay:
    """Replay ``logs`` slice by slice, resuming any replay in ``folder``. Skips empty slices."""

    def __init__(
        self, folder: Location, logs: Mapping[str, DataFrame], slices: Slicing
    ):
        self._columns = {table: log.columns for table, log in logs.items()}
        self._records = union_by_name(
            log.withColumn("log", lit(table)) for table, log in logs.items()
        )
        self._waiting = folder / "waiting"
        self._released = (folder / "released").make_folder()
        if not self._waiting.exists():
            staging_dir = ManagedTempDir(folder)
            self._cut(staging_dir, slices)
            staging_dir.publish(self._waiting)
        self._until = max(self._released.numbered(f"{SLICE_END_COLUMN}="), default=None)

    def _cut(self, target: Location, slices: Slicing) -> None:
        slice_end, slice_count, record_count = _compute_slice_ends(
            self._records, slices
        )
        sliced_df = self._records.withColumn(SLICE_END_COLUMN, slice_end)
        if slice_count > MAX_SLICES_PER_TASK:
            sliced_df = sliced_df.hint("rebalance", SLICE_END_COLUMN, "log")
        # Write enough files per slice to use every core, even if the input is a single file.
        parallelism = target.spark.sparkContext.defaultParallelism
        rows_per_file = max(MIN_FILE_ROWS, record_count // (slice_count * parallelism))
        writer = sliced_df.write.partitionBy(SLICE_END_COLUMN, "log").option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(target.path)

    def streams(self) -> dict[str, DataFrame]:
        """Return one stream per log.

        The streams share a source, so each micro-batch contains complete slices of every log.
        """
        schema = f"{self._records.drop('log').schema.toDDL()}, {SLICE_END_COLUMN} bigint, log string"
        records = self._released.spark.readStream.schema(schema).parquet(
            self._released.path
        )
        return {
            table: records.filter(col("log") == table).select(*columns)
            for table, columns in self._columns.items()
        }

    def has_begun(self) -> bool:
        return self._until is not None

    def remaining(self) -> int:
        return len(self._waiting.numbered(f"{SLICE_END_COLUMN}="))

    def release(self) -> None:
        """Move the next slice into the streaming source directory."""
        self._until = self._waiting.numbered(f"{SLICE_END_COLUMN}=")[0]
        partition_name = f"{SLICE_END_COLUMN}={self._until}"
        (self._waiting / partition_name).move_to(self._released / partition_name)

    def now(self) -> datetime:
        """Return the current replay time, which is the end of the last released slice."""
        return EPOCH + timedelta(microseconds=self._until or 0)
