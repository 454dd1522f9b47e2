"""Idempotent Parquet sinks for ``foreachBatch``.

Spark retries the last micro-batch after a failure. Each sink commits its output atomically under
the batch ID, so rewriting a committed batch has no effect.
"""

import json
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from tripcast.session import create_local_dataframe
from tripcast.sources.storage import Location, ManagedTempDir

BATCH_ID = "batch_id"
# Batch ID reserved for a table's initial contents, loaded before the stream's first batch.
SEED_BATCH = -1


def force_evaluation(df: DataFrame) -> None:
    """Evaluate ``df`` with a no-op write. A stream saves state only when its output is consumed."""
    df.write.format("noop").mode("append").save()


class _BatchFolders:
    """Base class for sinks that store each batch in its own write-once subdirectory.

    If ``keep`` is set, only the latest ``keep`` batches written by this instance are retained.
    Batches from previous runs are never deleted.
    """

    def __init__(self, folder: Location, keep: int | None = None):
        self.folder = folder.make_folder()
        self._keep = keep
        self._written: deque[ManagedTempDir] = deque()

    def _batch(self, batch_id: int) -> Location:
        return self.folder / f"{BATCH_ID}={batch_id}"

    def has(self, batch_id: int) -> bool:
        return self._batch(batch_id).exists()

    def batches(self) -> list[int]:
        return self.folder.numbered(f"{BATCH_ID}=")

    def last_batch(self, before: int | None = None) -> int | None:
        if before is not None and self.has(before - 1):
            return before - 1
        return max(
            (n for n in self.batches() if before is None or n < before), default=None
        )

    def next_batch(self) -> int:
        """Return the next unused batch ID, for batch jobs that have no stream to assign one."""
        last_batch_id = self.last_batch()
        return 0 if last_batch_id is None else last_batch_id + 1

    def _commit(self, batch_id: int, write_fn: Callable[[Location], None]) -> None:
        staging_dir = ManagedTempDir(self.folder)
        write_fn(staging_dir)
        staging_dir.publish(self._batch(batch_id))
        if self._keep is not None:
            self._written.append(staging_dir)
            if len(self._written) > self._keep:
                self._written.popleft().discard()


class _ParquetBatches(_BatchFolders):
    def __init__(self, folder: Location, schema: str, keep: int | None = None):
        super().__init__(folder, keep)
        self.spark = folder.spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def _write_once(self, batch_id: int, df: DataFrame) -> None:
        if self.has(batch_id):
            force_evaluation(df)
        else:
            writer = df.select(*self.columns).write
            self._commit(batch_id, lambda staging_dir: writer.parquet(staging_dir.path))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return create_local_dataframe(self.spark, [], self.schema)
        paths = (self._batch(batch_id).path for batch_id in batch_ids)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_batch(self, batch_id: int | None) -> DataFrame:
        return self.read_batches([] if batch_id is None else [batch_id])


class AppendTable(_ParquetBatches):
    """An append-only Parquet table partitioned by batch ID, readable by any batch or stream job."""

    def append(self, batch_id: int, df: DataFrame) -> None:
        self._write_once(batch_id, df)

    def append_parts(self, batch_id: int, parts: Iterable[DataFrame]) -> None:
        """Write ``parts`` sequentially and commit them atomically as one new batch."""

        def write_parts(staging_dir: Location) -> None:
            staging_dir.make_folder()
            for part in parts:
                part.select(*self.columns).write.parquet(
                    staging_dir.path, mode="append"
                )

        self._commit(batch_id, write_parts)

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from ``df``, unless it has already been seeded."""
        if not self.has(SEED_BATCH):
            self.append(SEED_BATCH, df)

    def history(self) -> DataFrame:
        """Return all rows with the ``batch_id`` that added them."""
        return self.spark.read.schema(f"{self.schema}, {BATCH_ID} bigint").parquet(
            self.folder.path
        )

    def read(self) -> DataFrame:
        return self.history().drop(BATCH_ID)

    def follow(self, **options: str | int) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)


class CompactingTable:
    """An append-only table that uses tiered compaction to limit the number of directories.

    Every ``merge_every`` batches in a tier are compacted into one batch in the next tier, under
    the last batch ID included, so each row is rewritten at most twice. Compaction inputs are
    retained temporarily for slow readers. Because rows move between directories, read the table
    through this class rather than as a stream.
    """

    def __init__(self, folder: Location, schema: str, merge_every: int = 100):
        self.spark = folder.spark
        self.merge_every = merge_every
        self.tiers = [
            AppendTable(folder / f"tier-{level}", f"{schema}, {BATCH_ID} bigint", keep)
            for level, keep in enumerate([2 * merge_every, 2 * merge_every, None])
        ]

    def append(self, batch_id: int, df: DataFrame) -> None:
        self.tiers[0].append(batch_id, _with_batch_id(df, batch_id))
        for source_tier, target_tier in pairwise(self.tiers):
            last_merged_id = target_tier.last_batch()
            unmerged_ids = [
                n
                for n in source_tier.batches()
                if last_merged_id is None or n > last_merged_id
            ]
            if len(unmerged_ids) >= self.merge_every:
                target_tier.append(
                    unmerged_ids[-1], source_tier.read_batches(unmerged_ids)
                )

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from ``df``, unless it has already been seeded."""
        self.tiers[-1].seed(_with_batch_id(df, SEED_BATCH))

    def last_batch(self, before: int | None = None) -> int | None:
        return self.tiers[0].last_batch(before)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch, which must be among the last ``merge_every`` batches."""
        return self.tiers[0].read_batch(batch_id).drop(BATCH_ID)

    def history(self) -> DataFrame:
        """Return all rows with the ``batch_id`` that added them."""
        tier_dfs, last_read_id = [], SEED_BATCH - 1
        # List each tier once, highest first, so concurrent compaction can't drop or duplicate rows.
        for tier in reversed(self.tiers):
            newer_ids = [n for n in tier.batches() if n > last_read_id]
            tier_dfs.append(tier.read_batches(newer_ids))
            last_read_id = max(newer_ids, default=last_read_id)
        return reduce(DataFrame.union, tier_dfs)

    def read(self) -> DataFrame:
        return self.history().drop(BATCH_ID)


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_ID, lit(batch_id).cast("bigint"))


class SnapshotTable(_ParquetBatches):
    """A table replaced by each batch. Recent snapshots are retained for retries and slow readers."""

    def __init__(self, folder: Location, schema: str, keep: int = 10):
        super().__init__(folder, schema, keep)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        self._write_once(batch_id, df)

    def latest(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot, optionally limited to batch IDs less than ``before``."""
        return self.read_batch(self.last_batch(before))


class UpsertTable:
    """A merge-on-read table with one row per key, where each batch writes only its changed rows.

    Changes are appended and applied at read time to the latest snapshot, which is rewritten every
    ``merge_every`` batches. The previous snapshot and its changes are retained for slow readers.
    """

    def __init__(
        self, folder: Location, schema: str, keys: Sequence[str], merge_every: int = 100
    ):
        self.keys = list(keys)
        self.merge_every = merge_every
        self.changes = AppendTable(folder / "changes", schema, keep=2 * merge_every)
        self.merged = SnapshotTable(folder / "merged", schema, keep=2)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        self.changes.append(batch_id, df)
        self.merge_if_due(batch_id)

    def merge_if_due(self, batch_id: int, keep: Column | bool = True) -> None:
        """When due, merge all changes into a new snapshot containing the rows that match ``keep``."""
        snapshot_id = self.merged.last_batch()
        if (
            batch_id - (SEED_BATCH if snapshot_id is None else snapshot_id)
            >= self.merge_every
        ):
            self.merged.replace(batch_id, self.read().filter(lit(keep)))

    def read(self) -> DataFrame:
        df = self.changes.history()
        snapshot_id = self.merged.last_batch()
        if snapshot_id is not None:
            snapshot_df = self.merged.read_batch(snapshot_id).withColumn(
                BATCH_ID, lit(snapshot_id)
            )
            df = df.filter(col(BATCH_ID) > snapshot_id).unionByName(snapshot_df)
        value_columns = [name for name in self.changes.columns if name not in self.keys]
        latest_values = max_by(struct(*value_columns), BATCH_ID).alias("newest")
        return df.groupBy(*self.keys).agg(latest_values).select(*self.keys, "newest.*")


class JsonStateStore(_BatchFolders):
    """Store a job's fixed-size state, such as model statistics, as one JSON document per batch."""

    def __init__(self, folder: Location):
        super().__init__(folder, keep=2)

    def save(self, batch_id: int, state: Any) -> None:
        if not self.has(batch_id):
            state_json = json.dumps(state)
            self._commit(
                batch_id,
                lambda staging_dir: (staging_dir / "state.json").write_text(state_json),
            )

    def load(self, before: int | None = None) -> Any:
        """Return the latest state or None, optionally limited to batch IDs less than ``before``."""
        batch_id = self.last_batch(before)
        if batch_id is None:
            return None
        return json.loads((self._batch(batch_id) / "state.json").read_text())
