"""Shared storage utilities built on the Hadoop FileSystem API, for any supported path scheme."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripcast.session import runs_locally

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
GENERATION_PREFIX = "generation-"


class Location:
    """A file or directory path accessible to every executor."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, matching how Spark reports paths."""
        return self._files.makeQualified(self._hadoop_path).toUri().toString()

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> Location:
        self._files.mkdirs(self._hadoop_path)
        return self

    def numbered(self, prefix: str) -> list[int]:
        """Return the integer suffixes of entries named ``<prefix><number>``, in ascending order."""
        entries = self._files.globStatus((self / f"{prefix}*")._hadoop_path) or []
        suffixes = (entry.getPath().getName().removeprefix(prefix) for entry in entries)
        return sorted(
            int(suffix) for suffix in suffixes if suffix.removeprefix("-").isdigit()
        )

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, failing if ``target`` already exists."""
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedTempDir(Location):
    """A uniquely named directory owned by this process. The library deletes no other paths.

    The leading underscore hides it from Spark's readers until it is published.
    """

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.path}/_draft-{uuid.uuid4().hex}")
        self._whereabouts: Location = self

    def publish(self, target: Location) -> None:
        """Publish all files with an atomic rename, the mechanism streaming checkpoints also use."""
        self.move_to(target)
        self._whereabouts = target

    def discard(self) -> None:
        self._files.delete(self._whereabouts._hadoop_path, True)

    def discard_at_exit(self) -> None:
        self._files.deleteOnExit(self._whereabouts._hadoop_path)


def get_shared_root(spark: SparkSession) -> Location:
    """Return the shared directory for intermediate data.

    A checkpoint directory must be configured unless Spark runs in local mode.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not runs_locally(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripcast-"))
        root = sc.getCheckpointDir()
    return Location(spark, root) / "tripcast"


def new_scratch_path(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the shared root."""
    return get_shared_root(spark) / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a temporary directory under the shared root and delete it when the context exits."""
    temp_dir = ManagedTempDir(get_shared_root(spark))
    try:
        yield temp_dir
    finally:
        temp_dir.discard()


def materialize(rows: DataFrame, scratch_dir: Location | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage so it is computed once and survives executor loss.

    The table is deleted with ``scratch_dir``, or at application exit if none is given.
    """
    temp_dir = ManagedTempDir(scratch_dir or get_shared_root(rows.sparkSession))
    materialized_df = write_table(rows, temp_dir / "rows")
    if scratch_dir is None:
        temp_dir.discard_at_exit()
    return materialized_df


def write_table(rows: DataFrame, target: Location) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(target.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(target.path)


def get_current_generation(root: Location) -> Location | None:
    """Return the latest generation under ``root``, or None if there is none.

    Data is replaced by writing a new generation, never by deleting the old one, so a failed rerun
    loses no data and in-flight reads of the old generation can finish.
    """
    generation_ids = root.numbered(GENERATION_PREFIX)
    return root / f"{GENERATION_PREFIX}{generation_ids[-1]}" if generation_ids else None


def create_next_generation(root: Location) -> Location:
    generation = (
        root
        / f"{GENERATION_PREFIX}{max(root.numbered(GENERATION_PREFIX), default=0) + 1}"
    )
    logger.info("starting %s", generation.path)
    return generation
