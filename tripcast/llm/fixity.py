"""A fixity audit of WARC replicas using Merkle trees.

Each replica is read once. Its records are the leaves, followed by increasingly wide offset ranges,
files, hash buckets of files (``shelf``), and the root. The audit compares the roots, then descends
only into the children of mismatched nodes. Every node has a bounded fan-out.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tripcast.llm.frames import broadcast_if_small
from tripcast.llm.warc import read_extents
from tripcast.sources.storage import Location, materialize, scratch_folder


@dataclass(frozen=True)
class MerkleTreeShape:
    """The layout of a Merkle tree. Only trees with the same shape can be compared.

    ``range_bytes`` is ordered from widest to narrowest. ``shelves`` is the number of buckets that
    file names are hashed into.
    """

    range_bytes: tuple[int, ...] = (1 << 23, 1 << 16)
    shelves: int = 4096

    def leaf_path(self) -> dict[str, Column]:
        """Return the key columns from root to leaf. A node at depth ``d`` uses the first ``d``."""
        ranges = {
            f"range_{size}": expr(f"offset div {size}") for size in self.range_bytes
        }
        file_bucket = pmod(xxhash64("file"), lit(self.shelves))
        return {
            "shelf": file_bucket,
            "file": col("file"),
            **ranges,
            "offset": col("offset"),
        }


def build_merkle_trees(
    extents: DataFrame, shape: MerkleTreeShape, folder: Location
) -> list[DataFrame]:
    """Build a tree per ``replica`` in ``folder`` and return the levels from roots to leaves.

    A node's ``digest`` is a hash of its children's keys and digests, in sorted order.
    """
    path_cols = list(shape.leaf_path())
    levels = [materialize(extents.withColumns(shape.leaf_path()), folder)]
    for depth in reversed(range(len(path_cols))):
        children = sort_array(collect_list(struct(path_cols[depth], "digest")))
        digest = unhex(sha2(to_json(children), 256)).alias("digest")
        parents = levels[0].groupBy("replica", *path_cols[:depth]).agg(digest)
        levels.insert(0, materialize(parents, folder))
    return levels


def find_mismatched_leaves(
    levels: Sequence[DataFrame],
    num_replicas: int,
    shape: MerkleTreeShape,
    scratch: Location,
) -> DataFrame:
    """Return the extents that differ between replicas, exiting early if the roots match."""
    path_cols = list(shape.leaf_path())
    is_mismatch = (count("*") < num_replicas) | (F.min("digest") != F.max("digest"))
    if not levels[0].agg(is_mismatch).first()[0]:
        return levels[-1].limit(0)

    frontier = levels[1]
    for depth in range(1, len(levels)):
        key_cols = path_cols[:depth]
        compared = frontier.groupBy(key_cols).agg(is_mismatch.alias("differs"))
        mismatches = broadcast_if_small(
            materialize(compared.filter("differs"), scratch)
        )
        frontier = levels[min(depth + 1, len(path_cols))].join(
            mismatches, key_cols, "left_semi"
        )
    return frontier


def _compare_with_majority(leaves: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Compare each replica's version of a record with the most common version."""
    record_key = ["file", "record_id", "occurrence"]
    version = struct("offset", "length", "digest")
    occurrence_window = Window.partitionBy("file", "record_id", "replica").orderBy(
        "offset"
    )
    actual = leaves.filter(col("record_id").isNotNull()).select(
        "replica",
        "file",
        "record_id",
        row_number().over(occurrence_window).alias("occurrence"),
        version.alias("own"),
    )
    replica_rank = array_position(lit(list(replicas)), col("replica"))
    version_rank = struct(-count("*"), F.min(replica_rank)).alias("doubt")
    expected = (
        actual.groupBy(*record_key, "own")
        .agg(version_rank, min_by("replica", replica_rank).alias("holder"))
        .groupBy(record_key)
        .agg(
            min_by("own", "doubt").alias("good"),
            min_by("holder", "doubt").alias("holder"),
        )
        .withColumn("replica", explode(lit(list(replicas))))
    )
    finding = (
        when(col("own").isNull(), "missing")
        .when(col("own.digest") != col("good.digest"), "altered")
        .when(col("own.offset") != col("good.offset"), "moved")
    )
    extent = coalesce("own", "good")
    findings = expected.join(actual, [*record_key, "replica"], "left").select(
        "replica",
        "file",
        extent["offset"].alias("offset"),
        extent["length"].alias("length"),
        finding.alias("finding"),
        "record_id",
        col("holder").alias("repair_from"),
    )
    unreadable = leaves.filter(col("record_id").isNull()).select(
        "replica", "file", "offset", "length", lit("unreadable").alias("finding")
    )
    return findings.dropna(subset="finding").unionByName(
        unreadable, allowMissingColumns=True
    )


def audit(
    spark: SparkSession,
    replicas: Mapping[str, str],
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Find the differences between replicas, given as a mapping of name to folder.

    Each row has a ``replica``, ``file``, ``offset``, ``length`` and one ``finding``:

    * ``unreadable``: bytes that cannot be parsed as a record;
    * ``missing``: a record present in another replica, reported at its location there;
    * ``altered`` or ``moved``: a record with the wrong bytes, or at the wrong offset.

    The last three include the ``record_id`` and a replica to ``repair_from``. The most common
    version is treated as correct, with ties going to the replica listed first. All records of an
    absent or empty file are reported as missing. Identical replicas produce no rows, even if they
    are empty or identically corrupted.
    """
    if len(replicas) < 2:
        raise ValueError("an audit needs at least two replicas")
    extents = (
        read_extents(spark, folder).withColumn("replica", lit(name))
        for name, folder in replicas.items()
    )
    with scratch_folder(spark) as scratch:
        levels = build_merkle_trees(
            reduce(DataFrame.unionByName, extents), shape, scratch
        )
        leaves = find_mismatched_leaves(levels, len(replicas), shape, scratch)
        return materialize(
            _compare_with_majority(materialize(leaves, scratch), list(replicas))
        )
