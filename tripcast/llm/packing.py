"""Best-fit bin packing of documents into training sequences, with source and cluster constraints.

Only documents longer than a sequence are split (Ding et al., 2024). The chunks are hash-partitioned
individually into shards of bounded size, so that skewed sources and clusters are spread evenly.
Each shard is packed independently.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tripcast.llm.frames import make_text_udf
from tripcast.llm.words import RollingHasher, Words
from tripcast.sources.storage import materialize

UNCONSTRAINED = -1
# Duplicate rows are counted and then numbered in batches of this size to keep arrays bounded.
_COPIES_PER_CHUNK = 10_000


@dataclass
class _Bin:
    """A bin's constraint state. Bit ``i`` is set once source or cluster ``i`` is at its limit."""

    full_sources: int = 0
    clusters: int = 0
    source_counts: Counter = field(default_factory=Counter)


def best_fit(
    chunks: Iterable[tuple[int, int, int]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset for each ``(length, source index, cluster index)``, in order.

    Bins are sorted by remaining capacity. The search starts at the tightest fit and continues until
    it finds a bin with no conflict. Ties go to the oldest bin.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length, source, cluster in chunks:
        source_bit = 0 if source == UNCONSTRAINED else 1 << source
        cluster_bit = 0 if cluster == UNCONSTRAINED else 1 << cluster
        for idx in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            target_bin = bins[open_bins[idx][1]]
            if not (
                target_bin.full_sources & source_bit
                or target_bin.clusters & cluster_bit
            ):
                remaining, bin_id = open_bins.pop(idx)
                break
        else:
            remaining = capacity
            bin_id = len(bins)
            target_bin = _Bin()
            bins.append(target_bin)

        target_bin.clusters |= cluster_bit
        target_bin.source_counts[source] += 1
        if target_bin.source_counts[source] == max_per_source:
            target_bin.full_sources |= source_bit
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
        yield bin_id, capacity - remaining


def _dictionary_encode(values: pa.ChunkedArray) -> list[int]:
    return (
        values.combine_chunks()
        .dictionary_encode()
        .indices.fill_null(UNCONSTRAINED)
        .to_pylist()
    )


def _pack_shard(shard: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    shard = shard.sort_by([("length", "descending"), ("draw", "ascending")])
    chunks = zip(
        shard["length"].to_pylist(),
        _dictionary_encode(shard["source"]),
        _dictionary_encode(shard["cluster"]),
    )
    bin_ids, offsets = np.array(list(best_fit(chunks, capacity, max_per_source))).T
    return (
        shard.append_column(
            "sequence_id", pa.array(shard["shard"].to_numpy() << 32 | bin_ids)
        )
        .append_column("position", pa.array(offsets))
        .drop_columns(["shard", "draw"])
    )


def _split_into_chunks(docs: DataFrame, capacity: int) -> DataFrame:
    """Split each row into full-capacity chunks and a remainder.

    Each chunk gets a ``draw`` hash that differs even between duplicate rows.
    """
    group_cols = [
        "doc_id",
        "source",
        "cluster",
        col("length").cast("long").alias("total"),
    ]
    total = col("total")
    num_copies = col("count")
    first_copy = col("first_copy")
    batch_starts = sequence(lit(0), num_copies - 1, lit(_COPIES_PER_CHUNK))
    last_copy = least(first_copy + _COPIES_PER_CHUNK, num_copies) - 1
    return (
        docs.filter(col("length") > 0)
        .groupBy(group_cols)
        .count()
        .withColumn("first_copy", explode(batch_starts))
        .withColumn("copy", explode(sequence(first_copy, last_copy)))
        .withColumn("start", explode(sequence(lit(0), total - 1, lit(capacity))))
        .select(
            "doc_id",
            "source",
            "cluster",
            "start",
            least(total - col("start"), lit(capacity)).alias("length"),
            xxhash64("doc_id", "source", "cluster", total, "copy", "start").alias(
                "draw"
            ),
        )
    )


def pack(
    docs: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 4,
    shard_pieces: int = 2_000,
) -> DataFrame:
    """Pack documents (``doc_id``, ``length``, ``source``, ``cluster``) into sequences.

    A sequence holds at most ``capacity`` tokens, one chunk per duplicate cluster, and
    ``max_per_source`` chunks per source. Each output row is a chunk: ``length`` tokens from
    document offset ``start``, placed at ``position`` in ``sequence_id``. The result is
    deterministic regardless of input partitioning.

    A null source or cluster is unconstrained. Rows with a null or non-positive length are skipped.
    Duplicate rows are packed separately, and other columns are dropped.
    """
    if min(capacity, max_per_source, shard_pieces) < 1:
        raise ValueError("capacity, max_per_source and shard_pieces must be positive")
    chunks = materialize(_split_into_chunks(docs, capacity))
    num_shards = chunks.count() // shard_pieces + 1
    schema = f"{chunks.drop('draw').schema.toDDL()}, sequence_id long, position long"
    return (
        chunks.withColumn("shard", pmod("draw", lit(num_shards)))
        # Set the partition count, or Spark would coalesce this small shuffle into too few tasks.
        .repartition(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard"
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, capacity, max_per_source), schema
        )
        .select(
            "sequence_id", "position", "doc_id", "start", "length", "source", "cluster"
        )
    )


def _lengths_and_digests(texts: pa.Array) -> pa.Array:
    words = Words.split(texts)
    non_empty = np.flatnonzero(words.counts)
    digests = np.zeros(len(texts), np.uint64)
    digests[non_empty] = RollingHasher(words)(
        words.bounds[non_empty], words.bounds[non_empty + 1]
    )
    return pa.StructArray.from_arrays(
        [words.counts, digests.view(np.int64)], ["length", "cluster"]
    )


def pack_words(docs: DataFrame, clusters: DataFrame | None = None) -> DataFrame:
    """Run ``pack`` on documents (``doc_id``, ``text``, ``source``), using words as tokens.

    ``clusters`` maps each ``doc_id`` to its ``cluster``. If omitted, texts that differ only in
    whitespace and ASCII case share a cluster.
    """
    stats_udf = make_text_udf(_lengths_and_digests, "length long, cluster long")
    doc_stats = docs.select("doc_id", "source", inline(array(stats_udf("text"))))
    if clusters is not None:
        doc_stats = doc_stats.drop("cluster").join(clusters, "doc_id", "left")
    return pack(doc_stats)
