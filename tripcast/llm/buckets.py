"""Generate candidate pairs from document buckets whose sizes may be heavily skewed.

A *posting* assigns a ``node`` to a ``bucket``. It includes ``traits``, used by a cheap prefilter to
rule out dissimilar pairs, and a ``centrality`` score, used to select the bucket's hub.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tripcast.llm.frames import broadcast_if_small
from tripcast.sources.storage import Location, materialize

# Approximate members per tile. Tiles salt the join key to spread a large bucket across tasks.
TILE_MEMBERS = 256

CandidatePredicate = Callable[[Column, Column], Column]


def get_candidate_postings(postings_df: DataFrame, scratch_dir: Location) -> DataFrame:
    """Return the postings of buckets with more than one member, adding a ``members`` count.

    Near-duplicates share many buckets, so buckets with identical membership are deduplicated,
    keeping the lowest bucket id.
    """
    buckets_df = (
        postings_df.groupBy("bucket")
        .agg(count("*").alias("members"), bit_xor(xxhash64("node")).alias("membership"))
        .filter(col("members") > 1)
        .groupBy("members", "membership")
        .agg(F.min("bucket").alias("bucket"))
        .drop("membership")
    )
    candidate_buckets_df = broadcast_if_small(materialize(buckets_df, scratch_dir))
    return materialize(postings_df.join(candidate_buckets_df, "bucket"), scratch_dir)


def _ordered_pair_columns(left: Column, right: Column) -> list[Column]:
    return [least(left, right).alias("a"), greatest(left, right).alias("b")]


def generate_hub_pairs(
    postings_df: DataFrame, is_candidate: CandidatePredicate, scratch_dir: Location
) -> DataFrame:
    """Pair each node with the most central node in its bucket (at most one pair per posting)."""
    hub_agg = F.max(struct("centrality", "node", "traits")).alias("hub")
    hubs_df = broadcast_if_small(
        materialize(postings_df.groupBy("bucket").agg(hub_agg), scratch_dir)
    )
    return (
        postings_df.join(hubs_df, "bucket")
        .filter(col("node") != col("hub.node"))
        .filter(is_candidate(col("traits"), col("hub.traits")))
        .select(_ordered_pair_columns(col("node"), col("hub.node")))
        .distinct()
    )


def generate_cross_group_pairs(
    postings_df: DataFrame, is_candidate: CandidatePredicate, scratch_dir: Location
) -> DataFrame:
    """Return all same-bucket pairs whose ``group`` differs and whose traits pass ``is_candidate``.

    The left side of the self-join holds only members outside the bucket's largest group. Cost
    therefore scales with their count, and single-group buckets are skipped.
    """
    largest_groups_df = (
        postings_df.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(max_by("group", "count").alias("largest"), count("*").alias("groups"))
        .filter(col("groups") > 1)
    )
    multi_group_df = postings_df.join(
        broadcast_if_small(materialize(largest_groups_df, scratch_dir)), "bucket"
    )
    num_tiles = ceil(col("members") / TILE_MEMBERS)
    in_largest_group = col("group") == col("largest")
    member = struct("node", "group", "traits", in_largest_group.alias("waits"))
    salted_df = multi_group_df.select(
        "bucket", pmod("node", num_tiles).alias("tile"), member.alias("found")
    )
    replicated_df = multi_group_df.filter(~in_largest_group).select(
        "bucket",
        explode(sequence(lit(0), num_tiles - 1)).alias("tile"),
        member.alias("seeker"),
    )
    return (
        replicated_df.join(salted_df, ["bucket", "tile"])
        .filter(col("found.waits") | (col("seeker.group") < col("found.group")))
        .filter(is_candidate(col("seeker.traits"), col("found.traits")))
        .select(_ordered_pair_columns(col("seeker.node"), col("found.node")))
        .distinct()
    )
