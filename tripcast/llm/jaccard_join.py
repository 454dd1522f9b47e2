"""Exact Jaccard self-join using prefix filtering with multiple global orders (Rong et al., 2013).

Similar sets must have overlapping prefixes under any global shingle order. Prefix shingles from the
first order are the bucket keys for candidate generation. A candidate pair must also overlap in the
prefixes of every other order, and pass a parity bitmap filter, before its texts are compared. None
of the filters produces false negatives.

All orders put rare shingles first, which keeps boilerplate out of the prefixes. They differ in how
they break ties between shingles of similar frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrays_overlap,
    bit_count,
    col,
    floor,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    struct,
    zip_with,
)

from tripcast.llm.frames import broadcast_model, make_text_udf
from tripcast.llm.near_duplicates import CandidateMethod, with_both_ends
from tripcast.llm.shingles import (
    SimilarityConfig,
    parity_bitmaps,
    split_by_text,
    set_digests,
    shingle_sets,
)
from tripcast.llm.words import to_list_array, iter_text_blocks, mix64
from tripcast.sources.storage import Location, materialize, scratch_folder

PROFILE_SCHEMA = (
    "digest binary, size long, prefix array<long>, other_prefixes array<array<int>>, "
    "parity array<long>"
)
# Shingles are counted per text chunk of this size, and reported if they reach the minimum count.
COUNTING_BYTES = 16 << 20
MIN_REPORTED_COUNT = 3


@dataclass(frozen=True)
class GlobalShingleOrder:
    """Orders shingles by ``levels`` (log-scaled counts), breaking ties with a seeded hash.

    The last entry of ``levels`` is 0, the default for shingles not in ``common``.
    """

    common: pd.Index
    levels: np.ndarray

    def sort_keys(self, shingles: np.ndarray, num_orders: int) -> Iterator[np.ndarray]:
        """Yield, for each order, non-negative sort keys that also identify the shingles."""
        levels = self.levels[self.common.get_indexer(shingles)].astype(np.uint64) << 57
        for seed in mix64(np.arange(1, num_orders + 1, dtype=np.uint64)):
            yield (levels | mix64(shingles ^ seed) >> 7).view(np.int64)


def _select_top_frequency_levels(levels_df: DataFrame, max_rows: int) -> DataFrame:
    """Keep as many complete frequency levels as fit in ``max_rows``, highest first."""
    level_counts = sorted(levels_df.groupBy("level").count().collect(), reverse=True)
    running_totals = accumulate(count for _, count in level_counts)
    top_levels = [
        level
        for (level, _), total in zip(level_counts, running_totals)
        if total <= max_rows
    ]
    return levels_df.where(col("level").isin(top_levels))


def compute_global_order(
    docs: DataFrame, width: int, max_common: int
) -> GlobalShingleOrder:
    """Rank the most frequent shingles in the corpus. Counts affect only speed, never results."""

    def count_frequent_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_blocks(batch["text"], COUNTING_BYTES, len(batch)):
                shingles = np.concatenate(
                    [shingle_sets(block, width)[0] for block in iter_text_blocks(chunk)]
                )
                shingles.sort()
                lag = MIN_REPORTED_COUNT - 1
                frequent, excess_counts = np.unique(
                    shingles[lag:][shingles[lag:] == shingles[:-lag]],
                    return_counts=True,
                )
                yield pa.record_batch(
                    {"shingle": frequent.view(np.int64), "count": excess_counts + lag}
                )

    partial_counts_df = docs.select("text").mapInArrow(
        count_frequent_shingles, "shingle long, count long"
    )
    levels_df = partial_counts_df.groupBy("shingle").agg(
        floor(log2(F.sum("count"))).alias("level")
    )
    with scratch_folder(docs.sparkSession) as scratch:
        common = _select_top_frequency_levels(
            materialize(levels_df, scratch), max_common
        ).toArrow()
    levels = np.append(common["level"].to_numpy(), 0).astype(np.uint8)
    return GlobalShingleOrder(
        pd.Index(common["shingle"].to_numpy().view(np.uint64)), levels
    )


def _compute_profiles(
    texts: pa.Array,
    global_order: GlobalShingleOrder,
    similarity: SimilarityConfig,
    num_orders: int,
) -> pa.Array:
    shingles, offsets = shingle_sets(texts, similarity.width)
    sizes = np.diff(offsets)
    prefix_lengths = np.minimum(sizes * (100 - similarity.percent) // 100 + 1, sizes)
    primary_prefixes, *secondary_prefixes = (
        [
            np.sort(text_keys)[:length]
            for text_keys, length in zip(split_by_text(keys, offsets), prefix_lengths)
        ]
        for keys in global_order.sort_keys(shingles, num_orders)
    )
    # 32-bit keys are enough for the overlap test: a collision only adds a false-positive candidate.
    truncated_keys = np.concatenate(
        [
            prefix
            for text_prefixes in zip(*secondary_prefixes)
            for prefix in text_prefixes
        ]
    ).astype(np.int32)
    other_prefixes = to_list_array(
        truncated_keys, np.repeat(prefix_lengths, len(secondary_prefixes))
    )
    # Use at least eight bits per shingle that may differ, so that few differences cancel out.
    parity_words = 1 << np.frexp(prefix_lengths // 8)[1]
    fields = {
        "digest": set_digests(shingles, offsets),
        "size": sizes,
        "prefix": to_list_array(np.concatenate(primary_prefixes), prefix_lengths),
        "other_prefixes": to_list_array(
            other_prefixes, [len(secondary_prefixes)] * len(texts)
        ),
        "parity": parity_bitmaps(shingles, sizes, parity_words),
    }
    return pa.record_batch(fields).to_struct_array()


def _hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance after XOR-folding the longer bitmap to the shorter one's length.

    Both lengths must be powers of two.
    """
    num_words = least(F.size(left), F.size(right))

    def xor_fold(bitmap: Column, word_index: Column) -> Column:
        indices = sequence(word_index, F.size(bitmap) - 1, num_words)
        return aggregate(
            indices, lit(0).cast("long"), lambda acc, i: acc.bitwiseXOR(bitmap[i])
        )

    def add_word_distance(acc: Column, word_index: Column) -> Column:
        return acc + bit_count(
            xor_fold(left, word_index).bitwiseXOR(xor_fold(right, word_index))
        )

    return aggregate(
        sequence(lit(0), num_words - 1), lit(0).cast("long"), add_word_distance
    )


@dataclass(frozen=True)
class JaccardJoin(CandidateMethod):
    """Exact candidate generation method for the functions in ``near_duplicates``.

    ``max_common`` caps the broadcast list of shingles that are ranked by frequency.
    """

    likeness: SimilarityConfig = SimilarityConfig()
    orders: int = 3
    max_common: int = 500_000

    def __post_init__(self):
        if self.orders < 2:
            raise ValueError("at least two orders are needed")

    def profile(self, docs: DataFrame) -> Column:
        similarity = self.likeness
        num_orders = self.orders
        global_order = compute_global_order(docs, similarity.width, self.max_common)
        broadcast_order = broadcast_model(docs.sparkSession, global_order)

        def profile_texts(texts: pa.Array) -> pa.Array:
            return _compute_profiles(
                texts, broadcast_order.value, similarity, num_orders
            )

        return make_text_udf(profile_texts, PROFILE_SCHEMA)("text")

    def postings(self, nodes: DataFrame) -> DataFrame:
        """Explode each node's prefix into one posting per shingle.

        ``reach`` is the positional filter bound: the size of the largest set that can match when
        this is the first shared shingle. Earlier shingles are not shared, so a later position
        lowers the maximum overlap.
        """
        size = col("size")
        percent = self.likeness.percent
        max_match_size = floor((size - col("place")) * (100 + percent) / percent) - size
        return nodes.select(
            "node", "size", posexplode("prefix").alias("place", "bucket")
        ).select(
            "bucket",
            "node",
            (max_match_size / size).alias("centrality"),
            struct(size, max_match_size.alias("reach")).alias("traits"),
        )

    def may_link(self, left: Column, right: Column) -> Column:
        return (left["size"] <= right["reach"]) & (right["size"] <= left["reach"])

    def sift(self, pairs: DataFrame, nodes: DataFrame, scratch: Location) -> DataFrame:
        """Filter candidate pairs by parity bitmap, then by prefix overlap in the other orders.

        The bitmap filter runs first because its joined rows are an eighth of the size.
        """
        a, b = col("of_a"), col("of_b")
        distance = _hamming_distance(a["parity"], b["parity"])
        filters = [
            (
                struct("parity", "size"),
                self.likeness.tolerates(distance, a["size"] + b["size"]),
            ),
            (col("other_prefixes"), array_min(zip_with(a, b, arrays_overlap))),
        ]
        for required_col, condition in filters:
            filtered_df = with_both_ends(
                pairs, nodes.select("node", required_col), scratch
            ).where(condition)
            pairs = materialize(filtered_df.select("a", "b"), scratch)
        return pairs
