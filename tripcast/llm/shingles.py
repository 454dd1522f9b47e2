"""Word shingling and exact Jaccard similarity between documents.

Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle width
produces a single shingle of all its words, and a text with no words produces none. Shingles are
compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tripcast.llm.words import (
    RollingHasher,
    Words,
    to_list_array,
    iter_text_blocks,
    counts_to_offsets,
    concat_ranges,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words (``width``) and minimum Jaccard similarity (``percent``) for a match."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def tolerates(self, symmetric_diff_size: Column, size_sum: Column) -> Column:
        """Check the Jaccard threshold given two sets' symmetric difference size and summed sizes."""
        return symmetric_diff_size * (100 + self.percent) <= size_sum * (
            100 - self.percent
        )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's shingle hashes in text order, including duplicates, and per-text offsets."""
    words = Words.split(texts)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.bounds[:-1], counts)
    stops = np.minimum(starts + width, np.repeat(words.bounds[1:], counts))
    return RollingHasher(words)(starts, stops), counts_to_offsets(counts)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``shingle_hashes``, with each text's shingles sorted and deduplicated."""
    hashes, offsets = shingle_hashes(texts, width)
    for text_hashes in split_by_text(hashes, offsets):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], counts_to_offsets(is_first[:-1])[offsets]


def split_by_text(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    offset_list = offsets.tolist()
    return [values[start:stop] for start, stop in zip(offset_list, offset_list[1:])]


def set_digests(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each shingle set. Equal sets have equal digests."""
    return pa.array(
        [
            xxhash.xxh3_128_digest(shingles)
            for shingles in split_by_text(hashes, offsets)
        ],
        pa.binary(),
    )


def parity_bitmaps(
    hashes: np.ndarray, set_sizes: np.ndarray, bitmap_words: np.ndarray
) -> pa.ListArray:
    """Build a bitmap of ``bitmap_words`` 64-bit words per set, where each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes et al., 2020).
    """
    bit_offsets = counts_to_offsets(64 * bitmap_words)
    indices = np.repeat(bit_offsets[:-1], set_sizes) + hashes.view(
        np.int64
    ) % np.repeat(64 * bitmap_words, set_sizes)
    parity_bits = np.bincount(indices, minlength=bit_offsets[-1]) % 2 == 1
    return to_list_array(np.packbits(parity_bits).view(np.int64), bitmap_words)


def intersection_and_union_sizes(
    left: pa.Array, right: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the shingle sets for each pair of texts."""

    def iter_shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for block in iter_text_blocks(texts):
            yield from split_by_text(*shingle_sets(block, width))

    intersection_sizes, union_sizes = np.zeros((2, len(left)), np.int64)
    for row, pair in enumerate(zip(iter_shingle_sets(left), iter_shingle_sets(right))):
        merged = np.sort(np.concatenate(pair))
        intersection_sizes[row] = np.count_nonzero(merged[1:] == merged[:-1])
        union_sizes[row] = len(merged) - intersection_sizes[row]
    return intersection_sizes, union_sizes
