"""Vectorised tokenisation of text blocks, with 64-bit hashes of words and word sequences."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 512

# Byte translation tables applied before splitting. Any byte mapped to a space is a word delimiter.
KEEP_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = KEEP_CASE.lower()
NO_PUNCTUATION = bytes(
    32 if chr(byte) in string.punctuation else byte for byte in LOWER_CASE
)

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values, counts) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def iter_text_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS
) -> Iterator[pa.Array]:
    """Yield consecutive slices to bound memory use. Nulls become empty; texts are never split."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    start = 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        num_rows = int(np.clip(rows_within_limit, 1, max_rows))
        yield texts.slice(start, num_rows)
        start += num_rows


@dataclass(frozen=True)
class Words:
    """A tokenised block of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at ``data[origins[t]]`` and spans word indices ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes = LOWER_CASE) -> Words:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad the buffer so that an 8-byte load from any position in a word stays in bounds.
        joined = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        data = np.frombuffer(joined, np.uint8)
        is_word_byte = data != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_offsets = counts_to_offsets([len(text) + 1 for text in encoded]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Hash the full contents of each word in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = mix64(
                uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.view(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        offsets = np.repeat(self.starts[long_words], extra_chunks) + 8 * concat_ranges(
            np.ones_like(long_words), extra_chunks
        )
        tail_hashes = hash_chunks(
            offsets, np.repeat(self.ends[long_words], extra_chunks) - offsets
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, counts_to_offsets(extra_chunks)[:-1]
        )
        return hashes


class RollingHasher:
    """Computes a position-independent hash of any contiguous word range in constant time."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        powers = np.cumprod(np.full(len(hashes), _BASE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), _INVERSE_BASE, np.uint64)
        )

    def __call__(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[stop] - self._sums[first]) * self._inverse_powers[first]
        )
