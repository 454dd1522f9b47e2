"""Hash text units for substring deduplication and remove duplicate spans from a text.

Each unit is normalised to its words, with ASCII letters lower-cased. Positions are UTF-8 byte
offsets into the original text, except that ``remove_spans`` returns its spans in code points.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tripcast.llm.words import RollingHasher, Words, counts_to_offsets, concat_ranges

_WORD = re.compile(rb"\S+")
_ONLY_LINE_BREAKS = bytes(
    byte if byte == ord("\n") else ord(" ") for byte in range(256)
)

Span = tuple[int, int]


@dataclass(frozen=True)
class TextUnitConfig:
    """Settings that determine which parts of a text count as duplicates.

    Every non-blank line is hashed, or every blank-line-delimited paragraph if ``paragraphs`` is set.
    A unit of at least ``min_words`` is a duplicate as soon as it recurs. Shorter units may recur by
    chance, so they must appear in ``min_documents`` documents. Copied passages often start and end
    mid-line, so any repeated sequence of ``passage_words`` words also counts, unless that is None.
    """

    paragraphs: bool = False
    min_words: int = 20
    passage_words: int | None = 50
    min_documents: int = 3

    @property
    def context_bytes(self) -> int:
        """Bytes of context needed to cover the words of a passage beyond its outermost window."""
        return 16 * (self.passage_words or 0)


def _line_ranges(
    texts: pa.Array, words: Words, config: TextUnitConfig
) -> tuple[np.ndarray, np.ndarray]:
    newlines = Words.split(texts, _ONLY_LINE_BREAKS)
    newlines_before = counts_to_offsets(newlines.ends - newlines.starts)
    newlines_before = newlines_before[np.searchsorted(newlines.starts, words.starts)]
    unit_starts = np.flatnonzero(np.diff(newlines_before) > config.paragraphs) + 1
    boundaries = np.union1d(unit_starts, words.bounds)
    return boundaries[:-1], boundaries[1:]


def _sliding_reduce(reduce_fn: Callable, values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width += step
    return values


def _winnow_windows(
    words: Words, hasher: RollingHasher, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select fingerprint windows of just over half a passage by winnowing (Schleimer et al., 2003).

    Selects the window with the minimum hash within each sequence of ``passage_words`` words, so two
    copies of a passage yield the same overlapping windows. The first and last windows of each text
    are also selected, so that the whole text is covered.
    """
    width = passage_words // 2 + 1
    num_candidates = passage_words - width + 1
    counts = (words.counts - width + 1) * (words.counts >= passage_words)
    starts = concat_ranges(words.bounds[:-1], counts)
    positions = concat_ranges(np.zeros_like(counts), counts)
    # Use zero where no window starts, so a candidate range crossing a text boundary selects nothing.
    padded = np.zeros(len(words.starts) + 2 * (num_candidates - 1), np.uint64)
    padded[starts + num_candidates - 1] = hashes = hasher(starts, starts + width) | 1
    selected = (
        _sliding_reduce(
            np.maximum,
            _sliding_reduce(np.minimum, padded, num_candidates),
            num_candidates,
        )[starts]
        == hashes
    )
    selected |= (positions == 0) | (positions == np.repeat(counts - 1, counts))
    starts = starts[selected]
    hashes = hashes[selected]
    segments = positions[selected] // num_candidates

    # Periodic text yields many tied hashes; the first two and last per segment give the same coverage.
    tied = (
        (hashes[1:] == hashes[:-1])
        & (segments[1:] == segments[:-1])
        & (np.diff(starts) < num_candidates)
    )
    starts = np.delete(starts, np.flatnonzero(tied[2:] & tied[1:-1] & tied[:-2]) + 2)
    return starts, starts + width


def compute_unit_hashes(
    texts: pa.Array, config: TextUnitConfig
) -> dict[str, np.ndarray]:
    """Return each unit's ``text``, ``digest``, ``start``, ``end``, ``is_window`` and ``is_short``."""
    words = Words.split(texts)
    hasher = RollingHasher(words)
    word_ranges = [_line_ranges(texts, words, config)]
    if config.passage_words:
        word_ranges.append(_winnow_windows(words, hasher, config.passage_words))
    starts, stops = map(np.concatenate, zip(*word_ranges))
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    is_window = np.arange(len(starts)) >= len(word_ranges[0][0])
    return {
        "text": text_indices,
        "digest": hasher(starts, stops).view(np.int64),
        "start": (words.starts[starts] - words.origins[text_indices]).astype(np.int32),
        "end": (words.ends[stops - 1] - words.origins[text_indices]).astype(np.int32),
        "is_window": is_window,
        "is_short": ~is_window & (stops - starts < config.min_words),
    }


def _count_matching_bytes(data: bytes, reference: bytes, max_bytes: int) -> int:
    """Return the common word prefix length in bytes, excluding a word that ``max_bytes`` may truncate."""
    matched_bytes = 0
    for word, ref_word in zip(
        _WORD.finditer(data.lower()), _WORD.finditer(reference.lower())
    ):
        if word[0] != ref_word[0] or max_bytes in (word.end(), ref_word.end()):
            break
        matched_bytes = word.end()
    return matched_bytes


def extend_span(
    data: bytes, span: Span, before: bytes, after: bytes, max_bytes: int
) -> Span:
    """Extend a duplicate span over adjacent words that match the retained occurrence's context."""
    start, end = span
    start -= _count_matching_bytes(
        data[max(start - max_bytes, 0) : start][::-1], before[::-1], max_bytes
    )
    return start, end + _count_matching_bytes(
        data[end : end + max_bytes], after, max_bytes
    )


def _include_adjacent_whitespace(data: bytes, start: int, end: int) -> Span:
    """Extend a span over the whitespace on one side, preserving the side with more line breaks."""
    left, right = start, end
    while data[left - 1 : left].isspace():
        left -= 1
    while data[right : right + 1].isspace():
        right += 1
    more_newlines_after = data.count(b"\n", end, right) > data.count(b"\n", left, start)
    return (
        (left, end)
        if left > 0 and (more_newlines_after or right == len(data))
        else (start, right)
    )


def remove_spans(data: bytes, spans: Iterable[Span]) -> tuple[str, list[Span]]:
    """Return the text without the spans, and the removed spans as disjoint code point ranges."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and not _WORD.search(data, merged[-1][1], start):
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    retained_parts, removed_spans = [], []
    byte_offset = char_offset = 0
    for start, end in (_include_adjacent_whitespace(data, *span) for span in merged):
        retained_parts.append(data[byte_offset:start].decode(errors="replace"))
        char_start = char_offset + len(retained_parts[-1])
        byte_offset = end
        char_offset = char_start + len(data[start:end].decode(errors="replace"))
        removed_spans.append((char_start, char_offset))
    return (
        "".join(retained_parts) + data[byte_offset:].decode(errors="replace"),
        removed_spans,
    )
