"""Check vectorised tokenization and hashing against pure Python reference implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, get_shingles, words_of
from tripcast.llm.shingles import intersection_and_union_sizes
from tripcast.llm.words import KEEP_CASE, Words, iter_text_blocks

TEXT_STRATEGY = (
    st.none()
    | st.text("aAé\x00 \n", max_size=40)
    | st.text("ab", max_size=30)
    | st.text()
)


@settings(deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.split(next(iter_text_blocks(pa.array(texts, pa.string()))), KEEP_CASE)
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_intersection_and_union_sizes_match_python_sets(pairs, width):
    actual = intersection_and_union_sizes(
        *(pa.array(side, pa.string()) for side in zip(*pairs)), width
    )
    shingle_sets = [
        (get_shingles(left, width), get_shingles(right, width)) for left, right in pairs
    ]
    assert list(zip(*actual)) == [
        (len(left & right), len(left | right)) for left, right in shingle_sets
    ]


def test_blocks_preserve_text_boundaries_and_order():
    blocks = list(
        iter_text_blocks(
            pa.array(["skipped", *EDGE_CASE_TEXTS])[1:], max_bytes=100, max_rows=3
        )
    )
    assert pa.concat_arrays(blocks).to_pylist() == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert [len(block) for block in blocks] == [3, 3, 1, 1, 1]
