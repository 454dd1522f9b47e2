"""Test constrained best-fit packing against brute-force search and check packing invariants."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, words_of
from tripcast.llm import queries
from tripcast.llm.packing import UNCONSTRAINED, best_fit, pack, pack_words
from tripcast.session import create_local_dataframe

SCHEMA = "doc_id long, length int, source string, cluster string, start int, shard int"


def assert_valid_packing(chunks, capacity, max_per_source):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.position):
        sequence = sequences[chunk.sequence_id]
        assert (
            chunk.position
            == sum(other.length for other in sequence)
            <= capacity - chunk.length
        )
        assert chunk.cluster is None or chunk.cluster not in [
            other.cluster for other in sequence
        ]
        same_source_count = sum(other.source == chunk.source for other in sequence)
        assert chunk.source is None or same_source_count < max_per_source
        sequence.append(chunk)
    return len(sequences)


@pytest.mark.parametrize("max_per_source", [1, 3])
def test_best_fit_selects_fullest_compatible_bin(max_per_source):
    rng, bins = random.Random(max_per_source), []
    chunks = [
        (rng.randint(1, 40), rng.randint(-1, 3), rng.randint(-1, 90))
        for _ in range(900)
    ]
    for (length, source, cluster), placement in zip(
        chunks, best_fit(chunks, 100, max_per_source)
    ):
        candidates = [
            (-sum(lengths), bin_id)
            for bin_id, (lengths, sources, clusters) in enumerate(
                zip(*items) for items in bins
            )
            if sum(lengths) + length <= 100
            and (source == UNCONSTRAINED or sources.count(source) < max_per_source)
            and (cluster == UNCONSTRAINED or cluster not in clusters)
        ]
        negated_load, bin_id = min(candidates, default=(0, len(bins)))
        assert placement == (bin_id, -negated_load)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((length, source, cluster))


def test_packs_each_token_exactly_once_with_skewed_keys(spark):
    rng = random.Random(0)

    def choose_skewed_key(value):
        return rng.choice(["hot", None, str(value)])

    docs = [
        (n, rng.randint(1, 70), choose_skewed_key(n % 7), choose_skewed_key(n))
        for n in range(900)
    ]
    docs += [
        (None, 64, None, None),
        (901, 64_001, "hot", "long"),
        *[(902, 5, "hot", "same")] * 400,
    ]
    invalid_docs = [
        (903, None, "hot", "hot"),
        (904, 0, "hot", "hot"),
        (905, -3, "hot", "hot"),
    ]
    docs_df = create_local_dataframe(
        spark, [(*doc, 0, 0) for doc in docs + invalid_docs], SCHEMA
    )
    chunks = pack(docs_df, capacity=64, max_per_source=2, shard_pieces=300).collect()
    assert_valid_packing(chunks, 64, 2)
    assert Counter(
        (chunk.doc_id, chunk.start, chunk.length) for chunk in chunks
    ) == Counter(
        (doc_id, start, min(64, length - start))
        for doc_id, length, _, _ in docs
        for start in range(0, length, 64)
    )
    assert max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) < 400
    assert Counter(pack(docs_df.repartition(5), 64, 2, 300).collect()) == Counter(
        chunks
    )
    assert pack(docs_df.limit(0)).isEmpty()


def test_counts_words_in_edge_case_texts_and_separates_duplicates(spark):
    chunks = pack_words(
        create_docs_df(spark, [*EDGE_CASE_TEXTS, "two\twords"])
    ).collect()
    assert assert_valid_packing(chunks, 2048, 4) == 2
    assert sum(chunk.length for chunk in chunks) == 2 + sum(
        len(words_of(t)) for t in EDGE_CASE_TEXTS
    )


def test_sample_packing_efficiency(spark, sample_dir):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    total_words = sum(chunk.length for chunk in chunks)
    assert total_words == sum(len(words_of(text)) for text in texts)
    assert total_words > 0.97 * 2048 * assert_valid_packing(chunks, 2048, 4)
