"""Test the Jaccard join and MinHash against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    assert_matches_corpus_sql,
    generate_text,
    get_shingles,
)
from tripcast.llm import near_duplicates, queries, queries_sql
from tripcast.llm.components import connected_components
from tripcast.llm.jaccard_join import JaccardJoin
from tripcast.llm.minhash import MinHash, compute_signatures
from tripcast.llm.shingles import SimilarityConfig, shingle_hashes
from tripcast.session import create_local_dataframe


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        inserted = [f"e{rng.randrange(999)}"] * rng.randrange(2)
        words[position : position + rng.randrange(2)] = inserted
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Generate clusters of incrementally edited texts, so many pairs lie near any threshold."""
    rng = random.Random(0)
    corpus = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two words", "école"]
    for length in (12, 30, 60, 60, 100, 400):
        variants = [generate_text(rng, length, vocabulary=40)]
        for _ in range(40):
            variants.append(
                apply_random_edits(rng, rng.choice(variants[-6:]), 1 + length // 50)
            )
        corpus += variants
    rng.shuffle(corpus)
    return corpus


def all_links(texts, config):
    sets = [get_shingles(text, config.width) for text in texts]
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= config.percent * len(sets[a] | sets[b])
    }


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(
    ("method", "max_broadcast_rows"),
    [
        (JaccardJoin(SimilarityConfig(3, 90)), 10_000),
        (JaccardJoin(orders=2, max_common=5), 0),
        (MinHash(), 10_000),
    ],
    ids=["join", "join-without-broadcasts", "minhash"],
)
def test_groups_match_brute_force(
    spark, texts, monkeypatch, method, max_broadcast_rows
):
    monkeypatch.setattr("tripcast.llm.buckets.TILE_MEMBERS", 4)
    monkeypatch.setattr("tripcast.llm.frames.MAX_BROADCAST_ROWS", max_broadcast_rows)
    labels = reference_connected_components(
        len(texts), all_links(texts, method.likeness)
    )
    shingle_counts = [len(get_shingles(text, method.likeness.width)) for text in texts]
    groups_df = near_duplicates.groups(create_docs_df(spark, texts), method)
    expected = list(
        zip(range(len(texts)), shingle_counts, labels, map(labels.count, labels))
    )
    assert sorted(map(tuple, groups_df.collect())) == expected


@pytest.mark.parametrize(
    "method", [JaccardJoin(SimilarityConfig(2, 75)), MinHash(band_rows=4)], ids=repr
)
def test_finds_all_similar_pairs_between_representatives(spark, texts, method):
    pairs, membership = near_duplicates.find_similar_pairs(
        create_docs_df(spark, texts), method
    )
    similarities = all_links(texts, method.likeness)
    representative_by_id = dict(membership.collect())
    duplicate_pairs = [pair for pair, jaccard in similarities.items() if jaccard == 1]
    assert representative_by_id == dict(
        enumerate(reference_connected_components(len(texts), duplicate_pairs))
    )
    expected = [
        (a, b, j)
        for (a, b), j in similarities.items()
        if {a, b} <= set(representative_by_id.values())
    ]
    assert sorted(map(tuple, pairs.collect())) == expected


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(random.Random(0), 102).split()
    texts = [" ".join(part) for part in (words, words[:92], words[11:])]
    groups_df = near_duplicates.groups(
        create_docs_df(spark, texts), JaccardJoin(SimilarityConfig(3, 90))
    )
    assert sorted(row[:3] for row in groups_df.collect()) == [
        (0, 100, 0),
        (1, 90, 0),
        (2, 89, 2),
    ]


def test_candidates_require_prefix_overlap_in_every_ordering(spark, folder):
    prefixes = [[[1, 2], [5]], [[2, 3], [5]], [[1], [6]], [[4], [5]]]
    nodes = create_local_dataframe(
        spark, enumerate(prefixes), "node long, other_prefixes array<array<int>>"
    )
    nodes = nodes.selectExpr("*", "array(0L) AS parity", "9L AS size")
    pairs = create_local_dataframe(spark, [(0, 1), (0, 2), (0, 3)], "a long, b long")
    assert list(map(tuple, JaccardJoin().sift(pairs, nodes, folder).collect())) == [
        (0, 1)
    ]


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_join = near_duplicates.with_both_ends

    def count_and_join(pairs, *args):
        pair_counts.append(pairs.count())
        return original_join(pairs, *args)

    monkeypatch.setattr(near_duplicates, "with_both_ends", count_and_join)
    base = generate_text(rng, 200)
    footer = generate_text(rng, 60)
    cluster_texts = [f"{base} own{i}" for i in range(2000)] + [base] * 2000
    distinct_texts = [f"{generate_text(rng, 60)} {footer}" for _ in range(2000)]
    groups_df = near_duplicates.groups(
        create_docs_df(spark, cluster_texts + distinct_texts), JaccardJoin()
    )
    assert Counter(row.component_size for row in groups_df.collect()) == {
        4000: 4000,
        1: 2000,
    }
    assert sum(pair_counts) <= 4000


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    first, second, third = (
        generate_text(random.Random(seed), 50_000 if seed else 99) for seed in range(3)
    )
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (7, f"{first} x"),
        (7, second),
        (None, third),
    ]
    rows += [(None, third), (9, f"x {second}"), (1, None), (2, "")]
    docs = create_docs_df(spark, *reversed(list(zip(*rows))))
    actual = rows_of(near_duplicates.deduplicate_by_component(docs, JaccardJoin()))
    assert all(row in rows_of(docs) for row in actual)
    expected = [(5, first), (7, second), (None, third), (1, None), (2, "")]
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)


@pytest.mark.parametrize(
    ("method", "texts"), [(JaccardJoin(), []), (MinHash(), [None, ""])]
)
def test_handles_empty_corpus_and_empty_texts(spark, method, texts):
    actual = near_duplicates.groups(create_docs_df(spark, texts), method).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, 0, doc_id, 1) for doc_id in range(len(texts))
    ]


def test_sample_groups_match_sql(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    groups_df = queries.similar_document_groups(spark, sample_dir)
    assert_matches_corpus_sql(groups_df, queries_sql.SIMILAR_DOCUMENT_GROUPS, documents)


def test_connected_components_on_chain_and_star_graphs(spark, folder):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(nodes[:100], nodes[1:101]),
        *((nodes[-1], node) for node in nodes[150:]),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges * 2, "a long, b long"), folder
    )
    labels = enumerate(reference_connected_components(300, edges))
    assert sorted(map(tuple, components_df.collect())) == [
        pair for pair in labels if pair[0] != pair[1]
    ]


def test_minhash_signatures_match_reference_formula():
    coefficients = MinHash(permutations=5).coefficients()
    shingles, offsets = shingle_hashes(pa.array(["a b c d", "", "e"]), 2)
    expected = [
        [
            min(
                ((a * (x >> 32) + b) % 2**64 >> 32 for x in doc_hashes.tolist()),
                default=2**32 - 1,
            )
            for a, b in coefficients.tolist()
        ]
        for doc_hashes in np.split(shingles, offsets[1:-1])
    ]
    assert compute_signatures(shingles, offsets, coefficients).tolist() == expected


def test_fingerprints_estimate_jaccard_similarity(spark):
    rng, minhash = random.Random(3), MinHash()
    originals = [generate_text(rng, 400) for _ in range(100)]
    pairs = [
        (text, apply_random_edits(rng, text, num_edits))
        for num_edits, text in enumerate(originals)
    ]
    pairs += [*zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), (None, " "), ("", "word")]
    fingerprints_df = create_local_dataframe(spark, pairs, "a string, b string").select(
        *(minhash.fingerprint(column).alias(column) for column in "ab")
    )
    estimates = fingerprints_df.select(minhash.similarity(col("a"), col("b"))).collect()
    sets = [(get_shingles(a, 5), get_shingles(b, 5)) for a, b in pairs]
    errors = np.ravel(estimates) - [
        len(a & b) / len(a | b) if a | b else 1 for a, b in sets
    ]
    assert abs(errors.mean()) < 0.015
    assert np.abs(errors).max() < 0.15
    assert not errors[100:].any()
