"""Test the toxicity and quality classifiers. Toxic words and low-quality texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    create_labels_df,
    generate_text,
)
from tripcast.llm import quality_neighbors, queries, toxicity
from tripcast.llm.labelled import SampleLimits, sample_labelled_docs, texts_and_labels
from tripcast.llm.text_cnn import CnnSettings, TextCnn, train
from tripcast.session import create_local_dataframe

FAST_CNN_SETTINGS = CnnSettings(steps=100)


@pytest.fixture(scope="module")
def rude_corpus():
    rng = random.Random(0)
    labels = [int(i % 4 == 0) for i in range(200)]
    texts = [
        f"{generate_text(rng, 30, 300)} {'Grumblewort!' * label} {generate_text(rng, 9, 300)}"
        for label in labels
    ]
    return texts, labels


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.toxicity_scores, "toxic", 1, 3),
        (queries.quality_scores, "quality", 2, 4),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, fold, folds
):
    docs, labels = (
        pq.read_table(f"{sample_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    scored = {row["doc_id"]: row for row in rows_of(query(spark, sample_dir))}
    assert len(scored) == len(docs)
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= row["score"] <= 1
        assert row["predicted"] == (row["score"] >= 0.7)
    label_rows = labels.to_pylist()
    held_out = [row for row in label_rows if scored[row["doc_id"]]["held_out"]]
    assert (
        np.mean([scored[row["doc_id"]]["predicted"] == row[label] for row in held_out])
        > 0.93
    )

    for row in held_out:
        row[label] = 1 - row[label]
    pq.write_table(
        pa.Table.from_pylist(label_rows, labels.schema), tmp_path / "labels.parquet"
    )
    pq.write_table(
        docs.set_column(2, "lang", [["xx"] * len(docs)]), tmp_path / "documents.parquet"
    )
    for row in rows_of(query(spark, str(tmp_path))):
        assert row["score"] == pytest.approx(scored[row["doc_id"]]["score"])


def collect_labelled_sample(docs, labels, limits, balanced=False):
    return texts_and_labels(
        sample_labelled_docs(docs, labels, limits, balanced).toArrow()
    )


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    texts = [f"text {i:03}" for i in range(60)]
    docs = create_docs_df(spark, [*texts, *texts, None], [*range(60), *range(60), 60])
    edge_cases = [(0, 1), (1, 1), (60, 1), (None, 1), (3, None), (4, 7), (999, 0)]
    labels = create_labels_df(spark, [(i, i % 2) for i in range(60)] + edge_cases)
    sampled_texts, sampled_labels = collect_labelled_sample(
        docs, labels, SampleLimits()
    )
    expected = {text: i % 2 for i, text in enumerate(texts) if i} | {"": 1}
    assert sorted(zip(sampled_texts.to_pylist(), sampled_labels)) == sorted(
        expected.items()
    )
    assert len(collect_labelled_sample(docs, labels, SampleLimits(max_rows=7))[0]) == 7
    byte_limited_texts, _ = collect_labelled_sample(
        docs, labels, SampleLimits(max_bytes=40)
    )
    assert len("".join(byte_limited_texts.to_pylist())) == 40


def test_balanced_sampling_preserves_minority_class(spark):
    docs = create_docs_df(spark, [f"text {i}" for i in range(2000)])
    labels = create_labels_df(spark, [(i, int(i < 10)) for i in range(2000)])
    _, sampled_labels = collect_labelled_sample(
        docs, labels, SampleLimits(max_rows=100), balanced=True
    )
    assert (len(sampled_labels), sampled_labels.sum()) == (100, 10)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([0, 1, 1])
    model = TextCnn(np.arange(30, dtype=np.uint32), CnnSettings(filters_per_width=2))
    for name in ("embeddings", "weights", "offsets", "intercept"):
        setattr(model, name, rng.normal(size=getattr(model, name).shape))
    model.filters = [filter_bank.astype(float) for filter_bank in model.filters]
    model.embeddings[0] = 0
    texts = [rng.integers(1, 31, (length, 2)) for length in (9, 1, 20)]

    def compute_loss():
        logits = model.logits(
            np.concatenate(texts), np.array([len(text) for text in texts])
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    dense_grads, indices, sparse_grads = model.gradients(
        texts, [model.embeddings[t, 0] for t in texts], labels
    )
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, indices, sparse_grads)
    params_and_grads = [
        *zip(model.dense_parameters(), dense_grads),
        (model.embeddings[1:], embedding_grads[1:]),
    ]
    for param, gradient in params_and_grads:
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=param.shape)
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_detects_toxic_word_in_long_text_without_affecting_adjacent_rows(rude_corpus):
    texts, labels = rude_corpus
    model = train(pa.array(texts), np.array(labels), FAST_CNN_SETTINGS)
    long_text = generate_text(random.Random(1), 200_000, 300)
    scores = model.scores(
        pa.array(
            [long_text, f"{long_text} GRUMBLEWORT", "", f"grumblewort, {long_text}"]
        )
    )
    assert (scores >= 0.7).tolist() == [False, True, False, True]


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {
        "en": (0.1, 0.9),
        "de": (0.76, 0.83),
        "fr": (0.22, 0.31),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, label, scores[label])
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
    ] * 20
    rows += [("rare", 1, 0.2), ("rare", 0, 0.1)]
    schema = "doc_id long, lang string, label int, score double"
    scored_df = create_local_dataframe(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    thresholds_df = toxicity.calibrate_language_thresholds(
        scored_df.drop("label"), scored_df.select("doc_id", "label")
    )
    assert dict(thresholds_df.collect()) == {"en": 0.7, "de": 0.8, "fr": 0.3}


def test_remove_toxic_leaves_other_rows_unchanged(spark, rude_corpus):
    texts, labels = rude_corpus
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "grumblewort",
        "grumblewort",
        "polite",
        "polite",
        "grumblewort",
    ]
    docs = create_docs_df(
        spark,
        texts + edge_cases,
        [*range(200 + len(EDGE_CASE_TEXTS)), None, 900, 900, 900, 900],
    )
    labels_df = create_labels_df(spark, enumerate(labels))
    actual = rows_of(
        toxicity.remove_toxic(
            docs, labels_df, toxicity.fit(docs, labels_df, FAST_CNN_SETTINGS)
        )
    )
    expected = [row for row in rows_of(docs) if "rumblewort" not in (row["text"] or "")]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_knn_scores_match_brute_force_search():
    rng = random.Random(2)
    texts = [
        generate_text(rng, 60).replace(" ", "### " if n % 3 == 0 else " ")
        for n in range(90)
    ]
    labels = np.array(
        [rng.random() < 0.2 if "#" in text else 1 for text in texts], np.float32
    )
    idf = np.ones(quality_neighbors.NUM_TERMS, np.float32)
    model = quality_neighbors.fit_knn_model(
        pa.array(texts[:60]), labels[:60], idf, 16, 5
    )
    query_texts = pa.array(texts[60:])
    for vector, score in zip(model.embed(query_texts), model.scores(query_texts)):
        neighbors = sorted(
            (
                (vector @ train_vector, label)
                for train_vector, label in zip(model.vectors, labels)
            )
        )
        weights, votes = zip(*neighbors[-5:])
        assert score == pytest.approx(np.average(votes, weights=weights), abs=1e-5)


def test_knn_includes_all_tied_neighbors():
    idf = np.ones(quality_neighbors.NUM_TERMS, np.float32)
    labels = np.array([1, 0, 0, 0])
    model = quality_neighbors.fit_knn_model(
        pa.array(["a text"] * 4), labels, idf, 8, neighbors=1
    )
    assert model.scores(pa.array(["a text"])).tolist() == [0.25]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2], ids=["empty", "odd"])
@pytest.mark.parametrize("known", [[], [(3, 0)]], ids=["unlabelled", "one-label"])
def test_scores_all_rows_with_insufficient_training_data(spark, texts, known):
    docs = create_docs_df(spark, texts)
    labels = create_labels_df(spark, known)
    predictions = toxicity.classify(docs, labels, toxicity.fit(docs, labels)).collect()
    assert [row.rejected for row in predictions] == [False] * len(texts)
    scored_df = quality_neighbors.with_quality_score(
        docs, quality_neighbors.fit(docs, labels)
    )
    scores = [row.score for row in scored_df.collect()]
    assert len(scores) == len(texts)
    assert set(scores) <= {
        quality_neighbors.NEUTRAL_SCORE,
        *(label for _, label in known),
    }
