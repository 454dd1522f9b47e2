"""Quality scoring with k-nearest neighbours (k-NN) in a latent semantic analysis (LSA) space.

A text's terms are its words, word shapes (case, punctuation, repetition) and log-scale length
bucket, each mapped to a fixed number of columns. Terms are weighted by corpus-wide IDF and projected
onto the top singular vectors of a bounded labelled sample. The sample's vectors are broadcast, and
every document is compared with all of them, one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.frames import broadcast_model, make_text_udf
from tripcast.llm.labelled import SampleLimits, sample_labelled_docs, texts_and_labels
from tripcast.llm.words import KEEP_CASE, Words, iter_text_blocks, mix64

WORD_TERMS = slice(0, 1536)
FORM_TERMS = slice(1536, 2016)
LENGTH_TERMS = slice(2016, 2048)
NUM_TERMS = LENGTH_TERMS.stop
NEUTRAL_SCORE = 0.5

# Word shapes map letters and digits to their character class and leave punctuation unchanged.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix with ``NUM_TERMS`` columns. Empty texts still get a length term."""
    words = Words.split(texts, KEEP_CASE)
    hashes = words.hashes()
    text_indices = words.owners
    word_shapes = np.zeros(len(hashes), np.uint64)
    word_shapes[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    for byte_offsets in (
        words.starts,
        (words.starts + words.ends) // 2,
        words.ends - 1,
    ):
        word_shapes = word_shapes << 8 | _BYTE_CLASSES[words.data[byte_offsets]]

    counts = np.zeros((len(texts), NUM_TERMS), np.float32)
    for term_group, keys in ((WORD_TERMS, hashes), (FORM_TERMS, mix64(word_shapes))):
        width = term_group.stop - term_group.start
        flat_indices = text_indices * width + ((keys >> 32) * width >> 32).view(
            np.int64
        )
        counts[:, term_group] = np.bincount(
            flat_indices, minlength=len(texts) * width
        ).reshape(-1, width)
    length_buckets = np.log2(words.counts + 1).astype(int)
    counts[np.arange(len(texts)), LENGTH_TERMS.start + length_buckets] = 1
    return counts


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _compute_tfidf(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequencies, L2-normalised within each term group."""
    weights = np.sqrt(term_counts(texts)) * idf
    for term_group in (WORD_TERMS, FORM_TERMS, LENGTH_TERMS):
        weights[:, term_group] = _l2_normalize_rows(weights[:, term_group])
    return weights


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all documents."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_freqs = np.zeros(NUM_TERMS, np.int64)
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                partition_freqs += np.count_nonzero(term_counts(block), axis=0)
        yield pa.record_batch(
            {"term": np.arange(NUM_TERMS), "documents": partition_freqs}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "term long, documents long"
    )
    doc_freqs = np.zeros(NUM_TERMS)
    for term, count in partial_counts.groupBy("term").agg(F.sum("documents")).collect():
        doc_freqs[term] = count
    num_docs = doc_freqs[LENGTH_TERMS].sum()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _top_singular_vectors(matrix: np.ndarray, num_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised SVD (Halko et al., 2011)."""
    sketch = (
        np.random.default_rng(0)
        .normal(size=(NUM_TERMS, num_components + 16))
        .astype(np.float32)
    )
    for _ in range(3):
        basis = np.linalg.qr(matrix @ sketch).Q
        sketch = matrix.T @ basis
    return np.linalg.svd(sketch, full_matrices=False).U[:, :num_components]


@dataclass(frozen=True)
class KnnQualityModel:
    """A k-NN model holding the LSA projection and the labelled unit-length embeddings."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbors: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _l2_normalize_rows(_compute_tfidf(texts, self.rarity) @ self.directions)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the cosine-weighted mean label of each text's nearest neighbours, including ties."""
        if not len(self.labels):
            return np.full(len(texts), NEUTRAL_SCORE)
        similarities = self.embed(texts) @ self.vectors.T
        kth_index = max(len(self.labels) - self.neighbors, 0)
        kth_similarity = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
        text_indices, neighbor_indices = np.nonzero(
            similarities >= np.maximum(kth_similarity, 1e-6)
        )
        weights = similarities[text_indices, neighbor_indices].astype(np.float64)
        votes = np.bincount(
            text_indices, weights * self.labels[neighbor_indices], len(texts)
        )
        weight_sums = np.bincount(text_indices, weights, len(texts))
        return np.divide(
            votes,
            weight_sums,
            out=np.full(len(texts), NEUTRAL_SCORE),
            where=weight_sums > 0,
        )


def fit_knn_model(
    texts: pa.Array,
    labels: np.ndarray,
    idf: np.ndarray,
    num_components: int,
    neighbors: int,
) -> KnnQualityModel:
    """Fit the LSA projection on the labelled texts and embed them."""
    weights = np.empty((len(texts), NUM_TERMS), np.float32)
    row_offset = 0
    for block in iter_text_blocks(texts):
        weights[row_offset : row_offset + len(block)] = _compute_tfidf(block, idf)
        row_offset += len(block)
    components = _top_singular_vectors(weights, num_components)
    return KnnQualityModel(
        idf, components, _l2_normalize_rows(weights @ components), labels, neighbors
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    num_components: int = 64,
    neighbors: int = 9,
    limits: SampleLimits = SampleLimits(),
) -> KnnQualityModel:
    """Fit a model on ``labels`` (``doc_id``, ``label``). ``limits`` caps the training sample size."""
    texts, sample_labels = texts_and_labels(
        sample_labelled_docs(docs, labels, limits).toArrow()
    )
    return fit_knn_model(
        texts, sample_labels, compute_idf(docs), num_components, neighbors
    )


def with_quality_score(docs: DataFrame, model: KnnQualityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, replacing any existing column of that name.

    The score depends only on the text, and null text is treated as empty. It is ``NEUTRAL_SCORE``
    when no labelled vector has positive cosine similarity to the text, e.g. if there were no labels.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: pa.array(model_broadcast.value.scores(texts)), "double"
    )
    return docs.withColumn("score", score_udf("text"))
