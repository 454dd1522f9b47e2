"""MinHash fingerprints and near-duplicate candidate generation with LSH banding.

Each permutation is a multiply-add-shift hash, ``(a * x + b) mod 2**64 div 2**32`` of a 32-bit
shingle ``x``, which is strongly universal (Dietzfelbinger, 1996). Two signatures match at a given
position with a probability equal to the Jaccard similarity of their texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    explode,
    greatest,
    lit,
    size,
    struct,
    substring,
    xxhash64,
)

from tripcast.llm.frames import make_text_udf
from tripcast.llm.near_duplicates import CandidateMethod
from tripcast.llm.shingles import (
    SimilarityConfig,
    parity_bitmaps,
    set_digests,
    shingle_hashes,
    shingle_sets,
)
from tripcast.llm.words import to_list_array, mix64

PROFILE_SCHEMA = "digest binary, size long, bands array<long>, parity array<long>"
PARITY_WORDS = 8


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return a (texts, permutations) signature matrix. Texts without shingles get the max value."""
    inputs = shingles >> 32
    permuted = np.empty_like(shingles)
    non_empty = np.flatnonzero(np.diff(offsets))
    min_hashes = np.full((len(coefficients), len(offsets) - 1), 2**64 - 1, np.uint64)
    for row, (multiplier, increment) in zip(min_hashes, coefficients):
        np.multiply(inputs, multiplier, out=permuted)
        permuted += increment
        row[non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
    return np.ascontiguousarray(min_hashes.T >> 32, np.uint32)


def _band_keys(signatures: np.ndarray, band_rows: int) -> pa.ListArray:
    """Hash each complete band, including its position so that different bands get distinct keys."""
    num_hashes = signatures.shape[1] // band_rows * band_rows
    hashes = mix64(
        np.arange(num_hashes, dtype=np.uint64) << 32 | signatures[:, :num_hashes]
    )
    keys = hashes.reshape(-1, band_rows).sum(axis=1).view(np.int64)
    return to_list_array(keys, [num_hashes // band_rows] * len(signatures))


@dataclass(frozen=True)
class MinHash(CandidateMethod):
    """MinHash fingerprinting and LSH candidate generation for the functions in ``near_duplicates``.

    Candidates are verified, so there are no false positives. With the defaults, two texts exactly
    at the threshold share a band with probability 0.998. At a similarity of 0.9, only one pair in
    8 million is missed.
    """

    likeness: SimilarityConfig = SimilarityConfig()
    permutations: int = 128
    band_rows: int = 6
    seed: int = 1

    def coefficients(self) -> np.ndarray:
        counters = np.arange(2 * self.permutations, dtype=np.uint64) + 1
        return mix64(mix64(counters) + np.uint64(self.seed)).reshape(-1, 2)

    def fingerprint(self, text: Column | str) -> Column:
        """Return the signature of the full text as eight hex digits per permutation.

        Null, empty and blank texts have the same fingerprint.
        """
        width = self.likeness.width
        coefficients = self.coefficients()

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            signatures = compute_signatures(
                *shingle_hashes(texts, width), coefficients
            ).astype(">u4")
            return pa.array([row.tobytes().hex() for row in signatures], pa.string())

        return make_text_udf(compute_fingerprints, "string")(text)

    def similarity(self, first: Column, second: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of matching hashes in two fingerprints."""

        def matches_at(position: Column) -> Column:
            return substring(first, position, 8) == substring(second, position, 8)

        first, second = first.cast("binary"), second.cast("binary")
        positions = lit(list(range(1, 8 * self.permutations, 8)))
        return size(F.filter(positions, matches_at)) / self.permutations

    def profile(self, docs: DataFrame) -> Column:
        width = self.likeness.width
        coefficients = self.coefficients()
        band_rows = self.band_rows

        def build_profiles(texts: pa.Array) -> pa.Array:
            shingles, offsets = shingle_sets(texts, width)
            signatures = compute_signatures(shingles, offsets, coefficients)
            fields = {
                "digest": set_digests(shingles, offsets),
                "size": np.diff(offsets),
                "bands": _band_keys(signatures, band_rows),
                "parity": parity_bitmaps(
                    shingles, np.diff(offsets), np.full(len(texts), PARITY_WORDS)
                ),
            }
            return pa.record_batch(fields).to_struct_array()

        return make_text_udf(build_profiles, PROFILE_SCHEMA)("text")

    def postings(self, nodes: DataFrame) -> DataFrame:
        """Return one posting per node and band.

        All members of a bucket are equally central, so each bucket picks its own hub by hash.
        """
        features = struct("size", "parity").alias("traits")
        postings = nodes.select(explode("bands").alias("bucket"), "node", features)
        return postings.withColumn("centrality", xxhash64("bucket", "node"))

    def may_link(self, first: Column, second: Column) -> Column:
        hamming_distance = sum(
            bit_count(first["parity"][word_idx].bitwiseXOR(second["parity"][word_idx]))
            for word_idx in range(PARITY_WORDS)
        )
        min_difference = greatest(
            hamming_distance, F.abs(first["size"] - second["size"])
        )
        return self.likeness.tolerates(min_difference, first["size"] + second["size"])
