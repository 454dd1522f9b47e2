"""Near-duplicate verification, clustering and deduplication with pluggable candidate generation.

Documents with identical shingle sets are collapsed into one *node* before pairing, so duplicates
cost no more than a single document. Every match between nodes is verified on the full texts.

All functions expect ``doc_id`` and ``text``. A document without words matches nothing. Rows with
the same id but different texts are separate documents, and null ids sort last.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    struct,
)

from tripcast.llm.buckets import (
    generate_hub_pairs,
    generate_cross_group_pairs,
    get_candidate_postings,
)
from tripcast.llm.components import connected_components
from tripcast.llm.frames import broadcast_if_small, doc_id_sort_key, row_key, row_struct
from tripcast.llm.shingles import SimilarityConfig, intersection_and_union_sizes
from tripcast.sources.storage import Location, materialize, scratch_folder


class CandidateMethod(ABC):
    """A blocking strategy that assigns potentially similar documents to shared buckets."""

    likeness: SimilarityConfig

    @abstractmethod
    def profile(self, docs: DataFrame) -> Column:
        """Profile ``text`` as a struct of shingle set ``digest``, ``size`` and method fields."""

    @abstractmethod
    def postings(self, nodes: DataFrame) -> DataFrame:
        """Return ``bucket``, ``node``, ``centrality`` and ``traits`` for the profiled nodes."""

    @abstractmethod
    def may_link(self, first: Column, second: Column) -> Column:
        """Evaluate to false if two postings' ``traits`` rule out a match through their bucket."""

    def sift(self, pairs: DataFrame, nodes: DataFrame, scratch: Location) -> DataFrame:
        """Prune candidate pairs before fetching their texts. Input and output are materialized."""
        return pairs


def with_both_ends(pairs: DataFrame, values: DataFrame, scratch: Location) -> DataFrame:
    """Join ``(node, value)`` rows onto materialized ``(a, b)`` pairs as ``of_a`` and ``of_b``."""
    endpoints = pairs.select(explode(array("a", "b")).alias("node"))
    matched = values.join(
        broadcast_if_small(endpoints), "node", "left_semi"
    ).dropDuplicates(["node"])
    lookup = materialize(matched, scratch)
    return pairs.join(lookup.toDF("a", "of_a"), "a").join(lookup.toDF("b", "of_b"), "b")


class _SimilaritySearch:
    """The materialized intermediate tables of one similarity search."""

    def __init__(self, docs: DataFrame, method: CandidateMethod, scratch: Location):
        self.method, self.scratch = method, scratch
        self.texts = docs.select(
            row_key().alias("node"), make_valid_utf8("text").alias("text")
        )
        profiled_docs = docs.select(
            "doc_id", row_key().alias("key"), method.profile(docs).alias("set")
        )
        row_id = monotonically_increasing_id().alias("row_no")
        profiles = materialize(
            profiled_docs.select("doc_id", "key", row_id, "set.*"), scratch
        )
        duplicate_sets = (
            profiles.filter(col("size") > 0)
            .groupBy("digest")
            .agg(
                F.min("key").alias("node"),
                min_by("row_no", "key").alias("standing_in"),
                count("*").alias("copies"),
            )
            .filter(col("copies") > 1)
        )
        duplicate_lookup = broadcast_if_small(materialize(duplicate_sets, scratch))
        self.rows = profiles.join(duplicate_lookup, "digest", "left").withColumns(
            {
                "node": coalesce("node", "key"),
                "standing_in": coalesce("standing_in", "row_no"),
            }
        )
        self.nodes = self.rows.filter("row_no = standing_in AND size > 0")
        self.shared = get_candidate_postings(method.postings(self.nodes), scratch)

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Materialize the candidates that meet the similarity threshold, with their ``jaccard``."""
        config = self.method.likeness

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                intersection, union = intersection_and_union_sizes(
                    batch["of_a"], batch["of_b"], config.width
                )
                jaccard = pa.array(intersection / np.maximum(union, 1))
                scored_pairs = batch.select(["a", "b"]).append_column(
                    "jaccard", jaccard
                )
                yield scored_pairs.filter(100 * intersection >= config.percent * union)

        pairs = self.method.sift(
            materialize(candidates, self.scratch), self.nodes, self.scratch
        )
        with_texts = with_both_ends(pairs, self.texts, self.scratch)
        matches = with_texts.mapInArrow(verify, "a long, b long, jaccard double")
        return materialize(matches, self.scratch)

    def all_links(self) -> DataFrame:
        singletons = self.shared.withColumn("group", col("node"))
        return self.verified(
            generate_cross_group_pairs(singletons, self.method.may_link, self.scratch)
        )

    def components(self) -> DataFrame:
        """Return the similarity graph's connected components without enumerating all its edges.

        Edges to bucket hubs connect most near duplicates at linear cost. All candidate pairs that
        still span two components are then verified, so no connecting edge is missed.
        """
        may_link = self.method.may_link
        scratch = self.scratch
        hub_edges = self.verified(generate_hub_pairs(self.shared, may_link, scratch))
        hub_components = connected_components(hub_edges, scratch)
        cross_edges = self.verified(
            generate_cross_group_pairs(
                _assign_groups(self.shared, hub_components), may_link, scratch
            )
        )
        return connected_components(
            hub_components.toDF("a", "b").union(cross_edges.select("a", "b")), scratch
        )


def _assign_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("group", coalesce("component", "node"))


def _with_group_representative(
    rows: DataFrame, group_col: str, scratch: Location
) -> DataFrame:
    """Add ``group_size`` and ``leader``, the id and key of the group's row with the smallest id."""
    sort_key = struct(doc_id_sort_key().alias("rank"), "key", "doc_id")
    representatives = rows.groupBy(group_col).agg(
        F.min(sort_key).alias("leader"), count("*").alias("group_size")
    )
    duplicate_groups = broadcast_if_small(
        materialize(representatives.filter(col("group_size") > 1), scratch)
    )
    return rows.join(duplicate_groups, group_col, "left").withColumns(
        {
            "leader": coalesce("leader", sort_key),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def _cluster_documents(
    docs: DataFrame, method: CandidateMethod, scratch: Location
) -> DataFrame:
    search = _SimilaritySearch(docs, method, scratch)
    return _with_group_representative(
        _assign_groups(search.rows, search.components()), "group", scratch
    )


def groups(docs: DataFrame, method: CandidateMethod) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    A component contains transitively matching rows and is identified by its smallest id.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        return materialize(
            _cluster_documents(docs, method, scratch).select(
                "doc_id",
                col("size").alias("n_shingles"),
                col("leader.doc_id").alias("component_id"),
                col("group_size").alias("component_size"),
            )
        )


def find_similar_pairs(
    docs: DataFrame, method: CandidateMethod
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and a mapping of documents to sets.

    A set is represented by its smallest document id. The first DataFrame has ``doc_a``, ``doc_b``
    and ``jaccard`` for representatives, the second ``doc_id`` and ``representative`` for each row.
    The first is quadratic in the number of mutual near duplicates; ``groups`` avoids that.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        search = _SimilaritySearch(docs, method, scratch)
        representative = col("leader.doc_id").alias("representative")
        rows = _with_group_representative(search.rows, "node", scratch)
        pairs = with_both_ends(
            search.all_links(), rows.select("node", representative), scratch
        )
        sorted_ids = array_sort(array("of_a", "of_b"))
        return (
            materialize(
                pairs.select(
                    sorted_ids[0].alias("doc_a"),
                    sorted_ids[1].alias("doc_b"),
                    "jaccard",
                )
            ),
            materialize(rows.select("doc_id", representative)),
        )


def deduplicate_by_component(docs: DataFrame, method: CandidateMethod) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, preserving all columns."""
    with scratch_folder(docs.sparkSession) as scratch:
        duplicates = _cluster_documents(docs, method, scratch).filter(
            col("group_size") > 1
        )
        is_representative = (col("key") == col("leader.key")).alias("leads")
        duplicate_keys = (
            duplicates.groupBy("key", is_representative)
            .count()
            .filter("NOT leads OR count > 1")
        )
        duplicate_keys = materialize(duplicate_keys)
    keyed = docs.select(row_struct(), row_key().alias("key"))
    unique_rows = keyed.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
    repeated_representatives = keyed.join(
        broadcast_if_small(duplicate_keys.filter("leads")), "key", "left_semi"
    )
    return unique_rows.unionByName(
        repeated_representatives.dropDuplicates(["key"])
    ).select("row.*")
