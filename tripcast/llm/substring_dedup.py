"""Corpus-wide deduplication of lines, paragraphs and passages.

Text units are normalised, hashed and grouped by digest, and the occurrence with the smallest
``doc_id`` and offset is kept. This step shuffles only digests and offsets, and very frequent units
are partially aggregated before the shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from tripcast.llm.frames import broadcast_if_small, doc_id_sort_key, row_key, row_struct
from tripcast.llm.text_units import (
    TextUnitConfig,
    remove_spans,
    compute_unit_hashes,
    extend_span,
)
from tripcast.llm.words import iter_text_blocks
from tripcast.sources.storage import Location, materialize, scratch_folder

OCCURRENCE_SCHEMA = "rank long, key long, digest long, start int, end int, is_window boolean, is_short boolean"
SPANS_TYPE = "array<struct<start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _extract_occurrences(docs: DataFrame, config: TextUnitConfig) -> DataFrame:
    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for block in iter_text_blocks(batch["text"]):
                unit_columns = compute_unit_hashes(block, config)
                row_indices = unit_columns.pop("text") + row_offset
                yield pa.record_batch(
                    {k: batch[k].take(row_indices) for k in ("rank", "key")}
                    | unit_columns
                )
                row_offset += len(block)

    keyed_docs = docs.select(
        doc_id_sort_key().alias("rank"), row_key().alias("key"), "text"
    )
    return keyed_docs.mapInArrow(hash_units, OCCURRENCE_SCHEMA)


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int, scratch: Location
) -> DataFrame:
    """Return all but the first occurrence of each digest, with the first attached as ``kept``.

    Short lines are excluded unless they appear in at least ``min_documents`` documents.
    """
    duplicate_digests = (
        occurrences.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    digests = broadcast_if_small(materialize(duplicate_digests, scratch))
    candidates = materialize(occurrences.join(digests, "digest", "left_semi"), scratch)
    position = struct("rank", "key", "start", "end")
    is_frequent = count_distinct(when(col("is_short"), col("key"))) >= min_documents
    first_occurrences = candidates.groupBy("digest").agg(
        F.min(position).alias("kept"), is_frequent.alias("shared")
    )
    joined = candidates.join(
        broadcast_if_small(materialize(first_occurrences, scratch)), "digest"
    )
    eligible = joined.filter(~col("is_short") | col("shared")).drop(
        "is_short", "shared"
    )
    return eligible.filter(position > col("kept")).distinct()


def _find_span_boundaries(duplicates: DataFrame, context_bytes: int) -> DataFrame:
    """Merge overlapping duplicates into spans and return the start and end boundary of each.

    Word windows are merged separately from lines, and per ``source`` (the document with the kept
    occurrence), so that other duplicates cannot mask a passage boundary. ``offset`` and ``length``
    locate the bytes adjacent to the kept occurrence, where the match may continue. Lines have a
    null ``source``.
    """
    window_spec = Window.partitionBy("key", "source").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    source = when(col("is_window"), col("kept.key"))
    bytes_before = least(col("kept.start"), lit(context_bytes))

    def make_boundary(position_col: str, offset: Column, length: Column) -> Column:
        return struct(
            col(position_col).alias("at"),
            offset.alias("offset"),
            length.alias("length"),
        )

    start_boundary = make_boundary(
        "start", col("kept.start") - bytes_before, bytes_before
    )
    end_boundary = make_boundary("end", col("kept.end"), lit(context_bytes))
    return (
        duplicates.withColumn("source", source)
        .withColumn("apart", col("start") > prev_max_end)
        .withColumn("stretch", count_if("apart").over(window_spec))
        .groupBy("key", "source", "stretch")
        .agg(array(F.min(start_boundary), F.max(end_boundary)).alias("edges"))
        .select("key", "source", "stretch", inline("edges"))
    )


def _with_boundary_context(
    boundaries: DataFrame, docs: DataFrame, scratch: Location
) -> DataFrame:
    """Add the ``context`` bytes for each boundary, extracting each distinct byte range only once."""
    join_keys = ["source", "offset", "length"]
    has_source = col("source").isNotNull()
    byte_ranges = materialize(
        boundaries.filter(has_source).select(join_keys).distinct(), scratch
    )
    texts = docs.select(
        row_key().alias("source"), col("text").cast("binary").alias("data")
    )
    context = substring("data", col("offset") + 1, col("length")).alias("context")
    contexts = (
        texts.join(broadcast_if_small(byte_ranges), "source")
        .select(*join_keys, context)
        .distinct()
    )
    with_context = boundaries.filter(has_source).join(
        materialize(contexts, scratch), join_keys, "left"
    )
    # Line boundaries bypass the join to avoid skew: a very common line would send them all to one task.
    return with_context.unionByName(
        boundaries.filter(~has_source), allowMissingColumns=True
    )


def _remove_duplicate_spans(
    texts: pa.Array, boundaries: pa.Array, context_bytes: int
) -> pa.Array:
    results = [None] * len(texts)
    for row in boundaries.is_valid().to_numpy(zero_copy_only=False).nonzero()[0]:
        text_bytes, row_boundaries = texts[row].as_py(), boundaries[row].as_py()
        spans = (
            extend_span(
                text_bytes,
                (start["at"], end["at"]),
                start["context"],
                end["context"],
                context_bytes,
            )
            for start, end in zip(row_boundaries[::2], row_boundaries[1::2])
        )
        results[row] = remove_spans(text_bytes, spans)
    return pa.array(
        results, pa.struct({"text": pa.string(), "removed": _SPANS_ARROW_TYPE})
    )


def _with_deduplicated_text(docs: DataFrame, config: TextUnitConfig) -> DataFrame:
    """Return each input row as a ``row`` struct, with its deduplicated ``text`` and ``removed`` spans."""
    context_bytes = config.context_bytes
    with scratch_folder(docs.sparkSession) as scratch:
        occurrences = materialize(_extract_occurrences(docs, config), scratch)
        duplicates = _find_duplicate_occurrences(
            occurrences, config.min_documents, scratch
        )
        boundaries = materialize(
            _find_span_boundaries(duplicates, context_bytes), scratch
        )
        context = coalesce("context", lit(b"")).alias("context")
        boundary = struct("source", "stretch", "at", context)
        sorted_boundaries = sort_array(collect_list(boundary)).alias("edges")
        removals = materialize(
            _with_boundary_context(boundaries, docs, scratch)
            .groupBy("key")
            .agg(sorted_boundaries)
        )

    @arrow_udf(f"text string, removed {SPANS_TYPE}")
    def remove_spans_udf(texts: pa.Array, boundaries: pa.Array) -> pa.Array:
        return _remove_duplicate_spans(texts, boundaries, context_bytes)

    affected_text = when(col("edges").isNotNull(), col("row.text").cast("binary"))
    return (
        docs.select(row_struct(), row_key().alias("key"))
        .join(removals, "key", "left")
        # Mark the UDF nondeterministic so a downstream filter does not evaluate it a second time.
        .withColumn(
            "cut", remove_spans_udf.asNondeterministic()(affected_text, "edges")
        )
        .select(
            "row",
            coalesce("cut.text", "row.text").alias("text"),
            coalesce("cut.removed", array().cast(SPANS_TYPE)).alias("removed"),
        )
    )


def find_duplicate_substrings(
    docs: DataFrame, config: TextUnitConfig = TextUnitConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the ``removed`` spans for each row.

    Spans are half-open code point ranges in the original text. A passage is removed as far as it
    matches the kept occurrence. If only a later copy matches further, or the words at a boundary
    exceed ``context_bytes``, fewer than half of ``passage_words`` may remain at that boundary.
    Matches longer than half of ``passage_words`` may also be detected.

    Null text stays null, and null ids sort last. Rows with the same id and text are treated as one
    document and get the same result. Different texts with the same id are ordered by hash.
    """
    return _with_deduplicated_text(docs, config).select("row.doc_id", "text", "removed")


def remove_duplicate_substrings(
    docs: DataFrame, config: TextUnitConfig = TextUnitConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in ``find_duplicate_substrings``, dropping rows that lose all words."""
    is_fully_removed = (size("removed") > 0) & ~col("text").rlike(r"\S")
    updated_row = col("row").withField("text", col("text")).alias("row")
    return (
        _with_deduplicated_text(docs, config)
        .filter(~is_fully_removed)
        .select(updated_row)
        .select("row.*")
    )
