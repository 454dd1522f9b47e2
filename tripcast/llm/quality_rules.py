"""Heuristic quality filtering with threshold rules compiled into built-in Spark expressions.

Everything runs as a projection over the scan, with no shuffle and no Python on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    char_length,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tripcast.llm.frames import row_struct
from tripcast.llm.words import WORD_PATTERN

SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*\z"
REPEAT_NGRAM_SIZE = 3

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by this are at from have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que pour est dans qui par au sur pas avec
    de la que el en y los se las del un por con no una su para al es lo
    """.split())


@dataclass(frozen=True)
class Rule:
    """A rule that fails if ``measure``, divided by ``per`` if set, is outside the inclusive bounds.

    A ratio with a zero denominator always passes.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def failed(self) -> Column:
        value = try_divide(self.measure, self.per) if self.per else col(self.measure)
        out_of_range = (value < lit(self.at_least)) | (value > lit(self.at_most))
        return coalesce(out_of_range, lit(False))


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.4),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def _ngram_at(words: Column, position: Column) -> list[Column]:
    return [words[position + offset] for offset in range(REPEAT_NGRAM_SIZE)]


def _keep_adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    def is_duplicate(item: Column, i: Column) -> Column:
        return key(item).isin(
            key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
        )

    return F.filter(sorted_items, is_duplicate)


def _hash_ngrams(words: Column) -> Column:
    """Return the n-grams as sorted longs, with the hash in the high 32 bits and position in the low."""

    def pack_ngram(_: Column, position: Column) -> Column:
        return (
            shiftleft(F.hash(*_ngram_at(words, position)).cast("long"), 32) + position
        )

    num_ngrams = greatest(size(words) - (REPEAT_NGRAM_SIZE - 1), lit(0))
    return sort_array(transform(F.slice(words, 1, num_ngrams), pack_ngram))


def _candidate_duplicate_ngrams(words: Column, hashed_ngrams: Column) -> Column:
    """Return the n-grams with duplicate hashes, sorted by text so collisions can be ruled out."""

    def unpack_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *_ngram_at(words, position)).alias("text"),
            position.alias("at"),
        )

    candidates = _keep_adjacent_duplicates(
        hashed_ngrams, lambda packed: shiftright(packed, 32)
    )
    return sort_array(transform(candidates, unpack_ngram))


def _count_repeated_ngram_words(candidates: Column) -> Column:
    def get_word_positions(ngram: Column) -> Column:
        return array(*(ngram["at"] + offset for offset in range(REPEAT_NGRAM_SIZE)))

    duplicates = _keep_adjacent_duplicates(candidates, lambda ngram: ngram["text"])
    return size(array_distinct(flatten(transform(duplicates, get_word_positions))))


def _compute_text_metrics(docs: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return each input row as a ``row`` struct, plus one column per text metric."""
    text = col("text")
    words = col("words")
    lines = col("lines")

    def filter_by_regex(items: Column, pattern: str) -> Column:
        return F.filter(items, lambda item: item.rlike(pattern))

    metrics = {
        "n_words": size(words),
        "word_chars": char_length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(col("suspects")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(*stop_words))
        ),
        "n_lines": size(lines),
        "n_bullet_lines": size(filter_by_regex(lines, BULLET_LINE_PATTERN)),
        "n_ellipsis_lines": size(filter_by_regex(lines, ELLIPSIS_LINE_PATTERN)),
    }
    metrics_struct = struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    return (
        docs.select(row_struct(), coalesce(text, lit("")).alias("text"))
        .withColumn("words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
        .withColumn("lines", filter_by_regex(split(text, "\n"), WORD_PATTERN))
        .withColumn("hashed", _hash_ngrams(words))
        .withColumn("suspects", _candidate_duplicate_ngrams(words, col("hashed")))
        # `inline` blocks predicate pushdown, which would re-split the text once per word.
        .select("row", inline(array(metrics_struct)))
    )


def _apply_rules(
    docs: DataFrame, rules: Sequence[Rule], stop_words: Sequence[str]
) -> DataFrame:
    failures = array(*(when(rule.failed(), rule.name) for rule in rules)).cast(
        "array<string>"
    )
    evaluated = _compute_text_metrics(docs, stop_words).withColumn(
        "failed_rules", array_compact(failures)
    )
    return evaluated.withColumn("kept", size("failed_rules") == 0)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all metrics, ``failed_rules`` and ``kept`` per row, including duplicates.

    Words are split on ASCII whitespace, and blank lines are ignored. Null text has no words or
    lines. ``n_repeat_words`` counts the words covered by trigrams that occur more than once, and
    ``n_dup_lines`` counts the lines that duplicate an earlier line.
    """
    return _apply_rules(docs, rules, stop_words).select("row.doc_id", "*").drop("row")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged."""
    return _apply_rules(docs, rules, stop_words).filter("kept").select("row.*")
