"""Small test corpora. All texts and labels are synthetic."""

import random
import re
import string

import duckdb

from tests.compare import assert_same_rows, rows_of
from tripcast.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS\n",
    "no break space and\x1cseparators\x85too \x00",
    "ÉCOLE İstanbul ΟΔΥΣΣΕΥΣ é 😀 漢字 ＡＢＣ",
    "x" * 5000,
    "same " * 300,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key score label words lines kept rank node group digest edges length count".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def get_shingles(text, width):
    words = words_of((text or "").translate(_LOWER))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate random synthetic text in which every fifth word is a stop word."""
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if i % 5 == 0
            else f"w{rng.randrange(vocabulary)}x"
        )
        for i in range(num_words)
    )


def create_docs_df(spark, texts, ids=None):
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    rows = [
        (doc_id, text, ["en", "de", None][i % 3], [None, "web"][i % 2], len(text or ""))
        for i, (doc_id, text) in enumerate(zip(ids or range(len(texts)), texts))
    ]
    extra_cols = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
        .selectExpr("*", *extra_cols)
        .coalesce(3)
    )


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, label int")


def assert_matches_corpus_sql(result, statement, documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        expected = connection.sql(statement).to_arrow_table()
    actual = result.toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows_of(actual), rows_of(expected))
