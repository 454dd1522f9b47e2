"""Check line, paragraph and passage deduplication against brute-force reference implementations."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq

from tests.compare import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, generate_text, words_of
from tripcast.llm import queries
from tripcast.llm.substring_dedup import (
    find_duplicate_substrings,
    remove_duplicate_substrings,
)
from tripcast.llm.text_units import TextUnitConfig


def collect_deduplicated_texts(spark, texts, config=TextUnitConfig()):
    rows = rows_of(
        find_duplicate_substrings(create_docs_df(spark, texts), config).orderBy(
            "doc_id"
        )
    )
    for text, row in zip(texts, rows, strict=True):
        assert strip_spans(text, row["removed"]) == row["text"]
    return [row["text"] for row in rows]


def strip_spans(text, spans):
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text


def tokenize_lines(text):
    return [
        tuple(line.split())
        for line in text.encode().lower().split(b"\n")
        if line.strip()
    ]


def count_documents_per_line(texts):
    return Counter(line for text in texts for line in set(tokenize_lines(text)))


def test_keeps_first_occurrence_of_duplicate_lines(spark):
    rng, seen, expected = random.Random(0), set(), []
    pool = [
        generate_text(rng, rng.randint(1, 6), 9) + " é😀" * (n % 2) for n in range(150)
    ]
    pool += [f" {line.replace('the', 'THE').replace(' ', '  ')}\r" for line in pool]
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(6))) for _ in range(150)]
    doc_counts = count_documents_per_line(texts)
    for text in texts:
        expected.append([])
        for words, line in zip(
            filter(None, map(words_of, text.split("\n"))), tokenize_lines(text)
        ):
            if (len(words) < 3 and doc_counts[line] < 3) or " ".join(
                words
            ).lower() not in seen:
                expected[-1].append(words)
            seen.add(" ".join(words).lower())
    actual = collect_deduplicated_texts(
        spark, texts, TextUnitConfig(min_words=3, passage_words=None)
    )
    assert [
        list(filter(None, map(words_of, text.split("\n")))) for text in actual
    ] == expected


def test_deduplicates_short_line_shared_by_three_documents(spark):
    texts = [
        "Menu\na\nread on here",
        "b\nREAD  on here\nmenu\nc",
        "menu\nd\nmenu\nread on here",
    ]
    texts += ["the menu is long", "e\nyes\nyes", "yes\nf"]
    assert collect_deduplicated_texts(spark, texts) == [
        texts[0],
        "b\nc",
        "d",
        *texts[3:],
    ]


def test_duplicate_rows_count_once_in_short_line_document_frequency(spark):
    docs_df = create_docs_df(spark, ["a\nyes", "a\nyes", "b\nyes"], [1, 1, 2])
    assert [row.removed for row in find_duplicate_substrings(docs_df).collect()] == [
        [],
        [],
        [],
    ]


def test_paragraph_matching_ignores_line_breaks(spark):
    texts = ["a b\nc\n\nd e", "x\n\nA b c\n \ny\nd e", "d e\n\na b c"]
    config = TextUnitConfig(paragraphs=True, min_words=1, passage_words=None)
    assert collect_deduplicated_texts(spark, texts, config) == [
        texts[0],
        "x\n\ny\nd e",
        "",
    ]


def test_removes_exact_span_of_inline_duplicate_passage(spark, monkeypatch):
    monkeypatch.setattr("tripcast.llm.frames.MAX_BROADCAST_ROWS", 0)
    rng, texts, expected = random.Random(1), [], []
    for length in (50, 51, 77, 400, 25):
        passage = generate_text(rng, length).replace("x", "é")
        for copy in range(12):
            marker = f"own{len(texts)}"
            prefix = f"{generate_text(rng, 3 * copy)} {marker}"
            suffix = f"{marker} {generate_text(rng, copy)}"
            texts.append(f"{prefix} {passage}\n{suffix}")
            expected.append(
                f"{prefix}\n{suffix}" if copy and length >= 50 else texts[-1]
            )
    assert collect_deduplicated_texts(spark, texts) == expected


def test_passage_removal_includes_partial_boundary_lines(spark):
    rng = random.Random(4)
    texts = ["read on here"]
    expected = ["read on here"]
    for edge_words in range(1, 25):
        # The retained copy of the short line is in a document with no other part of the passage.
        for lines in (
            generate_text(rng, 50),
            f"read on here\n{generate_text(rng, 50)}\nread on here",
        ):
            head = generate_text(rng, edge_words)
            tail = generate_text(rng, edge_words)
            marker = f"own{len(texts)}"
            passage = f"{head}\n{lines}\n{tail}"
            original = f"first {' '.join(passage.split())} last"
            texts += [
                original,
                f"{marker} {passage} {marker}",
                f"{marker}b {passage} {marker}b",
            ]
            expected += [original, f"{marker} {marker}", f"{marker}b {marker}b"]
    assert collect_deduplicated_texts(spark, texts) == expected


def test_handles_edge_case_and_long_texts(spark):
    long_text = generate_text(random.Random(2), 200_000)
    actual = collect_deduplicated_texts(
        spark, [*EDGE_CASE_TEXTS, long_text, f"mine {long_text} too"]
    )
    assert actual[:-3] == EDGE_CASE_TEXTS[:-1]
    assert (actual[-3].split(), actual[-2], actual[-1]) == (
        ["same"],
        long_text,
        "mine too",
    )
    assert collect_deduplicated_texts(spark, []) == []


def test_removal_keeps_other_columns_and_drops_emptied_rows(spark):
    line = generate_text(random.Random(3), 30)
    rows = [(None, f"last\n{line}"), (4, line), (4, line), (6, line)]
    rows += [(7, f"{line}\nown"), (8, None)]
    docs_df = create_docs_df(spark, *reversed(list(zip(*rows))))
    deduplicated_df = remove_duplicate_substrings(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(
        (row.doc_id, row.text, row.key) for row in deduplicated_df.collect()
    ) == Counter(
        (*row, "extra")
        for row in [(None, "last"), (4, line), (4, line), (7, "own"), (8, None)]
    )


def find_duplicate_passage_words(words, width, seen):
    positions = set()
    for pos in range(len(words) - width + 1):
        shingle_hash = hash(tuple(words[pos : pos + width]))
        if shingle_hash in seen:
            positions.update(range(pos, pos + width))
        seen.add(shingle_hash)
    return positions


def find_duplicate_line_words(text, doc_counts, seen):
    positions, pos = set(), 0
    for line in tokenize_lines(text):
        if line in seen and (len(line) >= 20 or doc_counts[line] >= 3):
            positions.update(range(pos, pos + len(line)))
        seen.add(line)
        pos += len(line)
    return positions


def test_removes_duplicates_and_preserves_unique_text_in_sample_data(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    actual = rows_of(queries.texts_without_repeats(spark, sample_dir).orderBy("doc_id"))
    doc_counts = count_documents_per_line(doc["text"] for doc in docs)
    seen, n_missed, n_duplicates = set(), 0, 0
    for doc, row in zip(docs, actual, strict=True):
        assert strip_spans(doc["text"], row["removed"]) == row["text"]
        assert row["removed_chars"] == len(doc["text"]) - len(row["text"])
        matches = list(re.finditer(r"[^ \t-\r]+", doc["text"]))
        removed = {
            pos
            for pos, word in enumerate(matches)
            if any(
                span["start"] <= word.start() < span["end"] for span in row["removed"]
            )
        }
        words = [word[0].encode().lower() for word in matches]
        line_dups = find_duplicate_line_words(doc["text"], doc_counts, seen)
        assert (
            line_dups
            <= removed
            <= line_dups
            | find_duplicate_passage_words(words, TextUnitConfig.min_words, seen)
        )
        passage_dups = find_duplicate_passage_words(
            words, TextUnitConfig.passage_words, seen
        )
        assert all(
            removed & set(range(pos - 24, pos + 25)) for pos in passage_dups - removed
        )
        n_missed = n_missed + len(passage_dups - removed)
        n_duplicates = n_duplicates + len(passage_dups)
    assert n_missed <= 0.001 * n_duplicates > 10
