"""Check text quality metrics and rules against hand-computed values and reference SQL."""

import random

import pyarrow.parquet as pq

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    assert_matches_corpus_sql,
    generate_text,
)
from tripcast.llm import queries, queries_sql
from tripcast.llm.quality_rules import Rule, assess_quality, filter_by_quality


def generate_lines(count, template="{}"):
    rng = random.Random(count)
    return "\n".join(template.format(generate_text(rng, 20)) for _ in range(count))


FAILING_TEXT_BY_RULE = {
    "too_short": generate_lines(2),
    "repeated_phrases": f"{generate_lines(2)} {generate_lines(2)}",
    "word_length": generate_lines(3).replace("x", "x" * 20),
    "symbols": generate_lines(3, "{} ###"),
    "capitals": generate_lines(3).replace("x", "xx").upper(),
    "stop_words": generate_lines(3).replace(" ", "s "),
    "repeated_lines": generate_lines(3) + "\nmore" * 6,
    "bullet_lines": generate_lines(3, "- {}"),
    "ellipsis_lines": generate_lines(3, "{}..."),
}


def test_metrics_match_hand_computed_values(spark):
    text = "a b c <é>\n\n \na b c <é>\n \nThe a b\r\na b c <é>\r\nThe a b"
    row = assess_quality(create_docs_df(spark, [text])).first()
    assert (row.n_words, row.word_chars, row.n_symbols) == (18, 28, 6)
    assert (row.n_lines, row.n_dup_lines, row.n_stop_words, row.n_capitals) == (
        5,
        1,
        7,
        2,
    )
    overlapping_df = assess_quality(
        create_docs_df(spark, ["x x x x y", "p q r s p q r t", "x x x"])
    )
    assert [row.n_repeat_words for row in overlapping_df.collect()] == [4, 6, 0]


def test_each_rule_rejects_only_its_failing_text(spark):
    doc_ids = [*range(len(FAILING_TEXT_BY_RULE)), None, None]
    docs_df = create_docs_df(
        spark,
        [*FAILING_TEXT_BY_RULE.values(), generate_lines(3), generate_lines(3)],
        doc_ids,
    )
    failures = [row.failed_rules for row in assess_quality(docs_df).collect()]
    assert failures == [*([name] for name in FAILING_TEXT_BY_RULE), [], []]
    assert filter_by_quality(docs_df).collect() == docs_df.collect()[-2:]


def test_thresholds_are_inclusive(spark):
    docs_df = create_docs_df(spark, ["a", "a b", "a b c", "a b c d"])
    rules = [Rule("size", "n_words", at_least=2, at_most=3)]
    assert [row.kept for row in assess_quality(docs_df, rules).collect()] == [
        False,
        True,
        True,
        False,
    ]
    assert filter_by_quality(docs_df, rules=[]).count() == 4
    assert filter_by_quality(create_docs_df(spark, [])).isEmpty()


def test_quality_verdicts_match_reference_sql(spark, sample_dir, tmp_path):
    long_text = generate_text(random.Random(0), 100_000, vocabulary=90)
    edge_cases = create_docs_df(
        spark, [*EDGE_CASE_TEXTS, *FAILING_TEXT_BY_RULE.values(), long_text]
    ).toArrow()
    pq.write_table(edge_cases, tmp_path / "documents.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        documents = pq.read_table(f"{data_dir}/documents.parquet")
        verdicts_df = queries.quality_verdicts(spark, data_dir)
        assert_matches_corpus_sql(verdicts_df, queries_sql.QUALITY_VERDICTS, documents)


def test_filter_splits_text_once_without_python_udfs_or_shuffle(spark, sample_dir):
    filtered_df = filter_by_quality(
        queries.read_corpus_table(spark, sample_dir, "documents")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "Arrow"))
    assert plan.count("hash(") == plan.count("split(") == 1
