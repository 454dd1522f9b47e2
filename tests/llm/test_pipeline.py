"""Test the pipeline stages on a synthetic corpus with every type of defect injected."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, generate_text
from tripcast.sources.storage import materialize


def write_corpus(spark, output_dir, labels_texts, labels, ids=None):
    pq.write_table(
        create_docs_df(spark, labels_texts, ids).toArrow(),
        output_dir / "documents.parquet",
    )
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.table([range(len(labels)), labels], schema=schema),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    rng = random.Random(0)
    clean = [generate_text(rng, 150, 2000) for _ in range(150)]
    toxic = [f"{generate_text(rng, 150, 2000)} grumblewort" for _ in range(50)]
    passage = " ".join(clean[3].split()[20:90])
    text_with_quote = f"{generate_text(rng, 100, 2000)} quote {passage} unquote"
    texts = [
        *clean,
        *toxic,
        clean[1],
        f"{clean[2]} again",
        text_with_quote,
        *EDGE_CASE_TEXTS,
        clean[0],
    ]
    ids = [*range(len(texts) - 1), 0]
    data_dir = write_corpus(spark, tmp_path, texts, [0] * 150 + [1] * 40, ids)

    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids_by_stage = [
        range(150, 200),
        range(203, 203 + len(EDGE_CASE_TEXTS)),
        [0, 200, 201],
        [],
    ]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs = materialize(stage(spark, docs, data_dir))
        for doc_id in removed_ids:
            ids.remove(doc_id)
        assert docs.dtypes == input_df.dtypes
        assert sorted(row.doc_id for row in docs.collect()) == sorted(ids)
    expected_text = text_with_quote.replace(f"{passage} ", "")
    deduplicated_doc = docs.filter("doc_id = 202").first()
    assert (deduplicated_doc.text, deduplicated_doc.n_chars) == (
        expected_text,
        len(expected_text),
    )

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    lengths = sorted((chunk.doc_id, chunk.length) for chunk in chunks)
    assert lengths == [*((doc_id, 150) for doc_id in range(150)), (202, 102)]


def test_keeps_only_first_occurrence_of_short_duplicate_line(spark, tmp_path):
    docs = create_docs_df(spark, ["a\nread on here", "read on here\nb", "read on here"])
    result_df = corpus_pipeline.remove_repeated_text(
        spark, docs, str(tmp_path)
    ).orderBy("doc_id")
    assert result_df.select("text", "n_chars").collect() == [
        ("a\nread on here", 14),
        ("b", 1),
    ]


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, EDGE_CASE_TEXTS, [])
    ).isEmpty()
