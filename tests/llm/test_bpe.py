"""Test the automaton against reference BPE and the tokenizer against the ``tokenizers`` library."""

import hashlib
import json
import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df
from tripcast.llm import bpe, queries
from tripcast.llm.bpe_automaton import NONE, START_STATE, compile_merges
from tripcast.llm.words import counts_to_offsets
from tripcast.session import create_local_dataframe

TOKENIZER_EDGE_CASES = [
    "<|endoftext|>",
    "a<|startoftext|><|endoftext|> b <|ENDOFTEXT|> <|endoftext",
    "It's 'S don't!'ll ''ve 3.14 ½ ٣ </w> a</w>",
    "  two  spaces \n\n and tabs\t\t",
    "!" * 99 + "ab" * 200 + "a" * 301,
]


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = tokenizer_path(request.param)
    return bpe.Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(path)


def reference_bpe(symbols, merges):
    tokens = list(symbols)
    for left, right, merged in merges:
        i = 0
        while i < len(tokens):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_acceptance_and_encoding_match_reference_bpe(seed):
    rng = random.Random(seed)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 9:
        left, right = (rng.randrange(rng.randint(2, len(vocab))) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = compile_merges([0, 1], merges, len(vocab))

    paths = np.array(list(product(range(len(vocab)), repeat=3)))
    states = np.full(len(paths), START_STATE)
    for tokens in paths.T:
        states = np.where(
            states == NONE, NONE, automaton.step(np.maximum(states, 0), tokens)
        )
    for path, state in zip(paths.tolist(), states):
        assert (state != NONE) == (
            reference_bpe(sum((vocab[t] for t in path), ()), merges) == path
        )

    words = [word for length in range(1, 9) for word in product((0, 1), repeat=length)]
    tokens, offsets = automaton.encode(
        np.concatenate(words), counts_to_offsets(list(map(len, words)))
    )
    actual = [word_tokens.tolist() for word_tokens in np.split(tokens, offsets[1:-1])]
    assert actual == [reference_bpe(word, merges) for word in words]


def test_random_unicode_encoding_matches_reference(both):
    tokenizer, reference = both
    rng = random.Random(0)
    unicode_ranges = [
        (0, 0x80),
        (0, 0x80),
        (0x80, 0x250),
        (0x300, 0x500),
        (0x2000, 0x2060),
    ]
    unicode_ranges += [
        (0x3041, 0x30FF),
        (0x4E00, 0x9FA5),
        (0xAC00, 0xD7A3),
        (0x1F600, 0x1F64F),
    ]
    texts = [
        "".join(chr(rng.randrange(*rng.choice(unicode_ranges))) for _ in range(40))
        for _ in range(2000)
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_encoding_and_decoding_match_reference(spark, both):
    tokenizer, reference = both
    texts = [*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES, "long text " * 50_000]
    decoded_df = bpe.decode(
        bpe.encode(create_docs_df(spark, texts), tokenizer), tokenizer
    ).orderBy("doc_id")
    for text, row in zip(texts, decoded_df.toArrow().to_pylist(), strict=True):
        assert row["ids"] == reference.encode(text or "", add_special_tokens=False).ids
        assert row["decoded"] == reference.decode(row["ids"], skip_special_tokens=False)
        assert row["decoded"] == (text or "") or not tokenizer.decodes_bytes


def test_handles_empty_input_and_invalid_token_ids(spark, both):
    tokenizer, reference = both
    assert bpe.round_trip(create_docs_df(spark, []), tokenizer).collect() == []
    blank_df = bpe.round_trip(
        create_docs_df(spark, [None, "", ""], [None, 1, 1]), tokenizer
    )
    assert [tuple(row) for row in blank_df.collect()] == [
        (None, [], ""),
        (1, [], ""),
        (1, [], ""),
    ]
    id_lists = [None, [], [None, -1, 10**6], [10**6, 127, None, 65]]
    ids_df = create_local_dataframe(
        spark, enumerate(id_lists), "doc_id long, ids array<long>"
    )
    decoded = [
        row.decoded for row in bpe.decode(ids_df.coalesce(1), tokenizer).collect()
    ]
    assert decoded == ["", "", "", reference.decode([127, 65])]


def test_rejects_unsupported_normalizer_and_out_of_order_merges():
    spec = json.loads(Path(tokenizer_path(queries.TOKENIZER_FILE)).read_text())
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Tokenizer(spec | {"normalizer": {"type": "StripAccents"}})
    with pytest.raises(ValueError, match="earlier"):
        compile_merges([0, 1], [(0, 3, 2), (0, 1, 3)], 4)


def test_sample_token_digests_match_reference(spark, sample_dir):
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc["doc_id"], len(ids), *digests))
    actual = queries.token_digests(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
