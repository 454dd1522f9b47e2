"""Byte-level BPE encoding and decoding of a corpus with a compiled tokenization automaton."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tripcast.llm.bpe_automaton import compile_merges
from tripcast.llm.frames import broadcast_model
from tripcast.llm.pre_splitting import PreTokenizer
from tripcast.llm.words import iter_text_blocks, counts_to_offsets, concat_ranges

# Each distinct word of a block is encoded once, so larger blocks repeat less work.
BLOCK_BYTES = 3 << 20
BLOCK_ROWS = 10_000

Batches = Iterator[pa.RecordBatch]


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 to itself, the rest to U+0100 onward."""
    fallback_code_points = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(fallback_code_points))
        for byte in range(256)
    ]


class Tokenizer:
    """A byte-level BPE tokenizer compiled from the ``tokenizers`` library's JSON format.

    Output matches that library with no special tokens added or skipped. Truncation and padding
    are not applied. Unsupported settings that would change the output raise ValueError.
    """

    def __init__(self, config: dict):
        model = config["model"]
        decoder_type = (config["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(
                f"only BPE models without {', '.join(unsupported_options)} are supported"
            )
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"unsupported decoder: {decoder_type}")
        self.split = PreTokenizer(config)
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        self.word_end = model.get("end_of_word_suffix") or ""
        self.decodes_bytes = decoder_type == "ByteLevel"

        vocab = model["vocab"] | self.added
        byte_chars = _bytes_to_unicode()
        end_of_word_symbols = [
            char + self.word_end for char in byte_chars if self.word_end
        ]
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.automaton = compile_merges(
            [vocab[symbol] for symbol in byte_chars + end_of_word_symbols],
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ],
            max(vocab.values()) + 1,
        )
        self.labels = self._arc_labels(vocab)

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def _arc_labels(self, vocab: dict[str, int]) -> pa.Array:
        """Build the decoding table: each id's raw bytes if byte-decoded, else its token text."""
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        labels = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            is_byte_level = self.decodes_bytes and token not in self.added
            labels[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        return pa.array(labels, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in a non-empty block as a list of token ids."""
        words_per_text = [
            pa.array(self.split(text), pa.string()) for text in texts.to_pylist()
        ]
        words = pa.concat_arrays(words_per_text).dictionary_encode()
        tokens, starts, counts = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        offsets = counts_to_offsets(counts[word_indices])[
            counts_to_offsets([len(text_words) for text_words in words_per_text])
        ]
        ids = tokens.astype(np.int32)[
            concat_ranges(starts[word_indices], counts[word_indices])
        ]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and token count."""
        word_bytes = words.cast(pa.binary()).to_pylist()
        word_offsets = counts_to_offsets(pc.binary_length(words).to_numpy())
        symbols = np.frombuffer(b"".join(word_bytes), np.uint8).astype(np.int64)
        if self.word_end:
            symbols[word_offsets[1:] - 1] += 256
        tokens, token_offsets = self.automaton.encode(symbols, word_offsets)
        starts = token_offsets[:-1]
        counts = np.diff(token_offsets)
        for content, token_id in self.added.items():
            if (word_index := words.index(content).as_py()) >= 0:
                tokens[starts[word_index]], counts[word_index] = token_id, 1
        return tokens, starts, counts

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string, skipping null and unknown ids."""
        tokens = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (tokens < 0) | (tokens >= len(self.labels))
        labels = self.labels.take(pa.array(tokens, mask=is_unknown))
        token_offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        label_offsets = counts_to_offsets(
            labels.is_valid().to_numpy(zero_copy_only=False)
        )[token_offsets]
        label_lists = pa.ListArray.from_arrays(
            pa.array(label_offsets, pa.int32()), labels.drop_null()
        )
        if not self.decodes_bytes:
            return pc.binary_join(label_lists, b" ").cast(pa.string())
        byte_strings = pc.binary_join(label_lists, b"").to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in byte_strings], pa.string()
        )


def _encode_batches(tokenizer: Tokenizer, batches: Batches) -> Batches:
    for batch in batches:
        row_offset = 0
        for block in iter_text_blocks(batch["text"], BLOCK_BYTES, BLOCK_ROWS):
            doc_ids = batch["doc_id"].slice(row_offset, len(block))
            yield pa.record_batch({"doc_id": doc_ids, "ids": tokenizer.encode(block)})
            row_offset += len(block)


def _decode_batches(tokenizer: Tokenizer, batches: Batches) -> Batches:
    for batch in batches:
        yield batch.append_column("decoded", tokenizer.decode(batch["ids"]))


def _select_utf8_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("doc_id", make_valid_utf8("text").alias("text"))


def _apply_tokenizer(
    df: DataFrame, tokenizer: Tokenizer, steps: list[Callable], output_fields: str
) -> DataFrame:
    broadcast_tokenizer = broadcast_model(df.sparkSession, tokenizer)

    def process_partition(batches: Batches) -> Batches:
        for step in steps:
            batches = step(broadcast_tokenizer.value, batches)
        return batches

    return df.mapInArrow(
        process_partition, f"doc_id {dict(df.dtypes)['doc_id']}, {output_fields}"
    )


def encode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row's full ``text`` without a shuffle, returning ``doc_id`` and ``ids``.

    Null or empty text produces an empty list. Null and duplicate ``doc_id`` values pass through,
    and all other columns are dropped.
    """
    return _apply_tokenizer(
        _select_utf8_texts(docs_df), tokenizer, [_encode_batches], "ids array<int>"
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``decoded`` text. A null list decodes to an empty string."""
    ids_df = encoded_df.select("doc_id", col("ids").cast("array<int>"))
    return _apply_tokenizer(
        ids_df, tokenizer, [_decode_batches], "ids array<int>, decoded string"
    )


def round_trip(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run ``encode`` then ``decode``, using one Python worker per task instead of two."""
    return _apply_tokenizer(
        _select_utf8_texts(docs_df),
        tokenizer,
        [_encode_batches, _decode_batches],
        "ids array<int>, decoded string",
    )
