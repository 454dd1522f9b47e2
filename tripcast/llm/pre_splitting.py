"""Text normalization and pre-tokenization for BPE, as configured by a tokenizer file.

This module uses Python's Unicode tables. Those of the ``tokenizers`` library differ for characters
newer than Unicode 15.1, and in how they order 81 recent combining marks.
"""

import unicodedata
from collections.abc import Callable
from functools import partial

import regex

# The split pattern used by a `ByteLevel` step when `use_regex` is set.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _get_steps(section: dict | None, key: str) -> list[dict]:
    if section is None:
        return []
    return section[key] if section["type"] == "Sequence" else [section]


def _lower_each_character(text: str) -> str:
    """Lowercase text without the word-final sigma rule of ``str.lower``, as tokenizers do."""
    return text.replace("Σ", "σ").lower()


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lower_each_character
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Equivalent pattern that avoids the cost of no-op replacements on single spaces.
            return partial(regex.sub, r"[^\S ]\s*| \s+", " ")
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.sub, pattern, content.replace("\\", r"\\"))
    raise ValueError(f"unsupported normalizer: {step}")


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


class PreTokenizer:
    """Extracts added tokens as separate words, then normalizes and splits the remaining text."""

    def __init__(self, spec: dict):
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_options
        ):
            raise ValueError("added tokens are only supported as literal text")
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, added_tokens)) or '(?!)'})"
        )
        self._normalizers = list(
            map(_build_normalizer, _get_steps(spec["normalizer"], "normalizers"))
        )
        self._word = regex.compile(
            _get_split_pattern(_get_steps(spec["pre_tokenizer"], "pretokenizers"))
        )

    def __call__(self, text: str) -> list[str]:
        words = []
        for idx, segment in enumerate(self._added.split(text)):
            if idx % 2:
                words.append(segment)
                continue
            for normalize in self._normalizers:
                segment = normalize(segment)
            words += self._word.findall(segment)
        return words
