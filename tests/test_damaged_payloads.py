"""Fuzz tests comparing Spark decoding with a Python reference on corrupted synthetic payloads."""

import json
import math
import random
import re
from collections import Counter
from datetime import datetime

import pytest

from tests.compare import rows_of
from tests.made_up import (
    START,
    as_log,
    as_record,
    make_drop_off,
    make_pick_up,
    prediction,
)
from tripcast.operators.audits import profile_payload_schema
from tripcast.operators.decoding import FIELDS, validate_records
from tripcast.schemas import (
    DROP_OFFS,
    PICK_UPS,
    PREDICTIONS,
    TOPIC_RECORD_SCHEMA,
    TOPICS,
)
from tripcast.session import create_local_dataframe

VALID_ROWS = {
    PICK_UPS: make_pick_up("1", 754.0125, distance=-4.6e-05),
    DROP_OFFS: make_drop_off("1", 1439),
    PREDICTIONS: prediction("1", "m", 0),
}
FUZZ_TOKENS = [
    *(bytes([byte]) for byte in b"{}[]\",:\\ \n\0'/-+.eET0139\xe9"),
    b"",
    b"NaN",
    b"null",
]
REPLACEMENT_VALUES = [
    b'"3"',
    b"null",
    b"[]",
    b'{"a": {}}',
    b"true",
    b"-0",
    b"3.0",
    b"1e999",
    b'""',
]
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def generate_corrupt_payloads(topic) -> list[bytes]:
    rng = random.Random(topic.name)
    valid_payload = as_record(*as_log([VALID_ROWS[topic]]))["record_value"]
    value_spans = [
        match.span(1) for match in re.finditer(rb'": ([^{,}]+)', valid_payload)
    ]
    payloads = []
    for _ in range(5000):
        mutated = bytearray(valid_payload)
        if rng.random() < 0.5:
            mutated[slice(*rng.choice(value_spans))] = rng.choice(REPLACEMENT_VALUES)
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(mutated) + 1)
            mutated[index : index + rng.choice([0, 0, 1, 1, 2, 999])] = rng.choice(
                FUZZ_TOKENS
            )
        payloads.append(bytes(mutated))
    return payloads


def create_records_df(spark, payloads):
    rows = [
        (b"1", payload, START, 0, offset) for offset, payload in enumerate(payloads)
    ]
    return create_local_dataframe(spark, rows, TOPIC_RECORD_SCHEMA)


def strict_object(payload: bytes) -> dict | None:
    try:
        # int() rejects the constants NaN and Infinity, which json.loads accepts by default.
        document = json.loads(payload.decode(), parse_constant=int)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def read_field(node, path: str, data_type: str):
    """Return the typed value at a dotted path, raising ValueError if it cannot be parsed."""
    for name in path.split("."):
        if not isinstance(node, dict):
            raise ValueError(path)
        if (node := node.get(name)) is None:
            return None
    text = node if isinstance(node, str) else json.dumps(node)
    if data_type == "boolean" and isinstance(node, bool):
        return node
    if (
        data_type == "int"
        and text.removeprefix("-").isdigit()
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    if data_type == "double" and text == text.strip() and math.isfinite(float(text)):
        return float(json.loads(text))
    if data_type == "timestamp_ntz" and re.fullmatch(
        r"[\d-]{10}[T ]\d\d(:\d\d){2}(\.\d{1,6})?", text
    ):
        return datetime.fromisoformat(text)
    raise ValueError(path)


def expected_outcome(topic, payload: bytes):
    if (document := strict_object(payload)) is None:
        return "bad_json"
    try:
        return [
            read_field(document, path, data_type)
            for _, path, data_type in FIELDS[topic]
        ]
    except ValueError:
        return "bad_field"


@pytest.mark.parametrize("topic", TOPICS, ids=lambda topic: topic.name)
def test_rejection_reasons_and_decoded_values_match_reference(spark, topic):
    payloads = generate_corrupt_payloads(topic)
    rows = rows_of(validate_records(topic, create_records_df(spark, payloads)))
    assert len(rows) == len(payloads)
    assert {row["reason"] for row in rows} == {None, "bad_json", "bad_field"}
    for row in rows:
        typed = row["typed"] or {}
        columns = typed | (typed.get("features") or {})
        outcome = row["reason"] or [
            columns.get(field.column) for field in FIELDS[topic]
        ]
        assert outcome == expected_outcome(topic, row["record_value"]), row[
            "record_value"
        ]


def test_schema_profile_matches_reference(spark):
    payloads = generate_corrupt_payloads(PREDICTIONS)
    expected = Counter()
    for document in filter(None, map(strict_object, payloads)):
        for name, value in document.items():
            children = value.items() if isinstance(value, dict) else ()
            fields = [
                (name, value),
                *((f"{name}.{key}", child) for key, child in children),
            ]
            expected.update(
                (path, JSON_TYPES.get(type(node), "number")) for path, node in fields
            )
    profile = rows_of(
        profile_payload_schema({PREDICTIONS: create_records_df(spark, payloads)})
    )
    assert {
        (row["field_path"], row["json_type"]): row["row_count"] for row in profile
    } == expected
