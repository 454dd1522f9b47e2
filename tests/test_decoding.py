"""Tests for validating and decoding raw records. All corrupted payloads are synthetic."""

from datetime import datetime

import pytest

from tests.compare import rows_of
from tests.made_up import START
from tripcast.operators.audits import profile_payload_schema
from tripcast.operators.decoding import validate_records
from tripcast.schemas import DROP_OFFS, PICK_UPS, PREDICTIONS, TOPIC_RECORD_SCHEMA
from tripcast.session import create_local_dataframe


@pytest.fixture
def inspected(spark):
    def validate(topic, values, keys=None):
        encoded = [
            value.encode() if isinstance(value, str) else value for value in values
        ]
        pairs = enumerate(zip(keys or [b"1"] * len(values), encoded))
        records_df = create_local_dataframe(
            spark,
            [(*pair, START, 0, offset) for offset, pair in pairs],
            TOPIC_RECORD_SCHEMA,
        )
        return rows_of(validate_records(topic, records_df).orderBy("record_offset"))

    return validate


def decode_field_variants(inspected, topic, template, get_field, variants):
    rows = inspected(topic, [template % variant for variant in variants])
    return {
        variant: row["reason"] or get_field(row["typed"])
        for variant, row in zip(variants, rows)
    }


def test_payload_must_be_a_single_strict_json_object(inspected):
    valid = [
        "{}",
        ' \n{ "other" : [1, {"passenger_count": "two"}] }\t',
        '{"note": "NaN, }"}',
    ]
    invalid = [
        *(
            None,
            b'{"a": "\xe9"}',
            "",
            " ",
            "null",
            "3",
            '"text"',
            "[]",
            "[{}]",
            '{"a": 1',
            '{"a"}',
        ),
        *(
            '{"a": NaN}',
            '{"a": Infinity}',
            "{'a': 1}",
            "{a: 1}",
            '{"a": 1,}',
            '{"a": 01}',
        ),
        *(
            '{"a": "line\nbreak"}',
            '{"a": 1} // remark',
            "{} {}",
            "{},{}",
            "{}]",
            "\ufeff{}",
        ),
        *(
            '{},{"_tripcast_end_of_payload":true}',
            '{},{"_tripcast_end_of_payload":true}]}',
        ),
    ]
    reasons = [row["reason"] for row in inspected(PICK_UPS, valid + invalid)]
    assert reasons == [None] * len(valid) + ["bad_json"] * len(invalid)


def test_distinguishes_malformed_json_from_type_mismatch(inspected):
    reasons = {
        '{"features": {"l1_distance": NaN}, "prediction": 1}': "bad_json",
        '{"features": {"is_weekend": 1}, "prediction": NaN}': "bad_json",
        '{"features": {"is_weekend": tru}}': "bad_json",
        '{"features": {"is_weekend": true}': "bad_json",
        '{"features": [1, 2}': "bad_json",
        '{"features": {"is_weekend": [true]}, "prediction": 1}': "bad_field",
        '{"prediction": 1}]}': "bad_json",
    }
    assert [row["reason"] for row in inspected(PREDICTIONS, list(reasons))] == [
        *reasons.values()
    ]


def test_duplicate_json_keys_use_last_value(inspected):
    (row,) = inspected(PREDICTIONS, ['{"prediction": 1, "\\u0070rediction": 2}'])
    assert (row["reason"], row["typed"]["prediction"]) == (None, 2)


def test_schema_profile_counts_each_decodable_row_once_per_path(spark):
    values = [
        b'{"a": "first", "a": 2, "deep": {"er": {"x": 1, "x": 2}}}',
        b'{"a.b": 1, "a": {"b": true, "b": 2, "c": null}}',
        b'[{"a": 1}]',
    ]
    records_df = create_local_dataframe(
        spark, [(b"1", value, START, 0, 0) for value in values], TOPIC_RECORD_SCHEMA
    )
    profile = profile_payload_schema({PICK_UPS: records_df}).collect()
    assert sorted(
        (row.field_path, row.json_type, row.row_count) for row in profile
    ) == [
        ("a", "number", 1),
        ("a", "object", 1),
        ("a.b", "number", 1),
        ("a.c", "null", 1),
        ("deep", "object", 1),
        ("deep.er", "object", 1),
    ]


def test_bad_key_takes_precedence_over_bad_json(inspected):
    rows = inspected(
        PICK_UPS, ["{", "{", "{}", "{}"], [None, b"\xff1", b"", " é ".encode()]
    )
    assert [row["reason"] for row in rows] == ["bad_key", "bad_key", None, None]
    assert [row["typed"]["trip_id"] for row in rows[2:]] == ["", " é "]


def test_timestamp_parsing(inspected):
    invalid = [
        *('"2025-04-31T08:00:00"', '"2025-02-29T08:00:00"', '"2025-05-02T24:00:00"'),
        *(
            '"2025-05-02T08:15:60"',
            '"2025-05-02T08:15"',
            '"2025-05-02"',
            '"2025-5-2T08:15:00"',
        ),
        *(
            '"2025-05-02T08:15:00Z"',
            '"2025-05-02T08:15:00+02:00"',
            '"2025-05-02T08:15:00."',
        ),
        *(
            '"2025-05-02T08:15:00.1234567"',
            '" 2025-05-02T08:15:00"',
            '"2025-05-02T08:15:00\\n"',
        ),
        *('"0000-01-01T00:00:00"', '""', "1746173700", "true", "[]", "{}"),
    ]
    expected = {
        '"2025-03-09T02:30:00"': datetime(2025, 3, 9, 2, 30),
        '"2024-02-29 23:59:59.5"': datetime(2024, 2, 29, 23, 59, 59, 500_000),
        '"1969-12-31T00:00:00.000001"': datetime(1969, 12, 31, microsecond=1),
        "null": None,
        **dict.fromkeys(invalid, "bad_field"),
    }
    template = '{"drop_off_datetime": %s}'
    actual = decode_field_variants(
        inspected, DROP_OFFS, template, lambda r: r["drop_off_at"], expected
    )
    assert actual == expected


def test_integer_parsing(inspected):
    invalid = [
        "2.0",
        "2.5",
        "1e2",
        "2147483648",
        str(10**30),
        '"two"',
        '"+2"',
        '" 2"',
        "true",
    ]
    expected = {"2": 2, '"2"': 2, '"-07"': -7, "-2147483648": -(2**31), "null": None}
    expected |= dict.fromkeys(invalid, "bad_field")
    template = '{"passenger_count": %s}'
    actual = decode_field_variants(
        inspected, PICK_UPS, template, lambda r: r["passenger_count"], expected
    )
    assert actual == expected


def test_double_parsing_preserves_precision(inspected):
    valid = [
        "3",
        "-73.98215485",
        "4.62e-05",
        "1E3",
        "0.03731200000000712",
        "9" * 45,
        "5e-324",
    ]
    invalid = [
        "1e999",
        '"NaN"',
        '"Infinity"',
        '"4,5"',
        '"1.5d"',
        '"0x10"',
        '""',
        "false",
        "[1]",
    ]
    expected = {text: float(text) for text in valid}
    expected |= {f'"{text}"': float(text) for text in valid}
    expected |= dict.fromkeys(invalid, "bad_field")
    template = '{"prediction": %s}'
    actual = decode_field_variants(
        inspected, PREDICTIONS, template, lambda r: r["prediction"], expected
    )
    assert actual == expected


def test_features_must_be_an_object_with_boolean_is_weekend(inspected):
    invalid = ["[1]", '"{}"', "0", '{"is_weekend": 1}', '{"is_weekend": "true"}']
    expected = {
        '{"is_weekend": true, "is_raining": "?"}': True,
        '{"Is_Weekend": 1}': None,
    }
    expected |= {"null": None, "{}": None, **dict.fromkeys(invalid, "bad_field")}

    def get_weekend_flag(row):
        return row["features"] and row["features"]["is_weekend"]

    assert (
        decode_field_variants(
            inspected, PREDICTIONS, '{"features": %s}', get_weekend_flag, expected
        )
        == expected
    )


def test_prediction_keys_split_on_first_two_delimiters(inspected):
    keys = {b"1#a": ("1", "a"), b"1#a#b": ("1", "a"), b"1 ": ("1 ", ""), b"#": ("", "")}
    rows = inspected(PREDICTIONS, ["{}"] * len(keys), list(keys))
    assert [(row["typed"]["trip_id"], row["typed"]["model"]) for row in rows] == list(
        keys.values()
    )
