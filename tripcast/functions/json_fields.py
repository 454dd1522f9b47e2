"""Strict parsing of JSON payloads.

Spark's parsers are lenient in two ways that would accept malformed records. First, they ignore
trailing content after the first value, so each payload is parsed as the first element of an array
whose second element must be our sentinel. Second, casts accept ``"2025"`` as a timestamp and
``"1.5d"`` as a number, so the format of every field extracted as text is validated.
"""

import math
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    map_entries,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    variant_get,
    when,
)

from tripcast.functions.columns import as_column

# The regex a field must match to be cast to each type. Numbers may be quoted or unquoted.
TYPE_PATTERNS = {
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?",
    "int": r"-?\d+",
    "double": r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?",
}

# Makes variant parsing keep the last value of a duplicate key, as struct parsing does.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Randomly generated per process so that a payload cannot forge the sentinel.
_SENTINEL_FIELD = f"_end_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "refused",
}


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(as_column(data).cast("string"))


def _wrap_with_sentinel(payload: Column | str) -> Column:
    return concat(
        lit("["), decode_utf8(payload), lit(f',{{"{_SENTINEL_FIELD}":true}}]')
    )


def parse_object(payload: Column | str, *fields: str) -> Column:
    """Parse a UTF-8 JSON object into a struct of ``fields``, each given as ``"name type"``.

    Return null unless the payload is exactly one well-formed object and every non-null field
    matches its type. A ``string`` field accepts any value and holds its JSON text.
    """
    element_schema = ", ".join([*fields, f"{_SENTINEL_FIELD} boolean"])
    parsed = from_json(
        concat(lit('{"items":'), _wrap_with_sentinel(payload), lit("}")),
        f"items array<struct<{element_schema}>>, refused string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(result: Column) -> Column:
        is_valid = result["refused"].isNull() & get(result["items"], 1)[_SENTINEL_FIELD]
        return when(is_valid, result["items"][0])

    # Passing the result through a lambda lets the checks share a single parse.
    return transform(array(parsed), unwrap_if_valid)[0]


def parse_variant(payload: Column | str) -> Column:
    """Parse a UTF-8 JSON payload of unknown schema into a variant, or null if it is malformed.

    Duplicate keys also produce null, unless evaluated with ``ALLOW_DUPLICATE_KEYS_CONF`` set.
    """

    def unwrap_if_valid(items: Column) -> Column:
        has_sentinel = variant_get(
            items, f"$[1].{_SENTINEL_FIELD}", "variant"
        ).isNotNull()
        return when(has_sentinel, variant_get(items, "$[0]", "variant"))

    return transform(
        array(try_parse_json(_wrap_with_sentinel(payload))), unwrap_if_valid
    )[0]


def is_invalid_field(text: Column, value: Column, data_type: str) -> Column:
    """Return true if a field's ``text`` is malformed or parsed to a null or infinite ``value``."""
    if data_type not in TYPE_PATTERNS:
        return lit(False)
    is_malformed = text.isNotNull() & (
        value.isNull() | ~text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z")
    )
    return (
        is_malformed | (F.abs(value) == math.inf)
        if data_type == "double"
        else is_malformed
    )


def variant_entries(variant: Column | str) -> Column:
    """Return a variant's ``key``/``value`` entries, or an empty array if it is not an object."""
    fields = try_variant_get(variant, "$", "map<string, variant>")
    return coalesce(map_entries(fields), array())


def json_type(variant: Column | str) -> Column:
    """Return a variant's JSON type name: string, number, boolean, null, object or array."""
    spark_to_json_type = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    lookup = create_map(
        *(lit(type_name) for pair in spark_to_json_type.items() for type_name in pair)
    )
    outer_type = substring_index(schema_of_variant(variant), "<", 1)
    return coalesce(try_element_at(lookup, outer_type), lit("number"))
