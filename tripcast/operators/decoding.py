"""From raw topic records to typed rows. Works alike on batch and streaming DataFrames.

A record is valid if its key is UTF-8, its value is one strict JSON object in UTF-8, and every
field that is used is absent, null or readable. Other fields are ignored.
"""

from collections.abc import Container, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    split_part,
    struct,
    substring_index,
    when,
)

from tripcast.functions import json_fields as js
from tripcast.functions.columns import pushdown_barrier
from tripcast.operators.records import union_by_name
from tripcast.schemas import ARRIVAL, DROP_OFFS, FEATURES, PICK_UPS, PREDICTIONS, Topic

KEY_SEPARATOR = "#"
TIMESTAMP_TYPE = "timestamp_ntz"


class Field(NamedTuple):
    """A column, the dotted path of the JSON field that fills it, and its type."""

    column: str
    path: str
    kind: str


# The wire format of each topic.
FIELDS = {
    PICK_UPS: (
        Field("pick_up_at", "pickup_datetime", TIMESTAMP_TYPE),
        Field("passenger_count", "passenger_count", "int"),
        Field("pick_up_longitude", "pickup_longitude", "double"),
        Field("pick_up_latitude", "pickup_latitude", "double"),
        Field("drop_off_longitude", "dropoff_longitude", "double"),
        Field("drop_off_latitude", "dropoff_latitude", "double"),
    ),
    DROP_OFFS: (Field("drop_off_at", "drop_off_datetime", TIMESTAMP_TYPE),),
    PREDICTIONS: (
        Field("passenger_count", "features.passenger_count", "int"),
        Field("is_weekend", "features.is_weekend", "boolean"),
        Field("l1_distance", "features.l1_distance", "double"),
        Field("avg_speed_by_hour", "features.avg_speed_by_hour", "double"),
        Field("hour_cos", "features.hour_cos", "double"),
        Field("hour_sin", "features.hour_sin", "double"),
        Field("prediction", "prediction", "double"),
    ),
}


def _parse_value(topic: Topic, as_text: Container[str]) -> Column:
    """The fields of a record's value; those whose type is in ``as_text`` are left unread."""
    members = [
        f"{path} {'string' if kind in as_text else kind}"
        for _, path, kind in FIELDS[topic]
    ]
    outer = [member for member in members if not member.startswith("features.")]
    inner = [
        member.removeprefix("features.") for member in members if member not in outer
    ]
    if inner:
        outer.append(f"features struct<{', '.join(inner)}>")
    return js.parse_object("record_value", *outer)


def _with_parsed_json(topic: Topic, records: DataFrame) -> DataFrame:
    """Add the parsed value: as ``plain`` if its numbers are JSON numbers, otherwise as ``spelt``.

    Nearly all records are plain, and are parsed once. Only the others take the slower reading as
    text, and the test whether their value ``is_object`` at all.
    """
    is_unusual = isnull("plain")
    return records.withColumn(
        "plain", _parse_value(topic, as_text=[TIMESTAMP_TYPE])
    ).withColumns(
        {
            "spelt": when(is_unusual, _parse_value(topic, as_text=js.TYPE_PATTERNS)),
            "is_object": ~is_unusual | js.parse_object("record_value").isNotNull(),
        }
    )


def _extract_field(field: Field) -> Column:
    found = (col(f"{document}.{field.path}") for document in ("plain", "spelt"))
    return coalesce(*(member.try_cast(field.kind) for member in found))


def _rejection_reason(topic: Topic) -> Column:
    """Why a record is invalid: the first reason that applies."""
    reason = (
        when(isnull("key"), "bad_key")
        .when(~col("is_object"), "bad_json")
        .when(isnull("plain") & isnull("spelt"), "bad_field")
    )
    for column, path, kind in FIELDS[topic]:
        spelt = col(f"spelt.{path}")
        text = coalesce(f"plain.{path}", spelt) if kind == TIMESTAMP_TYPE else spelt
        reason = reason.when(js.is_invalid_field(text, col(column), kind), "bad_field")
    return reason


def _model_from_key(key: Column | str) -> Column:
    return split_part(key, lit(KEY_SEPARATOR), lit(2))


def _typed_row(topic: Topic) -> Column:
    """The columns of the topic's typed table, from ``key`` and the fields that were read."""
    if topic != PREDICTIONS:
        return struct(
            col("key").alias("trip_id"), *(field.column for field in FIELDS[topic])
        )
    has_features = isnotnull("plain.features") | isnotnull("spelt.features")
    return struct(
        substring_index("key", KEY_SEPARATOR, 1).alias("trip_id"),
        _model_from_key("key").alias("model"),
        when(has_features, struct(*FEATURES)).alias("features"),
        "prediction",
    )


def validate_records(topic: Topic, records: DataFrame) -> DataFrame:
    """Add ``typed``, a struct of a valid record's columns, and ``reason`` for an invalid one."""
    values = {field.column: _extract_field(field) for field in FIELDS[topic]}
    typed = when(isnull("reason"), _typed_row(topic)).alias("typed")
    return (
        _with_parsed_json(topic, records)
        .withColumns({"key": js.decode_utf8("record_key"), **values})
        .withColumn("reason", _rejection_reason(topic))
        .select(*records.columns, pushdown_barrier(typed, col("reason")))
    )


def select_valid_records(inspected: DataFrame) -> DataFrame:
    """The valid ones of inspected records, with the columns of the typed table."""
    return inspected.filter(isnull("reason")).select("typed.*", *ARRIVAL)


def rejection_struct(topic: Topic) -> Column:
    """An inspected record with its bytes and the reason, as a struct; null if it is valid."""
    details = [
        lit(topic.name).alias("topic"),
        "record_key",
        "record_value",
        *ARRIVAL,
        "reason",
    ]
    return when(isnotnull("reason"), struct(*details))


def select_invalid_records(topic: Topic, inspected: DataFrame) -> DataFrame:
    """The invalid ones of inspected records, with the columns of a quarantine."""
    invalid = inspected.filter(isnotnull("reason"))
    return invalid.select(rejection_struct(topic).alias("rejected")).select(
        "rejected.*"
    )


def decode(topic: Topic, records: DataFrame) -> DataFrame:
    """One typed row per valid row; repeated rows and resent keys stay."""
    inspected = validate_records(topic, records)
    if topic == PREDICTIONS:
        # Straight from the key, so that a filter on the model runs before any value is parsed.
        model = _model_from_key(js.decode_utf8("record_key")).alias("model")
        valid = inspected.filter(isnull("reason"))
        return valid.select(
            "typed.trip_id", model, "typed.features", "typed.prediction", *ARRIVAL
        )
    return select_valid_records(inspected)


def decode_topics(topics: Mapping[Topic, DataFrame]) -> DataFrame:
    """Every record with its ``topic``, and either typed columns or, as ``rejected``, its bytes."""
    return union_by_name(
        validate_records(topic, records)
        .select("typed.*", *ARRIVAL, rejection_struct(topic).alias("rejected"))
        .withColumn("topic", lit(topic.name))
        for topic, records in topics.items()
    )


def get_rejected_records(topics: Mapping[Topic, DataFrame]) -> DataFrame:
    """Every invalid record of the given topics, once."""
    rejected = union_by_name(
        select_invalid_records(topic, validate_records(topic, rows))
        for topic, rows in topics.items()
    )
    # Rows with one record id are copies. Unlike dropDuplicates, this combines before the shuffle
    # without sorting.
    return rejected.distinct()
