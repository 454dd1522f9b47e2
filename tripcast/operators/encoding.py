"""Encode typed rows as keyed JSON topic records; the inverse of :mod:`.decoding`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tripcast.functions.columns import all_not_null, finite
from tripcast.functions.features import logged_features
from tripcast.functions.times import iso_text
from tripcast.operators.decoding import FIELDS, KEY_SEPARATOR
from tripcast.operators.running import number_rows
from tripcast.schemas import ARRIVAL, PREDICTIONS, TOPIC_PARTITIONS, Topic
from tripcast.sources.storage import Location


def to_json_bytes(*fields: Column | str) -> Column:
    """Serialize fields as a UTF-8 JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def to_json_value(df: DataFrame, column: str) -> Column:
    """Convert a column for strict JSON: timestamps to ISO strings, non-finite numbers to null."""
    converters = {"timestamp_ntz": iso_text, "double": finite}
    return converters.get(df.schema[column].dataType.simpleString(), col)(column)


def prediction_key() -> Column:
    return concat("trip_id", lit(KEY_SEPARATOR), "model")


def encode(topic: Topic, df: DataFrame, *extra_columns: str) -> DataFrame:
    """Encode each typed row as a topic record, passing through ``extra_columns``.

    Rows with a null key and predictions without a finite value are dropped.
    """
    if topic == PREDICTIONS:
        df = df.filter(all_not_null("trip_id", "model", finite("prediction")))
        key = prediction_key()
        features = when(isnotnull("features"), struct(*logged_features()))
        value = to_json_bytes(features.alias("features"), "prediction")
    else:
        df = df.filter(isnotnull("trip_id"))
        key = col("trip_id")
        value = to_json_bytes(
            *(to_json_value(df, f.column).alias(f.path) for f in FIELDS[topic])
        )
    return df.select(
        key.cast("binary").alias("record_key"),
        value.alias("record_value"),
        *ARRIVAL,
        *extra_columns
    )


def as_text(records: DataFrame) -> DataFrame:
    """Cast record keys and values to strings."""
    return records.withColumns(
        {c: col(c).cast("string") for c in ("record_key", "record_value")}
    )


def partition_for_key(
    key: Column | str, num_partitions: int = TOPIC_PARTITIONS
) -> Column:
    return pmod(xxhash64(key), lit(num_partitions)).cast("int")


def get_end_offsets(log: DataFrame) -> list[int]:
    """Return the next available offset of each partition used by :func:`assign_offsets`."""
    end_offsets = [
        F.max(when(col("partition_no") == partition, col("record_offset") + 1))
        for partition in range(TOPIC_PARTITIONS)
    ]
    return list(log.agg(*map(zeroifnull, end_offsets)).first())


def assign_offsets(
    df: DataFrame,
    end_offsets: list[int],
    scratch: Location,
    fan_out: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Assign ``partition_no`` by trip, and offsets from ``end_offsets`` in trip and model order.

    If ``fan_out`` is given, ``df`` holds trips, and the callback replicates them per model and
    renumbers the named column. It runs after the sort, so sort size is independent of model count.
    """
    partitioned = df.withColumn("partition_no", partition_for_key("trip_id"))
    sort_keys = ["trip_id", "model"] if fan_out is None else ["trip_id"]
    numbered = number_rows(
        partitioned, ["partition_no"], sort_keys, "record_offset", scratch
    )
    if fan_out is not None:
        numbered = fan_out(numbered, "record_offset")
    base_offset = lit(end_offsets)[col("partition_no")]
    return numbered.withColumn("record_offset", base_offset + col("record_offset"))
