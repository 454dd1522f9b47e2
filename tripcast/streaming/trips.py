"""Stateful trip tracking across the event logs, with all state in Spark's state store.

The jobs have two requirements that Spark's streaming joins and ``dropDuplicates`` cannot meet:
deduplication within a micro-batch must be deterministic, and hot keys must be pre-aggregated
before the shuffle. Aggregations in update mode provide both. Every record is tagged with its
micro-batch timestamp, which Spark stores in the checkpoint and reuses on a retry. This identifies
which parts of an updated row are new, so each event can be emitted exactly once.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    current_timestamp,
    exists,
    explode,
    greatest,
    isnotnull,
    posexplode,
    sort_array,
    struct,
    when,
)

from tripcast.functions.columns import all_not_null, as_column
from tripcast.functions.features import logged_features
from tripcast.functions.times import seconds_between
from tripcast.operators.decoding import decode
from tripcast.operators.labels import absolute_error, predicted_value
from tripcast.operators.records import union_by_name
from tripcast.schemas import ARRIVAL, TOPICS, TYPED_TABLES
from tripcast.sources.tables import TripLogs

TRIP_KEY = ("trip_id",)


def get_typed_logs(inputs: Mapping[str, DataFrame]) -> TripLogs:
    return TripLogs(*(inputs[table] for table in TYPED_TABLES))


def get_decoded_logs(inputs: Mapping[str, DataFrame]) -> TripLogs:
    """Decode the valid records of the three raw topics, or reuse the typed tables in ``inputs``."""
    if inputs.keys() >= set(TYPED_TABLES):
        return get_typed_logs(inputs)
    return TripLogs(*(decode(topic, inputs[topic.raw_table]) for topic in TOPICS))


def batch_timestamp() -> Column:
    return current_timestamp().alias("batch")


def arrival_ordered_record(*columns: Column | str) -> Column:
    """Build a struct ordered by batch, then arrival, so later batches never change the minimum."""
    return struct(batch_timestamp(), *ARRIVAL, *columns)


def broker_ordered_record(*columns: Column | str) -> Column:
    """Build a struct ordered by arrival at the broker, regardless of read order."""
    return struct(*ARRIVAL, batch_timestamp(), *columns)


def any_new(*records: Column | str) -> Column:
    """True if at least one of the records arrived in the current batch."""
    return batch_timestamp().isin(*(as_column(record)["batch"] for record in records))


def is_newly_complete(*records: Column | str) -> Column:
    """True if all records are non-null and at least one arrived in the current batch."""
    return all_not_null(*records) & any_new(*records)


def deduplicate_by_key(
    log: DataFrame, keys: Sequence[str], record: Column, name: str
) -> DataFrame:
    """Emit the minimum ``record`` for each non-null key, only in the batch where it arrives."""
    records = log.filter(all_not_null(*keys)).select(*keys, record.alias(name))
    return (
        records.groupBy(*keys)
        .agg(F.min(name).alias(name))
        .filter(is_newly_complete(name))
    )


def build_model_slots(models: Sequence[str], record: Column) -> dict[str, Column]:
    """Build one column per model, holding ``record`` for its predictions and null otherwise."""
    return {
        f"_slot_{n}": when(col("model") == name, record)
        for n, name in enumerate(models)
    }


def merge_model_slots(trips: DataFrame, slots: Collection[str]) -> DataFrame:
    """Merge the columns from :func:`build_model_slots` into the ``predictions`` array."""
    if not slots:
        return trips
    merged = concat(array_compact(array(*slots)), "predictions")
    return trips.withColumn("predictions", merged).drop(*slots)


def track_trip_updates(
    event_sources: Mapping[str, tuple[DataFrame, Column]],
    predictions: tuple[DataFrame, Column] | None = None,
    keys: Sequence[str] = TRIP_KEY,
    usual_models: Sequence[str] = (),
) -> DataFrame:
    """Return the accumulated state of each trip that has records in the current batch.

    ``event_sources`` maps an output column name to a log and a record whose minimum is retained.
    ``predictions`` adds an array column of the same name with each model's record. Any ``keys``
    besides ``trip_id`` split a trip into groups that are tracked separately.

    The first predictions of a few ``usual_models`` are aggregated directly in the trip's state
    row. Other models give the same result but cost an extra shuffle and one state row each.
    """
    streams = [
        log.filter(isnotnull("trip_id")).select(*keys, record.alias(name))
        for name, (log, record) in event_sources.items()
    ]
    aggregations = [F.min(name).alias(name) for name in event_sources]
    slots = {}
    if predictions is not None:
        log, record = predictions
        if slots := build_model_slots(usual_models, record):
            has_slot = col("model").isin(*usual_models)
            slot_predictions, log = log.filter(
                has_slot & isnotnull("trip_id")
            ), log.filter(~has_slot)
            streams.append(slot_predictions.withColumns(slots).select(*keys, *slots))
            aggregations += [F.min(slot).alias(slot) for slot in slots]
        # Deduplicate first so that redelivered predictions cannot grow the trip's array.
        streams.append(
            deduplicate_by_key(log, [*keys, "model"], record, "prediction").drop(
                "model"
            )
        )
        aggregations.append(collect_list("prediction").alias("predictions"))
    return merge_model_slots(
        union_by_name(streams).groupBy(*keys).agg(*aggregations), slots
    )


def first_per_model(predictions: Column) -> Column:
    """Keep each model's earliest prediction in an array that may contain superseded records."""

    def is_first(record: Column) -> Column:
        return ~exists(
            predictions, lambda other: (other.model == record.model) & (other < record)
        )

    return F.filter(predictions, is_first)


def with_retractions(updates: DataFrame) -> DataFrame:
    """Emit each trip update with ``sign`` 1 and retract the previous one with ``sign`` -1.

    ``revision`` must increase by one per update. The latest two revisions are then the highest
    even and the highest odd one, so state size per trip is constant regardless of update count.
    """
    update = struct("revision", *updates.drop("trip_id", "revision").columns)
    latest_even, latest_odd = (
        F.max(when(col("revision") % 2 == parity, update)) for parity in (0, 1)
    )
    return (
        updates.groupBy("trip_id")
        .agg(sort_array(array(latest_even, latest_odd), asc=False).alias("last_two"))
        .select("trip_id", posexplode("last_two").alias("age", "update"))
        .filter(isnotnull("update"))
        .select(
            "trip_id", when(col("age") == 0, 1).otherwise(-1).alias("sign"), "update.*"
        )
    )


def trip_duration() -> Column:
    return seconds_between("pick_up.pick_up_at", "drop_off.drop_off_at").alias(
        "duration"
    )


def track_prediction_updates(
    logs: TripLogs,
    *columns: Column | str,
    model: str | None = None,
    usual_models: Sequence[str] = (),
) -> DataFrame:
    """Return ``pick_up``, ``drop_off`` and the ``logged`` columns per updated trip and model.

    Tracking a single ``model`` saves one shuffle and one state store.
    """
    event_sources = {
        "pick_up": (logs.pick_ups, arrival_ordered_record("pick_up_at")),
        "drop_off": (logs.drop_offs, arrival_ordered_record("drop_off_at")),
    }
    record = arrival_ordered_record("model", *columns)
    if model is not None:
        trips = track_trip_updates(
            {**event_sources, "logged": (logs.predictions_of(model), record)}
        )
        return trips.filter(isnotnull("logged"))
    trips = track_trip_updates(
        event_sources, predictions=(logs.predictions, record), usual_models=usual_models
    )
    return trips.select(
        "trip_id", *event_sources, explode("predictions").alias("logged")
    )


def _filter_newly_labelled(updates: DataFrame, *columns: Column | str) -> DataFrame:
    records = ["pick_up", "drop_off", "logged"]
    labelled_at = greatest(*(f"{record}.received_at" for record in records)).alias(
        "labelled_at"
    )
    samples = updates.filter(is_newly_complete(*records)).select(
        "trip_id",
        "logged.model",
        *columns,
        "drop_off.drop_off_at",
        trip_duration(),
        labelled_at,
    )
    return samples.filter(isnotnull("duration"))


def build_labelled_samples(logs: TripLogs, model: str | None = None) -> DataFrame:
    """Emit each prediction's logged features and trip duration once, as soon as both are known."""
    updates = track_prediction_updates(logs, "features", model=model)
    return _filter_newly_labelled(updates, *logged_features("logged.features"))


def build_error_samples(logs: TripLogs) -> DataFrame:
    """Emit each prediction's ``absolute_error`` once, as soon as it can be computed."""
    samples = _filter_newly_labelled(
        track_prediction_updates(logs, predicted_value()), "logged.prediction"
    )
    return samples.filter(isnotnull("prediction")).select("*", absolute_error())
