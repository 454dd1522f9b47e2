"""Table names and explicit schemas. The library never relies on schema inference."""

from typing import NamedTuple

# The six input features, in the order that every model expects.
FEATURE_TYPES = {
    "passenger_count": "int",
    "is_weekend": "boolean",
    "l1_distance": "double",
    "avg_speed_by_hour": "double",
    "hour_cos": "double",
    "hour_sin": "double",
}
FEATURES = tuple(FEATURE_TYPES)
FEATURE_COLUMNS = ", ".join(
    f"{name} {data_type}" for name, data_type in FEATURE_TYPES.items()
)

# Record metadata assigned by the message bus. Sorting by these columns gives the arrival order.
ARRIVAL = ("received_at", "partition_no", "record_offset")
ARRIVAL_COLUMNS = "received_at timestamp_ntz, partition_no int, record_offset bigint"
RECORD_ID = ("partition_no", "record_offset")

COORDINATES = (
    "pick_up_longitude",
    "pick_up_latitude",
    "drop_off_longitude",
    "drop_off_latitude",
)

TOPIC_RECORD_SCHEMA = f"record_key binary, record_value binary, {ARRIVAL_COLUMNS}"
REJECTED_RECORD_SCHEMA = f"topic string, {TOPIC_RECORD_SCHEMA}, reason string"

TABLE_SCHEMAS = {
    "pick_up_topic": TOPIC_RECORD_SCHEMA,
    "drop_off_topic": TOPIC_RECORD_SCHEMA,
    "prediction_topic": TOPIC_RECORD_SCHEMA,
    "pick_ups": (
        "trip_id string, pick_up_at timestamp_ntz, passenger_count int, "
        "pick_up_longitude double, pick_up_latitude double, "
        f"drop_off_longitude double, drop_off_latitude double, {ARRIVAL_COLUMNS}"
    ),
    "drop_offs": f"trip_id string, drop_off_at timestamp_ntz, {ARRIVAL_COLUMNS}",
    "predictions": (
        f"trip_id string, model string, features struct<{FEATURE_COLUMNS}>, "
        f"prediction double, {ARRIVAL_COLUMNS}"
    ),
    "trips": (
        "trip_no bigint, vendor_id string, pickup_datetime timestamp_ntz, passenger_count int, "
        "pickup_longitude double, pickup_latitude double, "
        "dropoff_longitude double, dropoff_latitude double, dispatch_note string, trip_duration int"
    ),
    "model_store": "model string, model_version bigint, updated_at timestamp_ntz, payload string",
}


class Topic(NamedTuple):
    """A message bus topic and the tables that store its raw and decoded records."""

    name: str
    raw_table: str
    typed_table: str


PICK_UPS = Topic("pick-ups", "pick_up_topic", "pick_ups")
DROP_OFFS = Topic("drop-offs", "drop_off_topic", "drop_offs")
PREDICTIONS = Topic("predictions", "prediction_topic", "predictions")
TOPICS = (PICK_UPS, DROP_OFFS, PREDICTIONS)
RAW_TABLES = tuple(topic.raw_table for topic in TOPICS)
TYPED_TABLES = tuple(topic.typed_table for topic in TOPICS)
TOPIC_PARTITIONS = 3

# Default models for a new deployment.
LINEAR_REGRESSION = "linear-regression"
DECISION_TREE = "decision-tree"
NEAREST_NEIGHBORS = "nearest-neighbors"
