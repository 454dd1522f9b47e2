"""Builders for small test tables. All trips, models and corrupted records are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripcast.schemas import FEATURES
from tripcast.session import create_local_dataframe

# The Saturday before daylight saving time starts in New York (Sunday at 02:00).
START = datetime(2025, 3, 8)
MODELS = ["linear-regression", "decision-tree", "nearest-neighbors"]

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_NUMBER = pa.float64()
_ARRIVAL_FIELDS = {
    "received_at": _TIME,
    "partition_no": pa.int32(),
    "record_offset": pa.int64(),
}
_RECORD_FIELDS = {
    "record_key": pa.binary(),
    "record_value": pa.binary(),
    **_ARRIVAL_FIELDS,
}
_FEATURES_TYPE = pa.struct(zip(FEATURES, [pa.int32(), pa.bool_(), *[_NUMBER] * 4]))
_COORDINATE_COLUMNS = [
    "pick_up_longitude",
    "pick_up_latitude",
    "drop_off_longitude",
    "drop_off_latitude",
]
_WIRE_COORDINATE_FIELDS = [
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
]
TABLE_SCHEMAS = {
    "pick_up_topic": _RECORD_FIELDS,
    "drop_off_topic": _RECORD_FIELDS,
    "prediction_topic": _RECORD_FIELDS,
    "pick_ups": {
        "trip_id": _TEXT,
        "pick_up_at": _TIME,
        "passenger_count": pa.int32(),
        **dict.fromkeys(_COORDINATE_COLUMNS, _NUMBER),
        **_ARRIVAL_FIELDS,
    },
    "drop_offs": {"trip_id": _TEXT, "drop_off_at": _TIME, **_ARRIVAL_FIELDS},
    "predictions": {
        "trip_id": _TEXT,
        "model": _TEXT,
        "features": _FEATURES_TYPE,
        "prediction": _NUMBER,
        **_ARRIVAL_FIELDS,
    },
    "trips": {
        "trip_no": pa.int64(),
        "vendor_id": _TEXT,
        "pickup_datetime": _TIME,
        "passenger_count": pa.int32(),
        **dict.fromkeys(_WIRE_COORDINATE_FIELDS, _NUMBER),
        "dispatch_note": _TEXT,
        "trip_duration": pa.int32(),
    },
    "model_store": {
        "model": _TEXT,
        "model_version": pa.int64(),
        "updated_at": _TIME,
        "payload": _TEXT,
    },
}


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def append_parquet_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table atomically, so a running stream can safely read it."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table])),
        table_dir / f"_{filename}",
    )
    (table_dir / f"_{filename}").rename(table_dir / filename)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to `data_dir` and return its path. Unspecified tables are written empty."""
    for table in TABLE_SCHEMAS:
        append_parquet_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def as_log(rows: list[dict], first_offset: int = 0) -> list[dict]:
    """Assign consecutive offsets in partition 0 to the rows."""
    rows_with_offsets = enumerate(rows, first_offset)
    return [
        {"partition_no": 0, "record_offset": offset, **row}
        for offset, row in rows_with_offsets
    ]


def make_pick_up(trip_id, minute, received=None, distance=0.05, passengers=1) -> dict:
    return {
        "trip_id": trip_id,
        "pick_up_at": None if minute is None else at(minute),
        "passenger_count": passengers,
        **dict(zip(_COORDINATE_COLUMNS, [0.0, 40.0, distance, 40.0])),
        "received_at": at(minute if received is None else received),
    }


def make_drop_off(trip_id, minute, received=None) -> dict:
    return {
        "trip_id": trip_id,
        "drop_off_at": None if minute is None else at(minute),
        "received_at": at(minute if received is None else received),
    }


def prediction(
    trip_id, model, received, value=600.0, features=(1, False, 0.05, 0.0, 1.0, 0.0)
):
    return {
        "trip_id": trip_id,
        "model": model,
        "features": features and dict(zip(FEATURES, features)),
        "prediction": value,
        "received_at": at(received),
    }


def as_record(row: dict) -> dict:
    """Serialize a typed row as a producer would. NaN is written unquoted, producing invalid JSON."""
    key = row["trip_id"]
    if "model" in row:
        key = key if None in (key, row["model"]) else f"{key}#{row['model']}"
        value = {"features": row["features"], "prediction": row["prediction"]}
    elif "drop_off_at" in row:
        value = {"drop_off_datetime": row["drop_off_at"]}
    else:
        value = {
            "pickup_datetime": row["pick_up_at"],
            "passenger_count": row["passenger_count"],
        }
        value |= {
            field: row[column]
            for field, column in zip(_WIRE_COORDINATE_FIELDS, _COORDINATE_COLUMNS)
        }
    return {
        "record_key": None if key is None else key.encode(),
        "record_value": json.dumps(value, default=datetime.isoformat).encode(),
        **{name: row[name] for name in _ARRIVAL_FIELDS},
    }


def create_samples_df(spark, x, y):
    """Create a DataFrame from feature matrix `x` and labels `y`."""
    columns = ", ".join(f"{name} double" for name in (*FEATURES, "duration"))
    rows = [
        (str(index), *row, label)
        for index, (row, label) in enumerate(zip(x.tolist(), y))
    ]
    return create_local_dataframe(spark, rows, f"trip_id string, {columns}")


def payload(kind: str, **fields) -> str:
    scaler = {
        "mean": [1.5, 0.3, 0.05, 0.0, 0.0, 0.0],
        "sd": [1.0, 0.5, 0.03, 0.0, 0.7, 0.7],
    }
    return json.dumps({"kind": kind, **scaler, **fields})


def make_model_upload(
    model: str, version: int, minute: float, payload_json: str | None
) -> dict:
    return {
        "model": model,
        "model_version": version,
        "updated_at": at(minute),
        "payload": payload_json,
    }


def _generate_edge_case_uploads(rng: random.Random) -> list[dict]:
    def make_linear_payload(intercept):
        return payload(
            "linear", weights=[5, -40, 700, 1e5, -30, 10], intercept=intercept
        )

    def make_knn_payload(count):
        points = [
            [rng.choice([-1.0, 0.0, 1.0]) for _ in FEATURES] for _ in range(count)
        ]
        durations = list(range(-9, 2 * count - 9))
        return payload("neighbors", k=5, points=points * 2, durations=durations)

    nodes = [
        {"feature": 2, "threshold": 0.0, "left": 2, "right": 1},
        {"value": 1500.0},
        {"feature": 0, "threshold": -0.5, "left": 3, "right": 4},
        {"value": -20.0},
        {"value": 400.0},
    ]
    rows = [
        make_model_upload(MODELS[0], 0, 60, make_linear_payload(0)),
        make_model_upload(MODELS[0], 2, 600, make_linear_payload(500)),
        make_model_upload(MODELS[0], 1, 900, make_linear_payload(900)),
        make_model_upload(MODELS[0], 3, 1530, make_linear_payload(300)),
        make_model_upload(MODELS[0], 4, 1530, make_linear_payload(700)),
        make_model_upload(MODELS[0], 5, 2000, make_linear_payload(100)[:-9]),
        make_model_upload(MODELS[1], 0, 0, payload("tree", nodes=[{"value": 0.0}])),
        make_model_upload(MODELS[1], 1, 700, payload("tree")),
        make_model_upload(MODELS[1], 2, 1400, payload("tree", nodes=nodes)),
        make_model_upload(MODELS[1], 3, 1500, None),
        make_model_upload(MODELS[1], 4, 1600, payload("Tree", nodes=nodes)),
        make_model_upload(MODELS[2], 0, 0, make_knn_payload(0)),
        make_model_upload(MODELS[2], 1, 800, make_knn_payload(1)),
        make_model_upload(MODELS[2], 2, 1600, make_knn_payload(40)),
        make_model_upload("", 0, 0, payload("linear", intercept=1.0)),
        make_model_upload("never-usable", 7, 3000, "[]"),
    ]
    return rows + rows[3:6]


def _simulate_delivery(
    rows: list[dict], rng: random.Random, first_offset: int = 0
) -> list[dict]:
    """Assign rows to partitions with offset gaps, add a few duplicates, and randomize the order."""
    offsets = [first_offset] * 3
    delivered = []
    for row in rng.sample(rows, len(rows)):
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 30 + [2, 5]) + 40_000 * (
            len(delivered) == 99
        )
        delivered.append(
            {**row, "partition_no": partition, "record_offset": offsets[partition]}
        )
    delivered += rng.sample(delivered, 8)
    return rng.sample(delivered, len(delivered))


def write_edge_case_dataset(data_dir: Path, seed: int = 1) -> str:
    """Write all tables with far more ties, nulls, duplicates and late records than real data."""
    rng = random.Random(seed)

    def maybe_replace(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    def sample_arrival(minute):
        return minute + maybe_replace(0, 0.5, 30, 90, 120, 3000, -30)

    edge_case_ids = [
        None,
        None,
        "",
        " 7",
        "7 ",
        "a",
        "A",
        "é",
        "😀",
        "￮",
        "x" * 300,
        "with#mark",
    ]
    pick_ups, drop_offs, predictions = [], [], []
    for trip_id in edge_case_ids + [str(trip_no) for trip_no in range(150)]:
        minute = 1440 * rng.choice([0, 1, 2, 3, 5, 9]) + 30 * rng.randrange(9)
        distance = rng.randrange(1, 6) / 50
        passengers = rng.choice([1, 1, 2])
        angle = 2 * 3.1415 * at(minute).hour / 24
        is_weekend = at(minute).weekday() > 4
        base_features = [
            passengers,
            is_weekend,
            distance,
            0.1,
            math.cos(angle),
            math.sin(angle),
        ]
        for _ in range(maybe_replace(1, 0, 2, 3)):
            attributes = (
                maybe_replace(distance, None, math.nan, math.inf, 0.0),
                maybe_replace(passengers, None, 0),
            )
            start = maybe_replace(minute, None, minute + 1)
            pick_ups.append(
                make_pick_up(trip_id, start, sample_arrival(minute), *attributes)
            )
        for _ in range(maybe_replace(1, 0, 0, 2)):
            base_duration = distance * 300 + rng.randrange(3)
            end = minute + maybe_replace(base_duration, 0, -30, 30, 120, 0.123456, 900)
            drop_offs.append(
                make_drop_off(
                    trip_id, maybe_replace(end, None, end), sample_arrival(end)
                )
            )
        for model in maybe_replace(
            MODELS, [], [], MODELS[:1], [*MODELS, "", None, "Decision-Tree"]
        ):
            for _ in range(maybe_replace(1, 2)):
                value = maybe_replace(
                    60.0 * rng.randrange(5, 30), None, math.nan, -math.inf, 1e7
                )
                features = maybe_replace(
                    base_features,
                    None,
                    [None, *base_features[1:]],
                    [*base_features[:5], math.nan],
                )
                predictions.append(
                    prediction(trip_id, model, sample_arrival(minute), value, features)
                )
    predictions += [
        prediction("probe", MODELS[0], 50 * (index // 2)) for index in range(250)
    ]

    tables = {"model_store": _generate_edge_case_uploads(rng)}
    corrupt_values = [
        None,
        b"",
        b'{"prediction": 1',
        b"[]",
        b"null",
        b'{"note": "\xe9"}',
        b"{} {}",
    ]
    for raw_table, typed_table, rows in [
        ("pick_up_topic", "pick_ups", pick_ups),
        ("drop_off_topic", "drop_offs", drop_offs),
        ("prediction_topic", "predictions", predictions),
    ]:
        tables[typed_table] = _simulate_delivery(rows, rng)
        tables[raw_table] = [
            as_record(row) for row in _simulate_delivery(rows, rng, first_offset=20)
        ]
        for offset, value in enumerate(corrupt_values):
            corrupt_record = {
                "record_key": rng.choice([b"1", b"\xff1"]),
                "record_value": value,
            }
            arrival = {
                "received_at": at(offset),
                "partition_no": 5,
                "record_offset": offset,
            }
            tables[raw_table] += [corrupt_record | arrival] * (1 + offset % 2)

    subsecond_deltas = timedelta(), timedelta(microseconds=2500)
    tables["trips"] = [
        {
            "trip_no": trip_no,
            "vendor_id": maybe_replace("1", None),
            "pickup_datetime": row["pick_up_at"]
            and row["pick_up_at"] + maybe_replace(*subsecond_deltas),
            "passenger_count": row["passenger_count"],
            **{
                field: row[column]
                for field, column in zip(_WIRE_COORDINATE_FIELDS, _COORDINATE_COLUMNS)
            },
            "dispatch_note": maybe_replace(None, "", 'say "hi"\n\\ 🚕'),
            "trip_duration": maybe_replace(1800, None, 0, -1800, 777),
        }
        for trip_no, row in zip([-12, 2**40, *range(0, 2000, 3)], pick_ups)
    ]
    return write_tables(data_dir, **tables)
