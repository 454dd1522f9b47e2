"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules.

The reference queries favour readability over scalability and share no code with the Spark jobs
that they validate.
"""

FEATURE_LIST = (
    "passenger_count, is_weekend, l1_distance, avg_speed_by_hour, hour_cos, hour_sin"
)
FEATURE_NAMES = FEATURE_LIST.split(", ")
FEATURES_AS_DOUBLES = ", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURE_NAMES)
FEATURE_VECTOR = f"[{', '.join(f'{name}::DOUBLE' for name in FEATURE_NAMES)}]"
ARRIVAL = "received_at, partition_no, record_offset"


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def seconds(start: str, end: str) -> str:
    return f"(date_diff('microsecond', {start}, {end}) / 1e6)"


def _first_records_sql(table: str, *keys: str) -> str:
    return f"""
        SELECT * FROM {table} WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
        QUALIFY row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY {ARRIVAL}) = 1"""


def build_trip_ctes(pick_ups: str, drop_offs: str, predictions: str) -> str:
    """Build CTEs that keep each typed log's first record per key and derive trips and samples."""
    distance_expr = "abs(pick_up_longitude - drop_off_longitude) + abs(pick_up_latitude - drop_off_latitude)"
    feature_exprs = ", ".join(
        f"{finite(f'features.{name}')} AS {name}" for name in FEATURE_NAMES[2:]
    )
    return f"""
    departures AS (
        SELECT trip_id, pick_up_at, passenger_count, {ARRIVAL},
            hour(pick_up_at)::INT AS pick_up_hour,
            isodow(pick_up_at) >= 6 AS is_weekend,
            {finite(distance_expr)} AS l1_distance,
            cos(2 * 3.1415::DOUBLE * pick_up_hour / 24) AS hour_cos,
            sin(2 * 3.1415::DOUBLE * pick_up_hour / 24) AS hour_sin
        FROM ({_first_records_sql(pick_ups, "trip_id")})
    ),
    arrivals AS ({_first_records_sql(drop_offs, "trip_id")}),
    logged AS (
        SELECT trip_id, model, {ARRIVAL}, {finite("prediction")} AS prediction,
            features.passenger_count, features.is_weekend, {feature_exprs}
        FROM ({_first_records_sql(predictions, "trip_id", "model")})
    ),
    rides AS (
        SELECT departures.*, drop_off_at, arrivals.received_at AS arrived_at,
            {seconds("pick_up_at", "drop_off_at")} AS duration,
            l1_distance / nullif(duration, 0) AS speed
        FROM departures LEFT JOIN arrivals USING (trip_id)
    ),
    queue AS (
        SELECT logged.*, pick_up_at, drop_off_at,
            departures.received_at AS departed_at, arrivals.received_at AS arrived_at,
            greatest(logged.received_at, departed_at, arrived_at) AS labelled_at,
            {seconds("pick_up_at", "drop_off_at")} AS duration,
            abs(prediction - duration) AS absolute_error
        FROM logged JOIN arrivals USING (trip_id) LEFT JOIN departures USING (trip_id)
    ),
    errors AS (SELECT * FROM queue WHERE absolute_error IS NOT NULL),
    lessons AS (
        SELECT * FROM queue WHERE duration IS NOT NULL AND list_count({FEATURE_VECTOR}) = 6
    ),
    operations AS (
        SELECT avg({seconds("received_at", "latest")}) AS prediction_lag,
            count(drop_off_at) AS trips_completed,
            count(*) FILTER (drop_off_at IS NULL) AS trips_in_progress
        FROM rides LEFT JOIN (
            SELECT trip_id, max(received_at) AS latest FROM {predictions} GROUP BY trip_id
        ) USING (trip_id)
    )"""


TRIP_CTES = build_trip_ctes("pick_ups", "drop_offs", "predictions")

_TYPE_PATTERNS = {
    "TIMESTAMP": r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    "INT": r"-?\d+",
    "DOUBLE": r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?",
}


def _read(path: str, data_type: str) -> str:
    text_expr = f"(doc ->> '$.{path}')"
    if data_type not in _TYPE_PATTERNS:
        value_expr = f"{text_expr} = 'true'" if data_type == "BOOLEAN" else "true"
        return f"CASE WHEN json_type(doc, '$.{path}') = '{data_type}' THEN {value_expr} END"
    value_expr = finite(f"try_cast({text_expr} AS {data_type})")
    return f"CASE WHEN regexp_full_match({text_expr}, '{_TYPE_PATTERNS[data_type]}') THEN {value_expr} END"


def _validate_records_sql(topic: str, **fields: tuple[str, str]) -> str:
    select_exprs = ", ".join(
        f"{_read(*spec)} AS {name}" for name, spec in fields.items()
    )
    bad_field_condition = " OR ".join(
        f"({name} IS NULL AND (doc ->> '$.{path}') IS NOT NULL)"
        for name, (path, _) in fields.items()
    )
    return f"""
        SELECT *, {select_exprs},
            CASE WHEN key IS NULL THEN 'bad_key' WHEN doc IS NULL THEN 'bad_json'
                WHEN {bad_field_condition} THEN 'bad_field' END AS reason
        FROM records WHERE topic = '{topic}'"""


_PICK_UP_RECORDS = _validate_records_sql(
    "pick-ups",
    pick_up_at=("pickup_datetime", "TIMESTAMP"),
    passenger_count=("passenger_count", "INT"),
    pick_up_longitude=("pickup_longitude", "DOUBLE"),
    pick_up_latitude=("pickup_latitude", "DOUBLE"),
    drop_off_longitude=("dropoff_longitude", "DOUBLE"),
    drop_off_latitude=("dropoff_latitude", "DOUBLE"),
)
_DROP_OFF_RECORDS = _validate_records_sql(
    "drop-offs", drop_off_at=("drop_off_datetime", "TIMESTAMP")
)
_PREDICTION_RECORDS = _validate_records_sql(
    "predictions",
    has_features=("features", "OBJECT"),
    passenger_count=("features.passenger_count", "INT"),
    is_weekend=("features.is_weekend", "BOOLEAN"),
    **{name: (f"features.{name}", "DOUBLE") for name in FEATURE_NAMES[2:]},
    prediction=("prediction", "DOUBLE"),
)

# DuckDB's JSON parser accepts NaN, infinities and trailing commas, so reject them outside strings.
RECORD_CTES = rf"""
    records AS (
        SELECT *, try(decode(record_key)) AS key, try(decode(record_value)) AS body,
            CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{') AND NOT regexp_matches(
                regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}}]'
            ) THEN body END AS doc
        FROM (
            SELECT 'pick-ups' AS topic, * FROM pick_up_topic
            UNION ALL SELECT 'drop-offs', * FROM drop_off_topic
            UNION ALL SELECT 'predictions', * FROM prediction_topic
        )
    ),
    pick_up_records AS ({_PICK_UP_RECORDS}),
    drop_off_records AS ({_DROP_OFF_RECORDS}),
    prediction_records AS ({_PREDICTION_RECORDS}),
    valid_pick_ups AS (
        SELECT key AS trip_id, pick_up_at, passenger_count, pick_up_longitude, pick_up_latitude,
            drop_off_longitude, drop_off_latitude, {ARRIVAL}
        FROM pick_up_records WHERE reason IS NULL
    ),
    valid_drop_offs AS (
        SELECT key AS trip_id, drop_off_at, {ARRIVAL} FROM drop_off_records WHERE reason IS NULL
    ),
    valid_predictions AS (
        SELECT split_part(key, '#', 1) AS trip_id, split_part(key, '#', 2) AS model,
            CASE WHEN has_features THEN struct_pack({FEATURE_LIST}) END AS features, prediction, {ARRIVAL}
        FROM prediction_records WHERE reason IS NULL
    )"""

DECODED_TRIP_CTES = ", ".join(
    [
        RECORD_CTES,
        build_trip_ctes("valid_pick_ups", "valid_drop_offs", "valid_predictions"),
    ]
)

VERSION_CTES = """
    uploads AS (
        SELECT DISTINCT *, (CASE WHEN json_valid(payload) THEN payload END) ->> 'kind' AS kind
        FROM model_store
    ),
    usable AS (SELECT * FROM uploads WHERE kind IN ('linear', 'tree', 'neighbors')),
    newest AS (
        SELECT * FROM usable
        QUALIFY row_number() OVER (PARTITION BY model ORDER BY model_version DESC) = 1
    )"""

# Requires an ``asked`` CTE (trip_id, model, model_version and the six features); defines ``scored``.
SCORING_CTES = f"""
    parsed AS (
        SELECT model, model_version, kind, unnest(from_json(payload, '{{
            "mean": ["DOUBLE"], "sd": ["DOUBLE"], "weights": ["DOUBLE"], "intercept": "DOUBLE",
            "k": "INT", "points": [["DOUBLE"]], "durations": ["DOUBLE"],
            "nodes": [{{"feature": "INT", "threshold": "DOUBLE", "left": "INT", "right": "INT",
                "value": "DOUBLE"}}]
        }}'))
        FROM usable
    ),
    inputs AS (
        SELECT trip_id, model, model_version, kind, weights, intercept, k,
            len(points) AS point_count,
            list_transform({FEATURE_VECTOR}, lambda x, i:
                coalesce(({finite("x")} - mean[i]) / coalesce(nullif(sd[i], 0), 1), 0)) AS z
        FROM asked JOIN parsed USING (model, model_version)
        WHERE len(mean) = 6 AND len(sd) = 6
    ),
    tree_nodes AS (
        SELECT model, model_version, generate_subscripts(nodes, 1) - 1 AS spot,
            unnest(nodes) AS node
        FROM parsed
    ),
    descent AS (
        SELECT trip_id, model, model_version, z, 0 AS spot FROM inputs WHERE kind = 'tree'
        UNION ALL
        SELECT trip_id, model, model_version, z,
            CASE WHEN z[node.feature + 1] <= node.threshold THEN node."left" ELSE node."right" END
        FROM descent JOIN tree_nodes USING (model, model_version, spot)
        WHERE node.feature IS NOT NULL
    ),
    stored_points AS (
        SELECT model, model_version, generate_subscripts(points, 1) AS spot,
            unnest(points) AS point, unnest(durations) AS label
        FROM parsed
    ),
    closest AS (
        SELECT trip_id, model, model_version, label
        FROM inputs LEFT JOIN stored_points USING (model, model_version)
        WHERE kind = 'neighbors' AND point_count IS NOT NULL
        QUALIFY k >= row_number() OVER (
            PARTITION BY trip_id, model ORDER BY round(list_distance(z, point), 9), spot)
    ),
    scored AS (
        SELECT trip_id, model, model_version, greatest(estimate, 0) AS prediction
        FROM (
            SELECT trip_id, model, model_version,
                intercept + list_dot_product(weights, z) AS estimate
            FROM inputs WHERE kind = 'linear'
            UNION ALL
            SELECT trip_id, model, model_version, node.value
            FROM descent JOIN tree_nodes USING (model, model_version, spot)
            UNION ALL
            SELECT trip_id, model, model_version, coalesce(avg(label), 0) FROM closest GROUP BY ALL
        )
        WHERE estimate IS NOT NULL
    )"""
