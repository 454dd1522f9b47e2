"""The results of :mod:`.topics` in DuckDB SQL."""

from tripcast.plans.shared_sql import ARRIVAL, RECORD_CTES, seconds

DECODE_PICK_UPS = f"WITH {RECORD_CTES} SELECT * FROM valid_pick_ups"

DECODE_DROP_OFFS = f"WITH {RECORD_CTES} SELECT * FROM valid_drop_offs"

DECODE_PREDICTIONS = f"""
    WITH {RECORD_CTES}
    SELECT trip_id, model, unnest(features), prediction, {ARRIVAL} FROM valid_predictions"""

REJECTED_RECORDS = f"""
    WITH {RECORD_CTES}
    SELECT DISTINCT topic, partition_no, record_offset, received_at, reason,
        octet_length(record_value)::INT AS value_bytes
    FROM (
        FROM pick_up_records
        UNION ALL BY NAME FROM drop_off_records
        UNION ALL BY NAME FROM prediction_records
    )
    WHERE reason IS NOT NULL"""

TRIP_EVENT_LOG = """
    WITH indexed AS (SELECT *, rank() OVER (ORDER BY trip_no) - 1 AS trip_index FROM trips),
    moves AS (
        SELECT pickup_datetime AS event_at, 'pick_up' AS kind, 1 AS step, trip_no, trip_index
        FROM indexed
        UNION ALL
        SELECT pickup_datetime + to_seconds(trip_duration), 'drop_off', -1, trip_no, trip_index
        FROM indexed
    )
    SELECT row_number() OVER so_far - 1 AS seq, event_at, kind, trip_no, trip_index,
        (sum(step) OVER so_far)::BIGINT AS trips_in_progress
    FROM moves WHERE event_at IS NOT NULL
    WINDOW so_far AS (ORDER BY event_at, trip_no, step DESC)"""

PAYLOAD_SCHEMA = f"""
    WITH {RECORD_CTES},
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM records),
    top_level AS (
        SELECT row_no, topic, received_at, member.key AS field_path, member.type, member.value
        FROM numbered, json_each(doc) AS member
        QUALIFY member.id = max(member.id) OVER (PARTITION BY row_no, member.key)
    ),
    members AS (
        SELECT row_no, topic, received_at, field_path, type FROM top_level
        UNION ALL
        SELECT row_no, topic, received_at, field_path || '.' || member.key, member.type
        FROM top_level, json_each(top_level.value) AS member WHERE top_level.type = 'OBJECT'
        QUALIFY member.id = max(member.id) OVER (PARTITION BY row_no, field_path, member.key)
    )
    SELECT topic, field_path,
        CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
        count(DISTINCT row_no) AS row_count,
        min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
    FROM members GROUP BY ALL"""

RESENT_KEYS = f"""
    WITH {RECORD_CTES},
    sendings AS (
        SELECT *, lag(received_at) OVER (PARTITION BY topic, key ORDER BY received_at) AS previous
        FROM (SELECT DISTINCT topic, key, record_value, {ARRIVAL} FROM records)
        WHERE key IS NOT NULL
    )
    SELECT topic, key AS record_key, count(*) AS record_count,
        count(DISTINCT [record_value]) AS distinct_values,
        min(received_at) AS first_received_at, max(received_at) AS last_received_at,
        max({seconds("previous", "received_at")}) AS longest_gap
    FROM sendings GROUP BY topic, key HAVING count(*) > 1"""

_TYPED_ROWS_CTE = f"""
    typed_rows AS (
        SELECT 'pick-ups' AS topic, trip_id, {ARRIVAL} FROM pick_ups
        UNION ALL SELECT 'drop-offs', trip_id, {ARRIVAL} FROM drop_offs
        UNION ALL SELECT 'predictions', trip_id, {ARRIVAL} FROM predictions
    )"""

MISSING_OFFSETS = f"""
    WITH {_TYPED_ROWS_CTE}
    SELECT *, last_missing - first_missing + 1 AS missing_count
    FROM (
        SELECT topic, partition_no, record_offset + 1 AS first_missing,
            lead(record_offset) OVER (PARTITION BY topic, partition_no ORDER BY record_offset) - 1
                AS last_missing
        FROM typed_rows
    )
    WHERE first_missing <= last_missing"""

TRIP_RECONCILIATION = f"""
    WITH {_TYPED_ROWS_CTE}
    SELECT *, count(*) AS trip_count
    FROM (
        SELECT min(received_at)::DATE AS first_seen_date,
            bool_or(topic = 'pick-ups') AS has_pick_up,
            bool_or(topic = 'drop-offs') AS has_drop_off,
            bool_or(topic = 'predictions') AS has_prediction
        FROM typed_rows WHERE trip_id IS NOT NULL GROUP BY trip_id
    )
    GROUP BY ALL"""

# Every group's values, of which the query estimates the quantiles.
SORTED_ARRIVAL_DELAYS = f"""
    SELECT topic, received_at::DATE AS received_date,
        list_sort(list({seconds("event_at", "received_at")})) AS sorted_values
    FROM (
        SELECT 'pick-ups' AS topic, pick_up_at AS event_at, received_at FROM pick_ups
        UNION ALL SELECT 'drop-offs', drop_off_at, received_at FROM drop_offs
    )
    WHERE event_at IS NOT NULL GROUP BY topic, received_date"""

COMPACT_LOGS = f"""
    WITH records AS (
        SELECT topic, trip_id, model, {ARRIVAL}, count(*) AS copies
        FROM (
            SELECT 'pick-ups' AS topic, * FROM pick_ups
            UNION ALL BY NAME SELECT 'drop-offs' AS topic, * FROM drop_offs
            UNION ALL BY NAME SELECT 'predictions' AS topic, * FROM predictions
        )
        GROUP BY ALL
    ),
    judged AS (
        SELECT *, 1 = row_number() OVER (PARTITION BY topic, trip_id, model ORDER BY {ARRIVAL})
            OR topic = 'predictions'
                AND 1 = row_number() OVER (PARTITION BY topic, trip_id ORDER BY ({ARRIVAL}) DESC)
            AS is_needed
        FROM records
    )
    SELECT topic, received_at::DATE AS received_date, sum(copies)::BIGINT AS rows_read,
        sum(copies - 1)::BIGINT AS repeats, count(*) - count(trip_id) AS keyless,
        count(trip_id) FILTER (NOT is_needed) AS superseded,
        count(trip_id) FILTER (is_needed) AS kept
    FROM judged GROUP BY ALL"""
