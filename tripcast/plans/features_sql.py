"""DuckDB SQL reference queries for :mod:`.features`."""

from tripcast.plans.shared_sql import (
    ARRIVAL,
    FEATURE_LIST,
    FEATURE_NAMES,
    FEATURES_AS_DOUBLES,
    TRIP_CTES,
    seconds,
)

FEATURES = f"""
    WITH {TRIP_CTES}
    SELECT trip_id, {FEATURE_LIST}
    FROM (
        SELECT *, coalesce(avg(speed) OVER (PARTITION BY pick_up_hour), 0) AS avg_speed_by_hour
        FROM rides ANTI JOIN predictions USING (trip_id)
    )"""

FEATURES_POINT_IN_TIME = f"""
    WITH {TRIP_CTES}
    SELECT trip_id, {FEATURE_LIST}, duration
    FROM (
        SELECT *, (
            SELECT coalesce(avg(past.speed), 0) FROM rides AS past
            WHERE past.pick_up_hour = rides.pick_up_hour
                AND past.pick_up_at < rides.pick_up_at AND past.drop_off_at < rides.pick_up_at
        ) AS avg_speed_by_hour
        FROM rides
    )"""

DEPARTURE_FEATURES = f"""
    WITH {TRIP_CTES}
    SELECT trip_id, passenger_count, is_weekend, l1_distance, hour_cos, hour_sin FROM departures"""

FIRST_SEEN_TRIPS = f"""
    WITH {TRIP_CTES} SELECT trip_id, pick_up_at, passenger_count, {ARRIVAL} FROM departures"""

INFERENCE_QUEUE = f"""
    WITH {TRIP_CTES}
    SELECT trip_id, pick_up_at, received_at,
        {seconds("received_at", "(SELECT max(received_at) FROM pick_ups)")} AS waiting_seconds
    FROM departures ANTI JOIN predictions USING (trip_id)"""

HOURLY_SPEED = f"""
    WITH {TRIP_CTES}
    SELECT pick_up_hour, count(*) AS trip_count, avg(speed) AS avg_speed_by_hour
    FROM rides WHERE speed IS NOT NULL GROUP BY pick_up_hour"""

COMPLETED_TRIPS = f"""
    WITH {TRIP_CTES}
    SELECT trip_id, pick_up_at, arrivals.drop_off_at, duration
    FROM arrivals LEFT JOIN rides USING (trip_id)"""

LEARNING_QUEUE = (
    f"WITH {TRIP_CTES} SELECT trip_id, model, {FEATURE_LIST}, duration FROM queue"
)

LEARNING_QUEUE_CHANGES = f"""
    WITH {TRIP_CTES},
    entries AS (SELECT *, greatest(received_at, arrived_at) AS entered_at FROM queue),
    corrected AS (SELECT * FROM entries WHERE departed_at > entered_at AND duration IS NOT NULL)
    SELECT trip_id, model, entered_at AS changed_at, 1 AS diff,
        CASE WHEN departed_at <= entered_at THEN duration END AS duration
    FROM entries
    UNION ALL SELECT trip_id, model, departed_at, -1, NULL FROM corrected
    UNION ALL SELECT trip_id, model, departed_at, 1, duration FROM corrected"""

_COMPARISONS = " UNION ALL ".join(
    f"""
    SELECT logged.received_at::DATE AS received_date, '{name}' AS feature,
        logged.{name}::DOUBLE AS shown, departures.{name}::DOUBLE AS expected
    FROM logged JOIN departures USING (trip_id)"""
    for name in FEATURE_NAMES
    if name != "avg_speed_by_hour"
)

LOGGED_FEATURE_SKEW = f"""
    WITH {TRIP_CTES}
    SELECT received_date, feature, count(*) AS compared,
        count(*) FILTER ((shown IS NULL) != (expected IS NULL) OR abs(shown - expected) > 1e-9)
            AS mismatched
    FROM ({_COMPARISONS}) GROUP BY ALL"""

FEATURE_DRIFT = f"""
    WITH firsts AS (
        SELECT received_at::DATE AS day, unnest(features) FROM predictions WHERE trip_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {ARRIVAL}) = 1
    ),
    readings AS (
        SELECT * FROM (SELECT day, {FEATURES_AS_DOUBLES} FROM firsts) UNPIVOT (x FOR feature IN ({FEATURE_LIST}))
        WHERE isfinite(x)
    ),
    sides AS (
        SELECT feature, day AS received_date, x, 1 AS today FROM readings
        UNION ALL SELECT feature, day + 1, x, 0 FROM readings
    ),
    shares AS (
        SELECT feature, received_date,
            (sum(today) OVER both_days)::BIGINT AS value_count,
            (sum(1 - today) OVER both_days)::BIGINT AS previous_count,
            sum(today) OVER up_to_x / value_count - sum(1 - today) OVER up_to_x / previous_count
                AS gap
        FROM sides
        WINDOW both_days AS (PARTITION BY feature, received_date),
            up_to_x AS (PARTITION BY feature, received_date ORDER BY x)
    )
    SELECT feature, received_date, value_count, previous_count, max(abs(gap)) AS drift
    FROM shares WHERE value_count > 0 AND previous_count > 0 GROUP BY ALL"""
