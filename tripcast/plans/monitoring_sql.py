"""DuckDB reference queries for the :mod:`.monitoring` jobs."""

from tripcast.plans.shared_sql import TRIP_CTES, seconds

MODEL_PERF = f"""
    WITH {TRIP_CTES}
    SELECT model, count(absolute_error) AS samples, avg(absolute_error) AS mean_absolute_error
    FROM queue GROUP BY model"""

MODEL_PERF_DELTA = f"""
    WITH {TRIP_CTES},
    snapshots AS (
        SELECT DISTINCT model, date_trunc('hour', drop_off_at) + INTERVAL 1 HOUR AS snapshot_at
        FROM errors
    ),
    history AS (
        SELECT model, snapshot_at, count(*) AS samples, avg(absolute_error) AS mean_absolute_error
        FROM snapshots JOIN errors USING (model) WHERE drop_off_at < snapshot_at GROUP BY ALL
    )
    SELECT *, mean_absolute_error
        - lag(mean_absolute_error) OVER (PARTITION BY model ORDER BY snapshot_at) AS delta
    FROM history"""

MODEL_PERF_REPORT = f"""
    WITH {TRIP_CTES},
    figures AS (
        SELECT report_date, model, avg(absolute_error) AS figure,
            figure - lag(figure) OVER (PARTITION BY model ORDER BY report_date) AS change
        FROM (SELECT DISTINCT drop_off_at::DATE AS report_date FROM errors)
        JOIN errors ON drop_off_at::DATE <= report_date
        GROUP BY report_date, model
    )
    SELECT report_date, model,
        (row_number() OVER (PARTITION BY report_date ORDER BY round(figure, 6), model))::INT
            AS standing,
        printf('%.2fs', figure) AS error_text,
        CASE WHEN abs(change) < 0.005 THEN '+0.00' ELSE printf('%+.2f', change) END AS delta_text
    FROM figures"""

ROLLING_MODEL_PERF = f"""
    WITH {TRIP_CTES}
    SELECT model, trip_id, row_number() OVER so_far AS sample_no, absolute_error,
        avg(absolute_error) OVER so_far AS running_error,
        avg(absolute_error) OVER (so_far ROWS 999 PRECEDING) AS recent_error
    FROM errors WINDOW so_far AS (PARTITION BY model ORDER BY drop_off_at, trip_id)"""

MODEL_PERF_BY_SEGMENT = f"""
    WITH {TRIP_CTES},
    segmented AS (
        SELECT model, absolute_error, prediction - duration AS excess,
            unnest(['all', 'hour', 'day_type', 'passengers']) AS dimension,
            unnest([
                'all',
                pick_up_hour::TEXT,
                if(departures.is_weekend, 'weekend', 'weekday'),
                coalesce(departures.passenger_count::TEXT, 'unknown')
            ]) AS segment
        FROM errors JOIN departures USING (trip_id)
    )
    SELECT model, dimension, segment, count(*) AS samples,
        avg(absolute_error) AS mean_absolute_error, avg(excess) AS bias
    FROM segmented GROUP BY ALL"""

WORST_PREDICTIONS = f"""
    WITH {TRIP_CTES}
    SELECT model, drop_off_at::DATE AS drop_off_date,
        (row_number() OVER (
            PARTITION BY model, drop_off_date ORDER BY absolute_error DESC, trip_id))::INT AS place,
        trip_id, prediction, duration, absolute_error
    FROM errors QUALIFY place <= 10"""

_SERVED_CTE = """
    served AS (
        SELECT trip_id, model, prediction, (
            SELECT avg(absolute_error) FROM errors AS past
            WHERE past.model = logged.model
                AND greatest(past.pick_up_at, past.drop_off_at) < departures.pick_up_at
        ) AS past_error
        FROM departures JOIN logged USING (trip_id)
        WHERE prediction IS NOT NULL
    ),
    choices AS (
        SELECT * FROM served WHERE past_error IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY round(past_error, 6), model) = 1
    )"""

BEST_MODEL_ASOF = f"""
    WITH {TRIP_CTES}, {_SERVED_CTE}
    SELECT trip_id, model, past_error, prediction
    FROM departures LEFT JOIN choices USING (trip_id) WHERE pick_up_at IS NOT NULL"""

SERVED_MODEL_PERF = f"""
    WITH {TRIP_CTES}, {_SERVED_CTE}
    SELECT errors.model, count(*) AS samples,
        count(*) FILTER (errors.model = choices.model) AS times_served,
        avg(absolute_error) AS own_error, avg(abs(choices.prediction - duration)) AS served_error
    FROM errors JOIN choices USING (trip_id) GROUP BY errors.model"""

MODEL_HEAD_TO_HEAD = f"""
    WITH {TRIP_CTES}
    SELECT a.model AS model_a, b.model AS model_b, count(*) AS shared_trips,
        count(*) FILTER (b.absolute_error - a.absolute_error > 1e-6) AS wins_a,
        count(*) FILTER (a.absolute_error - b.absolute_error > 1e-6) AS wins_b,
        shared_trips - wins_a - wins_b AS draws,
        avg(a.absolute_error) AS error_a, avg(b.absolute_error) AS error_b
    FROM errors AS a JOIN errors AS b ON a.trip_id = b.trip_id AND a.model < b.model
    GROUP BY a.model, b.model"""

OPS_PERF = f"WITH {TRIP_CTES} SELECT * FROM operations"

OPERATION_TILES = """
    SELECT unnest(['prediction_lag', 'trips_completed', 'trips_in_progress']) AS metric,
        unnest([prediction_lag, trips_completed, trips_in_progress]) AS metric_value,
        unnest([printf('%.2fs', prediction_lag), trips_completed::TEXT, trips_in_progress::TEXT])
            AS display
    FROM operations"""

OPS_PERF_LONG = f"WITH {TRIP_CTES} {OPERATION_TILES}"

OPS_PERF_HISTORY = f"""
    WITH {TRIP_CTES},
    snapshots AS (
        SELECT DISTINCT date_trunc('hour', received_at) + INTERVAL 1 HOUR AS snapshot_at
        FROM (FROM pick_ups UNION ALL BY NAME FROM drop_offs UNION ALL BY NAME FROM predictions)
        WHERE trip_id IS NOT NULL
    ),
    latest AS (
        SELECT snapshot_at, trip_id, max(received_at) AS predicted_at
        FROM snapshots JOIN predictions ON received_at < snapshot_at GROUP BY ALL
    )
    SELECT snapshot_at, avg({seconds("received_at", "predicted_at")}) AS prediction_lag,
        count(drop_off_at) FILTER (arrived_at < snapshot_at) AS trips_completed,
        count(trip_id) - trips_completed AS trips_in_progress
    FROM snapshots LEFT JOIN rides ON received_at < snapshot_at
    LEFT JOIN latest USING (snapshot_at, trip_id)
    GROUP BY snapshot_at"""

PREDICTION_TIMES = f"""
    WITH {TRIP_CTES},
    predicted AS (
        SELECT trip_id, min(received_at) AS first_predicted_at,
            max(received_at) AS last_predicted_at, count(DISTINCT model) AS model_count
        FROM predictions WHERE trip_id IS NOT NULL GROUP BY trip_id
    )
    SELECT predicted.*, {seconds("departures.received_at", "last_predicted_at")} AS prediction_lag,
        coalesce(first_predicted_at > arrivals.received_at, false) AS too_late
    FROM predicted LEFT JOIN departures USING (trip_id) LEFT JOIN arrivals USING (trip_id)"""

MISSING_PREDICTIONS = f"""
    WITH {TRIP_CTES},
    due AS (
        SELECT DISTINCT trip_id, model, received_at
        FROM departures JOIN model_store ON updated_at <= received_at
    )
    SELECT *, CASE
        WHEN EXISTS (FROM predictions AS p WHERE p.trip_id = due.trip_id AND p.model = due.model)
            THEN 'no_value'
        WHEN EXISTS (FROM predictions AS p WHERE p.trip_id = due.trip_id) THEN 'model_skipped'
        ELSE 'trip_skipped' END AS reason
    FROM due ANTI JOIN (FROM predictions WHERE isfinite(prediction)) USING (trip_id, model)"""

# Exact baselines for the approximate aggregates: sorted values per group and distinct counts.
SORTED_ERRORS = f"""
    WITH {TRIP_CTES}
    SELECT model, list_sort(list(absolute_error)) AS sorted_values FROM errors GROUP BY model"""

SORTED_PREDICTION_LAGS = f"""
    WITH {TRIP_CTES}
    SELECT model, departures.received_at::DATE AS received_date,
        list_sort(list({seconds("departures.received_at", "logged.received_at")})) AS sorted_values
    FROM logged JOIN departures USING (trip_id) GROUP BY model, received_date"""

EXACT_DISTINCT_TRIPS = """
    WITH scored AS (
        SELECT model, received_at::DATE AS day, trip_id FROM predictions
        WHERE trip_id IS NOT NULL AND model IS NOT NULL
    )
    SELECT model, day AS received_date, count(*) AS row_count,
        count(DISTINCT trip_id) AS trips_that_day, (
            SELECT count(DISTINCT trip_id) FROM scored AS past
            WHERE past.model = scored.model AND past.day <= scored.day
        ) AS trips_so_far
    FROM scored GROUP BY model, day ORDER BY model, day"""
