"""DuckDB reference queries for final :mod:`.streams` outputs not covered by a batch query."""

from tripcast.plans.monitoring_sql import OPERATION_TILES
from tripcast.plans.shared_sql import (
    DECODED_TRIP_CTES,
    RECORD_CTES,
    SCORING_CTES,
    FEATURE_LIST,
    TRIP_CTES,
    VERSION_CTES,
    seconds,
)

INGEST_TOPICS = f"""
    WITH {RECORD_CTES},
    delivered AS (
        SELECT DISTINCT topic, partition_no, record_offset, reason IS NULL AS is_valid
        FROM (
            FROM pick_up_records
            UNION ALL BY NAME FROM drop_off_records
            UNION ALL BY NAME FROM prediction_records
        )
    ),
    held AS (
        SELECT 'pick-ups' AS topic, partition_no, record_offset, true AS was_held FROM pick_ups
        UNION SELECT 'drop-offs', partition_no, record_offset, true FROM drop_offs
        UNION SELECT 'predictions', partition_no, record_offset, true FROM predictions
    )
    SELECT topic, partition_no, count(is_valid) AS records_read,
        count(*) FILTER (NOT is_valid) AS rejected,
        count(*) FILTER (is_valid AND was_held) AS already_stored,
        count(*) FILTER (is_valid AND was_held IS NULL) AS inserted,
        count(*) FILTER (is_valid OR was_held) AS table_records,
        max(record_offset) + 1 AS next_offset
    FROM delivered FULL JOIN held USING (topic, partition_no, record_offset) GROUP BY ALL"""


def _build_merge_query(table: str) -> str:
    return f"""
    WITH {RECORD_CTES}
    SELECT * FROM {table}
    UNION SELECT * FROM valid_{table} ANTI JOIN {table} USING (partition_no, record_offset)"""


# The typed tables after the ingest service has merged the topics into them.
MERGED_PICK_UPS = _build_merge_query("pick_ups")
MERGED_DROP_OFFS = _build_merge_query("drop_offs")
MERGED_PREDICTIONS = _build_merge_query("predictions")

INFERENCE_SERVICE = f"""
    WITH RECURSIVE {DECODED_TRIP_CTES}, {VERSION_CTES},
    waiting AS (
        SELECT *, (
            SELECT coalesce(avg(past.speed), 0) FROM rides AS past
            WHERE past.pick_up_hour = rides.pick_up_hour
                AND past.received_at < rides.received_at AND past.arrived_at < rides.received_at
        ) AS avg_speed_by_hour
        FROM rides ANTI JOIN valid_predictions USING (trip_id)
    ),
    asked AS (SELECT trip_id, {FEATURE_LIST}, model, model_version FROM waiting, newest),
    {SCORING_CTES}
    SELECT trip_id, model, {FEATURE_LIST}, prediction FROM asked JOIN scored USING (trip_id, model)"""

STREAM_MODEL_ROLLOUT = f"""
    WITH RECURSIVE {TRIP_CTES}, {VERSION_CTES},
    live AS (
        SELECT model, model_version,
            time_bucket(INTERVAL 30 SECOND, updated_at + INTERVAL 29999999 MICROSECOND) AS live_at
        FROM usable
        WHERE list_has_all(json_keys(payload), ['mean', 'sd'] || CASE kind
            WHEN 'linear' THEN ['weights', 'intercept'] WHEN 'tree' THEN ['nodes']
            ELSE ['k', 'points', 'durations'] END)
    ),
    frozen AS (
        SELECT *, greatest(received_at, (SELECT min(live_at) FROM live)) AS scored_at, (
            SELECT coalesce(avg(past.speed), 0) FROM rides AS past
            WHERE past.pick_up_hour = rides.pick_up_hour
                AND past.received_at < rides.received_at AND past.arrived_at < rides.received_at
        ) AS avg_speed_by_hour
        FROM rides
    ),
    asked AS (
        SELECT trip_id, {FEATURE_LIST}, received_at, scored_at, model, max(model_version) AS model_version
        FROM frozen JOIN live ON live_at <= scored_at GROUP BY ALL
    ),
    {SCORING_CTES}
    SELECT trip_id, model, asked.model_version, scored_at,
        {seconds("received_at", "scored_at")} AS waited_seconds, prediction
    FROM asked JOIN scored USING (trip_id, model)"""

# Monitoring dashboard metrics, excluding ``delta`` because it depends on refresh timing.
DASHBOARD_FIGURES = f"""
    WITH {DECODED_TRIP_CTES}
    SELECT 'operations' AS section, * FROM ({OPERATION_TILES})
    UNION ALL
    SELECT 'models', model, avg(absolute_error), printf('%.2fs', avg(absolute_error))
    FROM queue GROUP BY model"""

# The two views maintained by the monitoring service.
TOPIC_OPS_PERF = f"WITH {DECODED_TRIP_CTES} SELECT * FROM operations"

TOPIC_MODEL_PERF = f"""
    WITH {DECODED_TRIP_CTES}
    SELECT model, count(absolute_error) AS samples, avg(absolute_error) AS mean_absolute_error
    FROM queue GROUP BY model"""

# MAE of each model's latest stored version on its training samples from the topics.
FIT_ERRORS = f"""
    WITH RECURSIVE {DECODED_TRIP_CTES}, {VERSION_CTES},
    asked AS (SELECT trip_id, model, model_version, {FEATURE_LIST} FROM lessons JOIN newest USING (model)),
    {SCORING_CTES}
    SELECT model, model_version AS published_version,
        avg(abs(scored.prediction - duration)) AS fit_error
    FROM scored JOIN lessons USING (trip_id, model) GROUP BY ALL"""

# The learning service's report columns that are independent of the training algorithm.
LEARNING_COUNTS = f"""
    WITH {DECODED_TRIP_CTES}, {VERSION_CTES},
    taught AS (
        SELECT model, count(*) AS samples, max(center) AS mean_duration,
            avg(abs(duration - center)) AS baseline_error
        FROM (SELECT *, avg(duration) OVER (PARTITION BY model) AS center FROM lessons)
        SEMI JOIN newest USING (model) GROUP BY model
    )
    SELECT model, kind IS NOT NULL AS is_known, coalesce(samples, 0) AS samples_learned,
        coalesce(entries, 0) - samples_learned AS samples_skipped, mean_duration, baseline_error
    FROM (SELECT model, count(*) AS entries FROM queue GROUP BY model)
    FULL JOIN newest USING (model) LEFT JOIN taught USING (model)"""

# For each trip in the raw topics: its duration and the number of labels received as of its pick-up.
LABELS_AVAILABLE = f"""
    WITH {DECODED_TRIP_CTES}
    SELECT trip_id, duration, (
        SELECT count(*) FROM rides AS past
        WHERE past.received_at <= rides.received_at AND past.arrived_at <= rides.received_at
    ) AS labels_available
    FROM rides"""

# When each trip was inserted into the feature view, and when a prediction removed it.
FEATURE_VIEW_INTERVALS = f"""
    WITH {TRIP_CTES}
    SELECT trip_id, received_at AS entered_at, left_at
    FROM departures LEFT JOIN (
        SELECT trip_id, min(received_at) AS left_at FROM predictions GROUP BY trip_id
    ) USING (trip_id)
    WHERE left_at IS NULL OR left_at > entered_at"""

STREAM_TRIP_STATUS = f"""
    WITH {TRIP_CTES},
    offers AS (
        SELECT trip_id, count(prediction) AS answers, min(prediction) AS lowest_prediction,
            max(prediction) AS highest_prediction, max(received_at) AS received_at
        FROM logged GROUP BY trip_id
    )
    SELECT trip_id,
        CASE WHEN departures.received_at IS NULL THEN 'no_pick_up'
            WHEN drop_off_at IS NULL THEN 'in_progress' ELSE 'completed' END AS status,
        pick_up_at, drop_off_at, coalesce(answers, 0) AS model_count,
        lowest_prediction, highest_prediction,
        greatest(departures.received_at, arrivals.received_at, offers.received_at) AS updated_at
    FROM departures FULL JOIN arrivals USING (trip_id) FULL JOIN offers USING (trip_id)"""

STREAM_LABEL_TIMEOUTS = f"""
    WITH {TRIP_CTES}
    SELECT trip_id, pick_up_at, received_at + INTERVAL 2 HOUR AS deadline
    FROM rides
    WHERE (arrived_at IS NULL OR arrived_at > deadline) AND deadline < (
        SELECT max(received_at) FROM (FROM pick_ups UNION ALL BY NAME FROM drop_offs))"""

STREAM_LEARNING_QUEUE = f"""
    WITH {DECODED_TRIP_CTES}
    SELECT trip_id, model, {FEATURE_LIST}, duration, labelled_at FROM queue WHERE duration IS NOT NULL"""

STREAM_MODEL_PERF = f"""
    WITH {TRIP_CTES}
    SELECT model, count(*) AS samples, avg(absolute_error) AS mean_absolute_error
    FROM errors GROUP BY model"""

STREAM_WINDOWED_MODEL_PERF = f"""
    WITH {TRIP_CTES}
    SELECT model, window_start, count(*) AS samples, avg(absolute_error) AS mean_absolute_error
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, drop_off_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
        FROM errors
    )
    GROUP BY ALL"""

STREAM_BEST_MODEL = f"""
    WITH {TRIP_CTES},
    competing AS (SELECT * FROM errors SEMI JOIN model_store USING (model)),
    hours AS (
        SELECT DISTINCT date_trunc('hour', labelled_at) + INTERVAL 1 HOUR AS decided_at
        FROM competing
    ),
    leaders AS (
        SELECT decided_at, model, count(*) AS samples, avg(absolute_error) AS mean_absolute_error
        FROM hours JOIN competing ON labelled_at < decided_at GROUP BY decided_at, model
        QUALIFY row_number() OVER (
            PARTITION BY decided_at ORDER BY round(mean_absolute_error, 6), model) = 1
    )
    SELECT * FROM leaders QUALIFY model IS DISTINCT FROM lag(model) OVER (ORDER BY decided_at)"""

STREAM_NEIGHBOR_WINDOW = f"""
    WITH {TRIP_CTES}
    SELECT trip_id, (row_number() OVER (ORDER BY drop_off_at DESC, trip_id DESC))::INT AS recency,
        drop_off_at, {FEATURE_LIST}, duration
    FROM lessons WHERE model = 'nearest-neighbors' QUALIFY recency <= 1000"""
