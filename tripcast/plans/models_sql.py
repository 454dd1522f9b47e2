"""DuckDB reference queries for the :mod:`.models` jobs that can be expressed in SQL."""

from tripcast.plans.features_sql import FEATURES
from tripcast.plans.shared_sql import (
    SCORING_CTES,
    FEATURE_LIST,
    FEATURE_VECTOR,
    FEATURE_NAMES,
    FEATURES_AS_DOUBLES,
    TRIP_CTES,
    VERSION_CTES,
    seconds,
)

LATEST_MODELS = f"""
    WITH {VERSION_CTES}
    SELECT model, model_version, updated_at, kind, payload, (
        SELECT count(*) FROM uploads ANTI JOIN usable USING (model, model_version)
        WHERE uploads.model = newest.model
    ) AS broken_versions
    FROM newest"""


def _build_rescore_query(kind: str) -> str:
    return f"""
    WITH RECURSIVE {TRIP_CTES}, {VERSION_CTES},
    asked AS (
        SELECT logged.*, model_version FROM logged JOIN newest USING (model) WHERE kind = '{kind}'
    ),
    {SCORING_CTES}
    SELECT * FROM scored"""


SCORE_LINEAR = _build_rescore_query("linear")

SCORE_TREE = _build_rescore_query("tree")

SCORE_NEIGHBORS = _build_rescore_query("neighbors")

SCORE_ALL_MODELS = f"""
    WITH RECURSIVE {VERSION_CTES},
    asked AS (SELECT trip_id, {FEATURE_LIST}, model, model_version FROM ({FEATURES}), newest),
    {SCORING_CTES}
    SELECT trip_id, model, model_version, trip_id || '#' || model AS record_key, prediction
    FROM scored"""

_VERSION_ASOF_CTE = """
    asked AS (
        SELECT logged.*, model_version, updated_at
        FROM logged JOIN usable USING (model) WHERE updated_at <= received_at
        QUALIFY row_number() OVER (PARTITION BY trip_id, model ORDER BY model_version DESC) = 1
    )"""

REPLAY_MODEL_VERSIONS = f"WITH RECURSIVE {TRIP_CTES}, {VERSION_CTES}, {_VERSION_ASOF_CTE}, {SCORING_CTES} FROM scored"

MODEL_VERSION_PERF = f"""
    WITH {TRIP_CTES}, {VERSION_CTES}, {_VERSION_ASOF_CTE}
    SELECT model, model_version, count(*) AS prediction_count,
        avg({seconds("updated_at", "asked.received_at")}) AS mean_age,
        count(absolute_error) AS samples, avg(absolute_error) AS mean_absolute_error
    FROM asked LEFT JOIN errors USING (trip_id, model) GROUP BY ALL"""

SCALER_STATE = f"""
    WITH {TRIP_CTES},
    readings AS (
        FROM (SELECT model, drop_off_at::DATE AS day, {FEATURES_AS_DOUBLES} FROM lessons)
        UNPIVOT (x FOR feature IN ({FEATURE_LIST}))
    )
    SELECT model, feature, state_date, count(*) AS samples, avg(x) AS mean_value,
        if(min(x) = max(x), 0, var_pop(x)) AS variance_value
    FROM (SELECT DISTINCT model, day AS state_date FROM readings) JOIN readings USING (model)
    WHERE day <= state_date GROUP BY model, feature, state_date"""

_SCALED = ", ".join(
    f"""if(min({name}) OVER so_far = max({name}) OVER so_far, 0,
        ({name} - avg({name}) OVER so_far) / stddev_pop({name}) OVER so_far) AS {name}"""
    for name in FEATURE_NAMES
)

SCALED_FEATURES = f"""
    WITH {TRIP_CTES}
    SELECT model, trip_id, row_number() OVER so_far AS sample_no, {_SCALED}
    FROM (SELECT model, trip_id, drop_off_at, {FEATURES_AS_DOUBLES} FROM lessons)
    WINDOW so_far AS (PARTITION BY model ORDER BY drop_off_at, trip_id)"""

LINREG_SUFFSTATS = f"""
    WITH {TRIP_CTES},
    terms AS (
        SELECT trip_id, drop_off_at::DATE AS drop_off_date, unnest(range(8)) AS place,
            unnest({["intercept", *FEATURE_NAMES, "duration"]}) AS term,
            unnest([1::DOUBLE] || {FEATURE_VECTOR} || [duration]) AS x
        FROM lessons WHERE model = 'linear-regression'
    )
    SELECT drop_off_date, a.term AS term_a, b.term AS term_b, sum(a.x * b.x) AS product_sum
    FROM terms AS a JOIN terms AS b USING (trip_id, drop_off_date)
    WHERE a.place <= b.place GROUP BY ALL"""

_DIVISORS = ", ".join(
    f"if(min({name}) = max({name}), 1, stddev_pop({name}::DOUBLE))"
    for name in FEATURE_NAMES
)

KNN_PREDICT = f"""
    WITH {TRIP_CTES},
    targets AS (
        SELECT trip_id, x, pick_up_at::DATE AS day
        FROM (SELECT trip_id, {FEATURE_VECTOR} AS x FROM logged WHERE model = 'nearest-neighbors')
        JOIN departures USING (trip_id) WHERE list_count(x) = 6 AND day IS NOT NULL
    ),
    earlier AS (
        SELECT * FROM (SELECT DISTINCT day FROM targets)
        JOIN lessons ON pick_up_at < day AND drop_off_at < day WHERE model = 'nearest-neighbors'
    ),
    scales AS (SELECT day, [{_DIVISORS}] AS sd, count(*) AS size FROM earlier GROUP BY day),
    remembered AS (
        SELECT day, trip_id AS neighbor, {FEATURE_VECTOR} AS point, duration FROM earlier
        QUALIFY row_number() OVER (PARTITION BY day ORDER BY drop_off_at DESC, trip_id DESC) <= 1000
    ),
    measured AS (
        SELECT trip_id, size, neighbor, duration,
            sqrt(list_sum(list_transform(x, lambda v, i: ((v - point[i]) / sd[i]) ** 2))) AS gap
        FROM targets LEFT JOIN scales USING (day) LEFT JOIN remembered USING (day)
    )
    SELECT trip_id, least(coalesce(max(size), 0), 1000)::INT AS window_size,
        greatest(avg(duration), 0) AS prediction
    FROM (
        FROM measured
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY round(gap, 9), neighbor) <= 5
    )
    GROUP BY trip_id"""

# Input for model fits that cannot be expressed in SQL: trips with all six features (x) logged.
TRIPS_SHOWN = f"""
    WITH {TRIP_CTES}
    SELECT model, trip_id, x, pick_up_at, drop_off_at, duration
    FROM (SELECT model, trip_id, {FEATURE_VECTOR} AS x FROM logged) LEFT JOIN rides USING (trip_id)
    WHERE list_count(x) = 6"""
