"""Check each SQL-expressible query against its reference SQL on sample, edge-case and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.compare import assert_matches_sql
from tripcast.plans import (
    features,
    features_sql,
    models,
    models_sql,
    monitoring,
    monitoring_sql,
    streams,
    streams_sql,
    topics,
    topics_sql,
)

REFERENCE_SQL_BY_QUERY = {
    getattr(query_module, name.lower()): statement
    for query_module, sql_module in [
        (topics, topics_sql),
        (features, features_sql),
        (monitoring, monitoring_sql),
        (models, models_sql),
        (streams, streams_sql),
    ]
    for name, statement in vars(sql_module).items()
    if name.isupper() and callable(getattr(query_module, name.lower(), None))
} | {
    streams.stream_first_seen_trips: features_sql.FIRST_SEEN_TRIPS,
    streams.stream_hourly_speed: features_sql.HOURLY_SPEED,
}

# These queries subtract nearly equal numbers, so they need an absolute rather than relative tolerance.
ABSOLUTE_TOLERANCES = {
    monitoring.model_perf_delta: 1e-8,
    models.scaled_features: 1e-9,
    models.linreg_suffstats: 1e-12,
}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since their small Spark jobs leave most cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module:
            params = item.callspec.params
            args = params["query"], request.getfixturevalue(f"{params['any_dir']}_dir")
            futures[args] = pool.submit(
                inheritable_thread_target(spark)(run_query), *args
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(results, any_dir, query):
    abs_tol = ABSOLUTE_TOLERANCES.get(query, 1e-15)
    assert_matches_sql(
        results[query, any_dir].result(),
        REFERENCE_SQL_BY_QUERY[query],
        any_dir,
        abs_tol,
    )
