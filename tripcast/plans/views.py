"""Expose the tables of a data directory and the core derived views to Spark SQL."""

from pyspark.sql import SparkSession

from tripcast.operators.accuracy import mean_errors
from tripcast.operators.decoding import decode
from tripcast.operators.features import feature_view
from tripcast.operators.labels import (
    get_completed_trips,
    evaluate_predictions,
    learning_queue,
)
from tripcast.operators.operations import ops_perf
from tripcast.schemas import TABLE_SCHEMAS, TOPICS, TYPED_TABLES
from tripcast.sources.storage import Location
from tripcast.sources.tables import TripLogs, read_table, table_file_name
from tripcast.streaming.monitoring import Dashboard


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the tables in ``data_dir`` as temporary views and return all view names.

    A missing typed table is decoded from its topic. If all three are available, the views
    ``features``, ``completed_trips``, ``learning_queue``, ``model_perf`` and ``ops_perf`` are also
    registered. If the directory belongs to a monitoring service or a loop, the last two come from
    its latest dashboard refresh.
    """
    root = Location(spark, data_dir)
    existing_tables = [
        name for name in TABLE_SCHEMAS if (root / table_file_name(name)).exists()
    ]
    views = {name: read_table(spark, data_dir, name) for name in existing_tables}
    for topic in TOPICS:
        if topic.raw_table in views and topic.typed_table not in views:
            views[topic.typed_table] = decode(topic, views[topic.raw_table])
    if views.keys() >= set(TYPED_TABLES):
        logs = TripLogs(*(views[name] for name in TYPED_TABLES))
        views |= {
            "features": feature_view(logs),
            "completed_trips": get_completed_trips(logs.pick_ups, logs.drop_offs),
            "learning_queue": learning_queue(logs),
            "model_perf": mean_errors(evaluate_predictions(logs)),
            "ops_perf": ops_perf(logs),
        }
    for service_dir in (root, root / "monitoring"):
        if (service_dir / Dashboard.TABLE).exists():
            views |= Dashboard(service_dir).views()
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)
