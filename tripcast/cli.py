"""Command-line interface: ``python -m tripcast {list,query,sql,run} ...``."""

import argparse
import inspect
import logging
import re
import signal
import threading
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators.records import union_by_name
from tripcast.plans import features, models, monitoring, streams, topics
from tripcast.plans.views import register_views
from tripcast.schemas import PREDICTIONS, TABLE_SCHEMAS, TOPICS, TYPED_TABLES
from tripcast.session import get_spark_session
from tripcast.sources import kafka
from tripcast.sources.replay import Slicing
from tripcast.sources.storage import (
    Location,
    get_current_generation,
    create_next_generation,
)
from tripcast.sources.tables import (
    TripLogs,
    read_path_stream,
    read_path,
    table_file_name,
)
from tripcast.streaming.accuracy import BestModel, ModelPerf, WindowedModelPerf
from tripcast.streaming.feature_feed import FeatureChanges
from tripcast.streaming.features import HourlySpeed
from tripcast.streaming.history import get_max_batch_bytes, create_replay, run_replay
from tripcast.streaming.inference import InferenceService
from tripcast.streaming.ingest import IngestService
from tripcast.streaming.jobs import MODEL_REFRESH_SECONDS, RunOptions, Service
from tripcast.streaming.labels import BoundedLearningQueue, LearningQueue
from tripcast.streaming.learning import LearningService
from tripcast.streaming.loop import PredictLearnLoop
from tripcast.streaming.monitoring import MonitoringService
from tripcast.streaming.rollout import ModelRollout
from tripcast.streaming.single_models import OnlineLinear, OnlineNeighbors, OnlineTree
from tripcast.streaming.tracking import (
    FirstSeenTrips,
    HotKeys,
    LabelTimeouts,
    TripStatus,
)

QUERIES = {
    name: function
    for module in (topics, features, monitoring, models, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}


def _resolve_latest_generation(spark: SparkSession, path: str) -> str:
    """Return the path of the folder's latest generation, or of the folder if it has none."""
    folder = Location(spark, path)
    return (get_current_generation(folder) or folder).path


class Sources:
    """Read a service's input tables from ``--data``, with ``--table`` and ``--kafka`` overrides."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.servers = options.kafka
        self.data_dir = _resolve_latest_generation(spark, options.data)
        self.paths: dict[str, list[str]] = {}
        for table, path in options.table:
            self.paths.setdefault(table, []).append(path)
        # Replay runs much faster than real time, so refresh models after every slice.
        default_refresh = 0.0 if options.replay else MODEL_REFRESH_SECONDS
        self.refresh = default_refresh if options.refresh is None else options.refresh

    def _paths(self, table: str) -> list[str]:
        return self.paths.get(table, [f"{self.data_dir}/{table_file_name(table)}"])

    def has(self, table: str) -> bool:
        has_explicit_source = self.servers is not None or table in self.paths
        return (
            has_explicit_source or Location(self.spark, self._paths(table)[0]).exists()
        )

    def read(self, table: str) -> DataFrame:
        return union_by_name(
            read_path(self.spark, table, path) for path in self._paths(table)
        )

    def store(self) -> DataFrame:
        return self.read("model_store")

    def follow(self, table: str, needs_no_order: bool = False) -> DataFrame:
        rate_limits = (
            {"maxBytesPerTrigger": get_max_batch_bytes(self.spark)}
            if needs_no_order
            else {}
        )
        for topic in TOPICS:
            if self.servers and table == topic.raw_table and table not in self.paths:
                return kafka.read_topic_stream(self.spark, self.servers, topic)
        return union_by_name(
            read_path_stream(self.spark, table, path, **rate_limits)
            for path in self._paths(table)
        )


def _no_arguments(sources: Sources) -> tuple:
    return ()


# Service name -> (service class, factory for the constructor arguments that follow the folder).
SERVICES: dict[str, tuple[type[Service], Callable[[Sources], tuple]]] = {
    "ingest": (IngestService, lambda src: (TripLogs(*map(src.read, TYPED_TABLES)),)),
    "inference": (
        InferenceService,
        lambda src: (src.store, src.refresh, src.has(PREDICTIONS.raw_table)),
    ),
    "learning": (LearningService, lambda src: (src.store(), src.refresh)),
    "monitoring": (MonitoringService, _no_arguments),
    "loop": (PredictLearnLoop, lambda src: (src.refresh,)),
    "rollout": (ModelRollout, _no_arguments),
    "first-seen": (FirstSeenTrips, _no_arguments),
    "trip-status": (TripStatus, _no_arguments),
    "label-timeouts": (LabelTimeouts, _no_arguments),
    "hot-keys": (HotKeys, _no_arguments),
    "hourly-speed": (HourlySpeed, _no_arguments),
    "feature-changes": (FeatureChanges, _no_arguments),
    "learning-queue": (LearningQueue, _no_arguments),
    "bounded-queue": (BoundedLearningQueue, _no_arguments),
    "model-perf": (ModelPerf, _no_arguments),
    "windowed-perf": (WindowedModelPerf, _no_arguments),
    "best-model": (BestModel, lambda src: (src.store(),)),
    "online-linear": (OnlineLinear, lambda src: (src.refresh,)),
    "online-neighbors": (OnlineNeighbors, lambda src: (src.refresh,)),
    "online-tree": (OnlineTree, lambda src: (src.refresh,)),
}


def _print_list() -> None:
    services = {name: service_cls for name, (service_cls, _) in SERVICES.items()}
    for command, choices in [("query", QUERIES), ("run", services)]:
        for name, choice in choices.items():
            print(f"{command} {name}: {inspect.getdoc(choice).splitlines()[0]}")


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query, query_kwargs = QUERIES[options.name], {}
    for flag, parameter, value in [
        ("--work", "folder", options.work and Location(spark, options.work)),
        ("--partitions", "partitions", options.partitions),
    ]:
        if value:
            if parameter not in inspect.signature(query).parameters:
                raise SystemExit(f"{options.name} has no use for {flag}")
            query_kwargs[parameter] = value
    return query(spark, _resolve_latest_generation(spark, options.data), **query_kwargs)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    register_views(spark, _resolve_latest_generation(spark, options.data))
    return spark.sql(options.statement)


def _serve(service: Service, sources: Sources) -> None:
    """Block until SIGINT, SIGTERM or a query failure. Publish predictions to Kafka if enabled."""
    shutdown_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: shutdown_event.set())
    producer = service.inference if isinstance(service, PredictLearnLoop) else service
    with ExitStack() as cleanup:
        if sources.servers and isinstance(producer, InferenceService):
            predictions_df = producer.output.follow()
            checkpoint = producer.folder / "kafka"
            cleanup.callback(
                kafka.write_topic_stream(
                    predictions_df, sources.servers, PREDICTIONS, checkpoint
                ).stop
            )
        while (
            not shutdown_event.is_set()
            and not service.spark.streams.awaitAnyTermination(1)
        ):
            service.tick()


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    work_dir = Location(spark, options.work)
    sources = Sources(spark, options)
    generation_dir = (
        None if options.fresh else get_current_generation(work_dir)
    ) or create_next_generation(work_dir)
    service_cls, build_args = SERVICES[options.name]
    service = service_cls(generation_dir, *build_args(sources))
    inputs = {
        table: sources.follow(table, needs_no_order=True)
        for table in service.reads_first
    }
    if options.replay:
        replay = create_replay(
            service, generation_dir / "replay", sources.read, options.replay
        )
        run_replay(service, replay, inputs)
    else:
        inputs |= {
            table: sources.follow(table)
            for table in service.reads
            if table not in inputs
        }
        stop_when_caught_up = options.once or options.finish
        with service.running(
            inputs, RunOptions(interval=0 if stop_when_caught_up else options.interval)
        ):
            if stop_when_caught_up:
                service.catch_up()
            else:
                _serve(service, sources)
            if options.finish:
                service.end_of_input()
    return service.result()


def _table_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in TABLE_SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of: {', '.join(TABLE_SCHEMAS)}"
        )
    return table, path


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _slicing(text: str) -> Slicing:
    units = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
    if period_match := re.fullmatch(r"(\d+)([smhd])", text):
        return timedelta(**{units[period_match[2]]: _positive(period_match[1])})
    return _positive(text)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder with the tables, as NAME.parquet"
    )
    common_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    common_parser.add_argument(
        "--rows", type=_positive, default=20, help="rows to print otherwise"
    )

    parser = argparse.ArgumentParser(prog="tripcast")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all queries and services")

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="run a query or a batch job"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="QUERY")
    query_parser.add_argument(
        "--work", help="where a job that writes tables keeps them"
    )
    query_parser.add_argument(
        "--partitions", type=_positive, help="partitions per backfilled topic"
    )
    query_parser.set_defaults(action=_query)

    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="run SQL on the tables and core views"
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(action=_sql)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="start or resume a streaming service"
    )
    run_parser.add_argument("name", choices=SERVICES, metavar="SERVICE")
    run_parser.add_argument(
        "--work", required=True, help="folder for this service's state and output"
    )
    run_parser.add_argument(
        "--fresh", action="store_true", help="start anew in a further generation"
    )
    run_parser.add_argument(
        "--table",
        type=_table_path,
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="read a table from elsewhere; repeat to combine several paths",
    )
    run_parser.add_argument(
        "--interval",
        type=float,
        default=RunOptions.interval,
        help="seconds between micro-batches",
    )
    run_parser.add_argument(
        "--refresh", type=float, help="seconds between model uploads and reloads"
    )
    mode_group = run_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--once", action="store_true", help="stop when all present input is done"
    )
    mode_group.add_argument(
        "--finish", action="store_true", help="also settle what waits for more"
    )
    mode_group.add_argument(
        "--replay",
        type=_slicing,
        metavar="SLICES",
        help="replay in order of arrival, in so many slices or in periods such as 6h or 1d",
    )
    mode_group.add_argument(
        "--kafka", metavar="SERVERS", help="use Kafka for the raw topics"
    )
    run_parser.set_defaults(action=_run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _print_list()
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tripcast").setLevel(logging.INFO)
    result_df = options.action(get_spark_session(), options)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=60)
