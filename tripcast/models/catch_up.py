"""Batch backfill of predictions for trips left unscored by an outage."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tripcast.functions.times import time_literal, utc_now
from tripcast.models.scoring import Scorer
from tripcast.models.versions import VERSION_KEYS, get_current_versions
from tripcast.operators.encoding import get_end_offsets, assign_offsets, prediction_key
from tripcast.operators.features import feature_view
from tripcast.operators.spreading import join_lookup
from tripcast.schemas import FEATURES, TABLE_SCHEMAS
from tripcast.sources.sinks import AppendTable
from tripcast.sources.storage import Location, scratch_folder
from tripcast.sources.tables import TripLogs, table_file_name


def build_prediction_rows(
    requests: DataFrame, scorer: Scorer, now: datetime
) -> DataFrame:
    """Score (trip, model) pairs that already have offsets, and add the remaining log columns."""
    log_cols = {"features": struct(*FEATURES), "received_at": time_literal(now)}
    return scorer.score(requests).withColumns(log_cols)


def catch_up(logs: TripLogs, model_store: DataFrame, output_dir: Location) -> DataFrame:
    """Score every pending trip with every current model, and return the new predictions.

    Predictions are appended atomically to a copy of the prediction log in ``output_dir``. Reruns
    are idempotent because they read that copy and find no pending trips.
    """
    log = AppendTable(
        output_dir / table_file_name("predictions"), TABLE_SCHEMAS["predictions"]
    )
    log.seed(logs.predictions)
    existing, batch_id = log.read(), log.next_batch()
    scorer = Scorer(get_current_versions(model_store))
    pending_trips = feature_view(logs._replace(predictions=existing))
    with scratch_folder(output_dir.spark) as scratch:
        requests = assign_offsets(
            scorer.fan_out(pending_trips), get_end_offsets(existing), scratch
        )
        log.append(batch_id, build_prediction_rows(requests, scorer, utc_now()))
    appended = join_lookup(log.read_batch(batch_id), scorer.versions(), ["model"])
    return appended.select(
        "trip_id", *VERSION_KEYS, prediction_key().alias("record_key"), "prediction"
    )
