"""Change data feed for the feature view, which subscribers can use to maintain a replica."""

import math
from datetime import timedelta
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    size,
    when,
)

from tripcast.functions.features import feature_columns, speed
from tripcast.functions.times import epoch_micros, from_epoch_micros
from tripcast.operators.records import union_by_name
from tripcast.schemas import FEATURE_COLUMNS, TYPED_TABLES
from tripcast.session import cached
from tripcast.sources.sinks import JsonStateStore, UpsertTable
from tripcast.sources.storage import Location
from tripcast.streaming.features import HOURS_PER_DAY, track_trip_features
from tripcast.streaming.jobs import AppendJob, Inputs, TriggerStream
from tripcast.streaming.trips import any_new, is_newly_complete

# The interval a trip is in the view. The last three columns are log time in epoch microseconds.
_ACTIVE_INTERVAL_SCHEMA = (
    "trip_id string, pick_up_at timestamp_ntz, passenger_count int, l1_distance double, "
    "speed double, entered bigint, timed bigint, left bigint"
)


class _SpeedSnapshot(NamedTuple):
    """Hourly speeds effective from ``at``, a timestamp in epoch microseconds."""

    at: int
    speeds: list[float]


_INITIAL_SPEED_SNAPSHOT = _SpeedSnapshot(-(2**62), [0.0] * HOURS_PER_DAY)


def _explode_by_snapshot(intervals: DataFrame, snapshot_times: list[int]) -> DataFrame:
    """Return one row per interval and snapshot time (``moment``) in it, with its index (``place``)."""
    exploded = intervals.select(
        "*", posexplode(lit(np.array(snapshot_times))).alias("place", "moment")
    )
    is_before_exit = isnull("left") | (col("moment") < col("left"))
    return exploded.filter((col("entered") < col("moment")) & is_before_exit)


def _lookup_hourly_speed(
    snapshots: list[_SpeedSnapshot], snapshot_index: Column
) -> Column:
    speed_lookup = lit(np.concatenate([snapshot.speeds for snapshot in snapshots]))
    return get(speed_lookup, snapshot_index * HOURS_PER_DAY + F.hour("pick_up_at"))


def _build_change_rows(
    df: DataFrame, change_time: Column, diff: int, hourly_speed: Column
) -> DataFrame:
    change_columns = [
        from_epoch_micros(change_time).alias("changed_at"),
        lit(diff).alias("diff"),
    ]
    return df.select(*change_columns, "trip_id", *feature_columns(hourly_speed))


def _build_inserts_and_retractions(
    batch: DataFrame, snapshots: list[_SpeedSnapshot]
) -> list[DataFrame]:
    """Build change rows for entries and exits, clamping late records to the first snapshot's time."""
    snapshot_times = lit(
        np.array([snapshot.at for snapshot in snapshots[1:]], np.int64)
    )
    entry_time, exit_time = (
        greatest(name, lit(snapshots[0].at)) for name in ("entered", "left")
    )
    entry_speed = _lookup_hourly_speed(
        snapshots, size(F.filter(snapshot_times, lambda ts: ts <= entry_time))
    )
    exit_speed = _lookup_hourly_speed(
        snapshots, size(F.filter(snapshot_times, lambda ts: ts < exit_time))
    )
    return [
        _build_change_rows(batch.filter("enters"), entry_time, 1, entry_speed),
        _build_change_rows(batch.filter(isnotnull("left")), exit_time, -1, exit_speed),
    ]


def _build_speed_updates(
    intervals: DataFrame, snapshots: list[_SpeedSnapshot]
) -> list[DataFrame]:
    old, new = (
        _lookup_hourly_speed(snapshots, col("place") + offset) for offset in (0, 1)
    )
    changed = _explode_by_snapshot(
        intervals, [snapshot.at for snapshot in snapshots[1:]]
    ).filter(old != new)
    return [
        _build_change_rows(changed, col("moment"), -1, old),
        _build_change_rows(changed, col("moment"), 1, new),
    ]


class FeatureChanges(AppendJob):
    """Emits the feature view as a feed of inserts (``diff`` 1) and retractions (``diff`` -1).

    A row is inserted when its pick-up is received and retracted when its first prediction is
    received. Speeds are snapshotted at the start of each ``period`` of log time with activity in
    the view, and at the end of input. Rows for an hour whose speed changed are then retracted and
    reinserted. Summing the feed up to a snapshot time gives the view over all earlier records,
    regardless of batch boundaries.

    Between snapshots, a batch reads and writes only its own trips.
    """

    reads = TYPED_TABLES
    ignores = ("model", "features", "prediction")
    schema = f"changed_at timestamp_ntz, diff int, trip_id string, {FEATURE_COLUMNS}"

    def __init__(self, folder: Location, period: timedelta = timedelta(days=1)):
        super().__init__(folder)
        self._period = period // timedelta(microseconds=1)
        self._stays = UpsertTable(
            folder / "stays", _ACTIVE_INTERVAL_SCHEMA, ["trip_id"]
        )
        self._ticks = JsonStateStore(folder / "speeds")
        self._end_marks = TriggerStream(folder)

    def changes(self, inputs: Inputs) -> DataFrame:
        """Return the trips that enter the view, end while in it, or exit it."""
        trips = track_trip_features(*(inputs[table] for table in self.reads))
        entry_time, end_time, prediction_time = (
            epoch_micros(f"{record}.received_at")
            for record in ("pick_up", "drop_off", "predicted")
        )
        is_active_update = isnull("predicted") & any_new("pick_up", "drop_off")
        is_exit = is_newly_complete("predicted") & (
            (entry_time < prediction_time) | ~is_newly_complete("pick_up")
        )
        ends_in_view = isnotnull("drop_off") & (
            isnull("predicted") | (end_time < prediction_time)
        )
        updated_intervals = trips.filter(
            isnotnull("pick_up") & (is_active_update | is_exit)
        ).select(
            *self._stays.changes.columns[:4],
            speed().alias("speed"),
            entry_time.alias("entered"),
            when(ends_in_view, greatest(entry_time, end_time)).alias("timed"),
            when(is_exit, greatest(entry_time, prediction_time)).alias("left"),
            is_newly_complete("pick_up").alias("enters"),
        )
        return self._end_marks.added_to(updated_intervals)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._stays.changes.append(batch_id, batch.filter(isnotnull("trip_id")))
            last_snapshot = _SpeedSnapshot(
                *(self._ticks.load(before=batch_id) or [_INITIAL_SPEED_SNAPSHOT])[-1]
            )
            due_times = self._due_moments(batch, last_snapshot.at)
            new_snapshots = (
                self._measure(self._stays.read(), due_times, last_snapshot.speeds)
                if due_times
                else []
            )
            # Reload after saving so a retried batch uses the exact speeds from its first attempt.
            self._ticks.save(batch_id, [last_snapshot, *new_snapshots])
            snapshots = [
                _SpeedSnapshot(*snapshot)
                for snapshot in self._ticks.load(before=batch_id + 1)
            ]
            speed_updates = (
                _build_speed_updates(self._stays.read(), snapshots) if due_times else []
            )
            self.output.append(
                batch_id,
                union_by_name(
                    _build_inserts_and_retractions(batch, snapshots) + speed_updates
                ),
            )
        self._stays.merge_if_due(batch_id, keep=isnull("left"))

    def _due_moments(self, batch: DataFrame, last_snapshot_time: int) -> list[int]:
        """Return the start times of the batch's new periods. Most batches have at most one."""
        timestamp = explode(array("entered", "timed", "left")).alias("moment")
        period_start = col("moment") - pmod("moment", lit(self._period))
        period_rows = (
            batch.select("*", timestamp)
            .select("is_reminder", period_start)
            .distinct()
            .collect()
        )
        starts = sorted(
            start
            for _, start in period_rows
            if start is not None and start > last_snapshot_time
        )
        if any(is_end_of_input for is_end_of_input, _ in period_rows):
            starts.append(max(starts, default=last_snapshot_time) + self._period)
        return starts

    @staticmethod
    def _measure(
        intervals: DataFrame, snapshot_times: list[int], speeds: list[float]
    ) -> list[_SpeedSnapshot]:
        """Compute the speeds at each snapshot time, ignoring changes due only to summation order."""
        has_speed = isnotnull("speed") & (col("timed") < col("moment"))
        grouped = (
            _explode_by_snapshot(intervals, snapshot_times)
            .filter(has_speed)
            .groupBy("moment", F.hour("pick_up_at"))
        )
        mean_speeds = {
            (ts, hour): mean for ts, hour, mean in grouped.avg("speed").collect()
        }
        snapshots = []
        for ts in snapshot_times:
            speed_pairs = (
                (old, mean_speeds.get((ts, hour), 0.0))
                for hour, old in enumerate(speeds)
            )
            speeds = [
                old if math.isclose(old, new, rel_tol=1e-13) else new
                for old, new in speed_pairs
            ]
            snapshots.append(_SpeedSnapshot(ts, speeds))
        return snapshots

    def end_of_input(self) -> None:
        self._end_marks.send()
        self.catch_up()
