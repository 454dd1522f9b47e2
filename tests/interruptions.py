"""Helpers for replaying stored tables through a service with restarts and injected failures."""

import threading
from collections.abc import Callable
from contextlib import contextmanager
from functools import partial

from tripcast.sources.replay import Slicing
from tripcast.sources.storage import Location, ManagedTempDir
from tripcast.sources.tables import read_table_streams, read_table
from tripcast.streaming.history import create_replay, run_replay
from tripcast.streaming.jobs import Service

INJECTED_FAILURE_MESSAGE = "made-up failure"

_publish = ManagedTempDir.publish
# Maps each directory to the batch ID to fail and the paths where a failure has been injected.
_failpoints: dict[str, tuple[int, list[str]]] = {}
_failpoints_lock = threading.Lock()


def _publish_and_fail(draft: ManagedTempDir, target: Location) -> None:
    _publish(draft, target)
    for path, (batch_id, failed_paths) in list(_failpoints.items()):
        if target.path.startswith(f"{path}/") and target.path.endswith(
            f"batch_id={batch_id}"
        ):
            failed_paths.append(target.path)
            raise OSError(INJECTED_FAILURE_MESSAGE)


@contextmanager
def failing_after_each_write_of(batch_id: int, folder: Location):
    """Inject a failure right after each table or state write in a batch, forcing a batch retry."""
    failed_paths = []
    with _failpoints_lock:
        _failpoints[folder.path], ManagedTempDir.publish = (
            batch_id,
            failed_paths,
        ), _publish_and_fail
    try:
        yield
    finally:
        with _failpoints_lock:
            del _failpoints[folder.path]
            ManagedTempDir.publish = _publish_and_fail if _failpoints else _publish
    assert failed_paths


def retry_on_injected_failure(action: Callable[[], Service]) -> Service:
    while True:
        try:
            return action()
        except Exception as error:
            if INJECTED_FAILURE_MESSAGE not in str(error):
                raise


def replay_with_interruptions(
    service_factory: Callable[[], Service], data_dir: str, slices: Slicing
) -> Service:
    """Stop after the first slice, then fail in the second batch. Restarts use new instances."""

    def resume(max_slices: int | None = None) -> Service:
        service = service_factory()
        initial_streams = read_table_streams(
            service.spark, data_dir, service.reads_first
        )
        table_reader = partial(read_table, service.spark, data_dir)
        replay = create_replay(service, service.folder / "replay", table_reader, slices)
        run_replay(service, replay, initial_streams, max_slices, max_partitions=2)
        return service

    with failing_after_each_write_of(1, service_factory().folder):
        retry_on_injected_failure(lambda: resume(max_slices=1))
        retry_on_injected_failure(resume)
    return service_factory()
