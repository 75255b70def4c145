"""Per-batch progress logging for streaming queries."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming import listener

log = logging.getLogger(__name__)

_FINAL_REPORT_TIMEOUT_SECONDS = 10


class ProgressLogger(listener.StreamingQueryListener):
    """Logs one line per batch, and a warning if the watermark dropped any rows."""

    def __init__(self) -> None:
        self.endings: dict[UUID, Event] = {}

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        """Register the query run so that its termination event can be awaited."""
        self.endings[event.runId] = Event()

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        """Log a batch's progress. Spark counts dropped rows after aggregating each window."""
        progress = event.progress
        label = f"{progress.name} batch {progress.batchId}"
        log.info(
            "%s: %d rows in %.1f s",
            label,
            progress.numInputRows,
            progress.batchDuration / 1000,
        )
        if dropped_count := sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ):
            log.warning("%s: dropped %d as too late", label, dropped_count)

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        """Signal that all of the query's progress events have been received."""
        self.endings.setdefault(event.runId, Event()).set()


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log query progress in the block. Events are asynchronous, so await the last ones on exit."""
    progress_logger = ProgressLogger()
    spark.streams.addListener(progress_logger)
    try:
        yield
    finally:
        for termination_event in list(progress_logger.endings.values()):
            termination_event.wait(_FINAL_REPORT_TIMEOUT_SECONDS)
        spark.streams.removeListener(progress_logger)
