"""Start checkpointed streaming queries and wait for them to finish."""

import time
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from loamwatch.concurrency import run_concurrently
from loamwatch.functions.times import to_interval_string
from loamwatch.schemas import DATE_PARTITION_COLUMN
from loamwatch.session import (
    get_unset_defaults,
    get_local_mode_settings,
    temporary_settings,
)
from loamwatch.sinks.base import BatchLoad
from loamwatch.sinks.parquet import DatedFolder, SnapshotStore
from loamwatch.workspace import cached, working_files

BatchWriter = Callable[[DataFrame, BatchLoad], None]

# Applied unless already set in the session config.
_STATE_STORE_DEFAULTS = {
    # State can grow far larger than the heap when processing a backlog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Session windows shuffle by location only, so merge a hot location's events before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# No-data micro-batches emit no updates, and the next batch with input evicts expired state anyway.
_UPDATE_MODE_DEFAULTS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# Spark disables AQE for stateful queries, but a batch's joins and writes need it for skewed keys.
_AQE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_POLL_SECONDS = 0.02

# Held while the session config is temporarily overridden to start a query.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class QueryRunner:
    """Starts named queries, each with its own checkpoint directory under ``checkpoints``.

    With a trigger ``interval``, a query runs until it is stopped. Without one, it processes the
    available data and terminates, resuming from its checkpoint when restarted.
    """

    checkpoints: str
    interval: timedelta | None = None

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: BatchWriter,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``write_batch``.

        ``write_batch`` must consume the whole batch once; see :func:`make_cached_writer`. If it
        raises, the query fails with the batch uncommitted. After a restart, the batch is replayed
        as the same load.
        """
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            partial(_run_batch, write_batch)
        )
        defaults = _STATE_STORE_DEFAULTS | (
            _UPDATE_MODE_DEFAULTS if output_mode == "update" else {}
        )
        return self._start(name, writer, stream_df.sparkSession, defaults)

    def append_to_files(
        self, stream_df: DataFrame, sink: DatedFolder
    ) -> StreamingQuery:
        """Append a stateless stream via Spark's file sink, whose log gives exactly-once output."""
        writer = (
            sink.arrange(stream_df)
            .writeStream.format("parquet")
            .partitionBy(DATE_PARTITION_COLUMN)
        )
        writer = writer.option("path", sink.path)
        return self._start(sink.output.name, writer, stream_df.sparkSession, {})

    def relay(
        self, name: str, stream_df: DataFrame
    ) -> tuple[StreamingQuery, DataFrame]:
        """Materialize a stream for reuse, returning the writing query and a stream of its output.

        Without an ``interval`` this blocks, since downstream queries only read available data.
        """
        spark = stream_df.sparkSession
        path = f"{self.checkpoints}/{name}/relayed"
        writer = stream_df.writeStream.format("parquet").option("path", path)
        query = self._start(name, writer, spark, {})
        if self.interval is None:
            query.awaitTermination()
        return query, spark.readStream.schema(stream_df.schema).parquet(path)

    def carried_rows(
        self, spark: SparkSession, name: str, schema: StructType
    ) -> SnapshotStore:
        """Return the store for a query's cross-batch state, located in its checkpoint directory."""
        return SnapshotStore(spark, f"{self.checkpoints}/{name}/carried", schema)

    def _start(
        self,
        name: str,
        writer: DataStreamWriter,
        spark: SparkSession,
        defaults: Mapping[str, str],
    ) -> StreamingQuery:
        """Start a query, which keeps a copy of the session config with ``defaults`` added."""
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=to_interval_string(self.interval))
        # Make the name unique, since several deployments may run the same query in one session.
        query_name = f"{name}_{zlib.crc32(self.checkpoints.encode()):08x}"
        settings = {**get_local_mode_settings(spark), **defaults}
        with _QUERY_START_LOCK, temporary_settings(
            spark, get_unset_defaults(spark, settings)
        ):
            return writer.start(
                queryName=query_name, checkpointLocation=f"{self.checkpoints}/{name}"
            )


def _run_batch(write_batch: BatchWriter, batch_df: DataFrame, number: int) -> None:
    spark = batch_df.sparkSession
    load = BatchLoad(
        spark.sparkContext.getLocalProperty("sql.streaming.queryId"), number
    )
    with temporary_settings(spark, _AQE_SETTINGS), working_files(spark):
        write_batch(batch_df, load)


def make_cached_writer(*writers: BatchWriter) -> BatchWriter:
    """Return a writer that caches each batch and, if non-empty, runs ``writers`` concurrently."""

    def write_batch(batch_df: DataFrame, load: BatchLoad) -> None:
        with cached(batch_df):
            if batch_df.count():
                write_tasks = [partial(writer, batch_df, load) for writer in writers]
                run_concurrently(batch_df.sparkSession, *write_tasks)

    return write_batch


def wait_until_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all data written to its source before this call."""
    # The first call can return early if its source poll began before the write was complete.
    query.processAllAvailable()
    query.processAllAvailable()


def run_together(
    query_starters: Sequence[Callable[[], StreamingQuery]],
    on_termination: Callable[
        [StreamingQuery], object
    ] = StreamingQuery.awaitTermination,
) -> None:
    """Start the queries and wait for all of them to terminate.

    ``on_termination`` is called on each query as it terminates. If it raises, as it does by default
    for a failed query, the remaining queries are stopped.
    """
    queries: list[StreamingQuery] = []
    try:
        for start_query in query_starters:
            queries.append(start_query())
        while queries:
            time.sleep(_POLL_SECONDS)
            for query in [query for query in queries if not query.isActive]:
                queries.remove(query)
                on_termination(query)
    finally:
        for query in queries:
            query.stop()
