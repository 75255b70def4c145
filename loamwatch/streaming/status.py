"""Streaming queries that track each location's latest reading and alert state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loamwatch.deployment import Deployment
from loamwatch.functions.alerts import ALERTS
from loamwatch.operators.duplicates import latest_per_key
from loamwatch.operators.monitoring import (
    ALERT_KEY,
    alert_changes,
    merge_statuses,
    get_latest_messages,
    flag_stale_locations,
)
from loamwatch.sinks.base import BatchLoad
from loamwatch.sinks.outputs import ALERT_CHANGES, LIVE_STATUS
from loamwatch.sources.messages import OBSERVED_COLUMNS
from loamwatch.streaming.holding import Due, start_when_due
from loamwatch.streaming.runner import make_cached_writer


def start_live_status(deployment: Deployment) -> StreamingQuery:
    """Maintain each location's latest raw reading and staleness flag.

    Any batch can make other locations stale, so all rows are re-evaluated on each upsert.
    A query with a new checkpoint reprocesses old messages, which do not overwrite the stored ones.
    """
    table = deployment.lake.table(LIVE_STATUS)

    def write_batch(changed_df: DataFrame, load: BatchLoad) -> None:
        table.replace(flag_stale_locations(merge_statuses(table.read(), changed_df)))

    latest_df = get_latest_messages(deployment.messages(OBSERVED_COLUMNS))
    return deployment.runner.for_each_batch(
        LIVE_STATUS.name, latest_df, "update", make_cached_writer(write_batch)
    )


def start_alert_changes(deployment: Deployment) -> StreamingQuery:
    """Append each alert start and end transition once no late message can precede it.

    Messages are buffered until then, so batches are processed in event-time order. Only active
    alerts are saved as state for the next batch.
    """
    columns = ("location", *sorted({alert.measure for alert in ALERTS}))
    name = ALERT_CHANGES.name
    snapshot_store = deployment.runner.carried_rows(
        deployment.spark, name, ALERT_CHANGES.schema
    )

    def write_batch(due: Due, load: BatchLoad) -> None:
        active_alerts_df = snapshot_store.read(before=load.number)

        def save_active_alerts(changes_df: DataFrame, load: BatchLoad) -> None:
            history_df = active_alerts_df.unionByName(changes_df)
            latest_df = latest_per_key(
                history_df, ALERT_KEY, F.struct("event_ts", "message_id")
            )
            snapshot_store.write(
                latest_df.where(F.col("transition") == "raised"), load.number
            )

        write_changes = deployment.lake.table(ALERT_CHANGES).merge
        make_cached_writer(write_changes, save_active_alerts)(
            alert_changes(due.readings, active_alerts_df), load
        )

    return start_when_due(deployment, name, columns, write_batch)
