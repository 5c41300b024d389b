"""Streaming monitors over the request log.

Requests may arrive days late and must still be counted, so there is no watermark. Requests are deduplicated by id
using Spark's on-disk state store. Each micro-batch only appends its own windows or spans, without reading earlier
ones; these partial aggregates are merged when the table is read or compacted.
"""

from abc import ABC

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from gevel.functions.columns import alias_columns
from gevel.functions.responses import worker_role
from gevel.functions.times import (
    MINUTE,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from gevel.operators.evaluation import Materialized, materialize
from gevel.plans.stage import Stage
from gevel.plans.traffic import health_aggregates
from gevel.plans.workers import flag_requests
from gevel.session import apply_default_settings
from gevel.sources.store import Change, Store
from gevel.sources.tables import FETCH_LOG, Table
from gevel.streaming.replay import replay_rows

WINDOW_SECONDS = 5 * MINUTE
SESSION_GAP_SECONDS = 10 * MINUTE

# Deduplication state never expires, so an in-memory state store would outgrow the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _sum_window_counts(windows: DataFrame) -> DataFrame:
    return windows.groupBy("window_start", "role").agg(
        *(F.sum(name).alias(name) for name in health_aggregates())
    )


def _merge_sessions(spans: DataFrame) -> DataFrame:
    worker_window = Window.partitionBy("worker").orderBy("started_at")
    active_until = F.max("last_request_at").over(
        worker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "resumes",
        seconds_between(active_until, col("started_at")) > SESSION_GAP_SECONDS,
    )
    return _merge_session_groups(
        flagged_df.withColumn("group", count_if("resumes").over(worker_window))
    )


FETCH_HEALTH = Table.declare(
    "fetch_health",
    window_start="timestamp_ntz",
    role="string",
    requests="bigint",
    status_200="bigint",
    status_403="bigint",
    status_429="bigint",
    no_response="bigint",
    captchas="bigint",
    outages="bigint",
).keyed("window_start", combine=_sum_window_counts)

WORKER_SESSIONS = Table.declare(
    "worker_sessions",
    worker="string",
    started_at="timestamp_ntz",
    last_request_at="timestamp_ntz",
    requests="bigint",
    blocked="bigint",
).keyed("worker", combine=_merge_sessions)


class _RequestMonitor(Stage, ABC):
    source = FETCH_LOG

    def arrivals(self, location: str, batch_bytes: int | None) -> DataFrame:
        apply_default_settings(self.store.spark, _ROCKSDB_STATE_SETTINGS)
        return flag_requests(super().arrivals(location, batch_bytes)).dropDuplicates(
            ["request_id"]
        )


class HealthMonitor(_RequestMonitor):
    """Counts requests and their outcomes per role and five-minute window; late requests update their window."""

    name = "health-monitor"

    def prepare(self, batch_df: DataFrame) -> Materialized:
        window_start = time_bucket_start(
            time_bucket_index(col("fetched_at"), WINDOW_SECONDS), WINDOW_SECONDS
        )
        windows = batch_df.groupBy(
            *alias_columns(window_start=window_start, role=worker_role())
        )
        return materialize(
            windows.agg(*alias_columns(**health_aggregates())),
            requests=F.sum("requests"),
        )

    def plan(self, windows: Materialized) -> Change:
        return Change(
            append={FETCH_HEALTH: windows.rows}, counters=dict(windows.measures)
        )


class SessionMonitor(_RequestMonitor):
    """Sessionizes each worker's requests; a late request may merge two existing sessions."""

    name = "session-monitor"

    def prepare(self, batch_df: DataFrame) -> Materialized:
        """Pre-aggregate requests into ten-minute buckets, leaving at most 144 rows per worker per day.

        This is safe because requests in the same bucket always belong to the same session.
        """
        time_columns = alias_columns(
            started_at="fetched_at", last_request_at="fetched_at"
        )
        spans = batch_df.select(
            "worker",
            *time_columns,
            *alias_columns(requests=lit(1), blocked=col("blocked").cast("int"))
        )
        bucketed_df = spans.withColumn(
            "group", time_bucket_index(col("started_at"), SESSION_GAP_SECONDS)
        )
        return materialize(
            _merge_session_groups(bucketed_df), requests=F.sum("requests")
        )

    def plan(self, partial_sessions: Materialized) -> Change:
        return Change(
            append={WORKER_SESSIONS: partial_sessions.rows},
            counters=dict(partial_sessions.measures),
        )


def _merge_session_groups(spans: DataFrame) -> DataFrame:
    aggregates = alias_columns(
        started_at=F.min("started_at"),
        last_request_at=F.max("last_request_at"),
        requests=F.sum("requests"),
        blocked=F.sum("blocked"),
    )
    return spans.groupBy("worker", "group").agg(*aggregates).drop("group")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log as a stream and return health metrics per five-minute window."""
    monitor = HealthMonitor(Store.scratch(spark, "fetch-health"))
    replay_rows(monitor, FETCH_LOG.load(spark, data_dir))
    return monitor.store.read(FETCH_HEALTH)


def stream_worker_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log as a stream and return each worker's sessions, to help detect idle or dead workers."""
    monitor = SessionMonitor(Store.scratch(spark, "worker-sessions"))
    replay_rows(monitor, FETCH_LOG.load(spark, data_dir))
    return monitor.store.read(WORKER_SESSIONS)
