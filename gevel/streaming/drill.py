"""Fault injection: test how streaming writers recover from failures around a commit, using real storage."""

from collections import Counter
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import partial
from threading import RLock
from typing import NoReturn

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, lit, row_number, unix_date

from gevel.functions.columns import alias_columns
from gevel.plans.crawler import LINKS_PER_CRAWLER, create_scratch_crawler
from gevel.plans.table import scratch_table
from gevel.plans.writer import LEDGER, WRITE_LOG, Writer
from gevel.sources.store import Change, Store, run_concurrently
from gevel.sources.tables import DATA_QUEUE, SEARCH_PAGES, WRITE_FAULTS
from gevel.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    Replay,
    await_idle,
    start_low_latency_stream,
)

WRITERS = ("Writer-a", "Writer-b")

# Each fault forces a query restart, so a simulation with more faults than this would take too long.
MAX_FAULTS = 10_000


class DrillFault(RuntimeError):
    """A failure raised deliberately by a simulation."""


class _FaultyStore(Store):
    """Fails one write per entry in ``faults``, after its files are staged but before they are committed."""

    def __init__(self, store: Store, faults: list[str]):
        super().__init__(store.spark, store.location)
        self.faults = faults

    def _write(self, change: Change, staging_dir: str) -> None:
        super()._write(change, staging_dir)
        if self.faults and "writes_succeeded" in change.counters:
            raise DrillFault(self.faults.pop(0))


class _LockingStore(_FaultyStore):
    """Holds ``lock`` to plan, write and commit a change. The lock must be reentrant, as compaction reacquires it."""

    def __init__(self, store: Store, lock: AbstractContextManager):
        super().__init__(store, [])
        self._turn = lock

    def update(self, plan: Callable[[], Change | None]) -> Counter:
        with self._turn:
            return super().update(plan)


class _CrashingWriter(Writer):
    """Commits a batch to the store, then crashes before Spark checkpoints the batch as complete."""

    def process(self, batch: DataFrame, reader: str, batch_id: int) -> NoReturn:
        super().process(batch, reader, batch_id)
        raise DrillFault("the job crashed")


def simulate_crash_recovery(
    store: Store, data_queue: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Stream a queue into a store, recovering from a failed write in the first batch and a crash after the second."""
    replay = Replay.in_order(data_queue, num_batches)
    faulty_writers = [
        Writer(_FaultyStore(store, ["the write failed"])),
        _CrashingWriter(store),
    ]
    for batch in replay.batches:
        replay.deliver(batch)
        if faulty_writers:
            _run_succeeds(partial(faulty_writers.pop(0).run, replay.inbox))
        Writer(store).run(replay.inbox)


def simulate_write_faults(
    store: Store,
    data_queue: DataFrame,
    faults: DataFrame,
    writer_names: tuple[str, ...] = WRITERS,
) -> None:
    """Replay a queue in daily batches, sharded across the named writers, and inject their recorded faults.

    Faults are injected in chronological order. Each fails one write of the matching writer and day, and the writer is
    restarted until its batch is committed.

    The writers validate messages in parallel, but a lock serializes their writes. They all receive a day's batch at
    once, so without it a listing in two shards would force the slower writer to repeat its whole lookup and write.
    """
    sorted_faults_df = faults.filter(col("writer").isin(*writer_names)).orderBy(
        "occurred_at", "fault_id"
    )
    fault_rows = sorted_faults_df.select(
        "writer", "error", _epoch_day("occurred_at").alias("day")
    ).take(MAX_FAULTS + 1)
    if len(fault_rows) > MAX_FAULTS:
        raise ValueError(f"a drill takes at most {MAX_FAULTS} faults")
    replay = Replay(data_queue, _epoch_day("pushed_at"))
    lock = RLock()
    writers = [
        Writer(_LockingStore(store, lock), name, shard, len(writer_names))
        for shard, name in enumerate(writer_names)
    ]
    queries = {
        writer: start_low_latency_stream(writer, replay.inbox) for writer in writers
    }
    try:
        for day in replay.batches:
            for writer in writers:
                writer.store.faults = [
                    row.error or ""
                    for row in fault_rows
                    if (row.writer, row.day) == (writer.name, day)
                ]
            replay.deliver(day)
            for writer in writers:
                while not _run_succeeds(partial(await_idle, queries[writer])):
                    queries[writer].stop()
                    queries[writer] = start_low_latency_stream(writer, replay.inbox)
    finally:
        for query in queries.values():
            query.stop()
    store.refresh()


def _epoch_day(timestamp_col: str) -> Column:
    return unix_date(col(timestamp_col).cast("date"))


def _run_succeeds(action: Callable) -> bool:
    try:
        action()
    except StreamingQueryException as exc:
        if DrillFault.__name__ not in str(exc):
            raise
        return False
    return True


def count_output(
    crawler_store: Store, writer_store: Store, writer_names: tuple[str, ...] = ()
) -> DataFrame:
    """Count new links per crawler and successful and failed writes per writer, including idle ``writer_names``."""
    writers_df = writer_store.spark.createDataFrame(
        [(name,) for name in writer_names], "writer string"
    )
    attempts_df = writer_store.read(WRITE_LOG).unionByName(
        writers_df, allowMissingColumns=True
    )
    outcomes = {"writes_succeeded": "success", "writes_failed": "failure"}
    counts = (
        count_if(col("outcome") == outcome).alias(name)
        for name, outcome in outcomes.items()
    )
    writer_totals_df = attempts_df.groupBy(*alias_columns(worker="writer")).agg(*counts)

    def unpivot_counters(role: str, totals_df: DataFrame) -> DataFrame:
        return totals_df.unpivot("worker", None, "counter", "value").withColumn(
            "role", lit(role)
        )

    counters_df = unpivot_counters(
        "crawler", crawler_store.read(LINKS_PER_CRAWLER)
    ).union(unpivot_counters("writer", writer_totals_df))
    return counters_df.select("worker", "counter", "role", "value")


def _table_after_faults(spark: SparkSession, data_dir: str) -> Store:
    store = scratch_table(spark, data_dir)
    simulate_write_faults(
        store, DATA_QUEUE.load(spark, data_dir), WRITE_FAULTS.load(spark, data_dir)
    )
    return store


def writer_restart_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the writer through a failed write and a crash, and return its ledger, which has each message exactly once."""
    store = scratch_table(spark, data_dir)
    simulate_crash_recovery(store, DATA_QUEUE.load(spark, data_dir))
    return store.read(LEDGER)


def writer_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two writers on the data queue with the recorded faults injected, and return the log of write attempts."""
    attempt = row_number().over(
        Window.partitionBy("writer", "first_seq").orderBy("attempted_at")
    )
    log_df = _table_after_faults(spark, data_dir).read(WRITE_LOG)
    return log_df.select(
        "writer",
        "first_seq",
        attempt.alias("attempt"),
        "last_seq",
        "size",
        "outcome",
        "error",
    )


def worker_output_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crawler, and two writers with the recorded faults injected, and return the counters per worker."""
    crawler = create_scratch_crawler(spark, data_dir)
    jobs = [
        partial(crawler.run, SEARCH_PAGES.inside(data_dir)),
        partial(_table_after_faults, spark, data_dir),
    ]
    _, writer_store = run_concurrently(spark, jobs)
    return count_output(crawler.store, writer_store, WRITERS)
