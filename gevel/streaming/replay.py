"""Replay an archived queue, log or page table as a stream, to rebuild a stage's output or to test a change."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from gevel.operators.evaluation import ensure_parallelism
from gevel.plans.stage import Stage
from gevel.sources.files import Folder, scratch_location

DEFAULT_NUM_BATCHES = 3


class Replay:
    """Stages rows as numbered ``batches`` and delivers them to an ``inbox`` directory one batch at a time.

    All batches are staged in a single partitioned write, and each is delivered atomically with one rename.
    """

    def __init__(self, rows: DataFrame, batch_id: Column):
        self._folder = Folder(
            rows.sparkSession, scratch_location(rows.sparkSession, "replay")
        )
        self._folder.make("inbox")
        self.inbox = self._folder / "inbox"

        observation = Observation()
        batched_df = rows.withColumn("batch", batch_id).observe(
            observation, collect_set("batch").alias("batches")
        )
        batched_df.write.partitionBy("batch").parquet(self._folder / "waiting")
        self.batches = sorted(observation.get["batches"])

    @classmethod
    def in_order(
        cls, rows: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
    ) -> "Replay":
        """Split rows into batches of similar size, using approximate quantiles of the first column."""
        order_column = rows.columns[0]
        boundaries = rows.approxQuantile(
            order_column, [i / num_batches for i in range(1, num_batches)], 0.01
        )
        batch_id = sum(
            ((col(order_column) > boundary).cast("int") for boundary in boundaries),
            lit(0),
        )
        return cls(ensure_parallelism(rows, splits_per_core=num_batches), batch_id)

    def deliver(self, batch_id: int) -> None:
        """Move a batch into the inbox, unless it is empty."""
        if batch_id in self.batches:
            self._folder.rename(f"waiting/batch={batch_id}", f"inbox/batch-{batch_id}")

    def deliveries(self) -> list[Callable]:
        """Return one delivery callback per batch, in batch order."""
        return [partial(self.deliver, batch_id) for batch_id in self.batches]


def start_low_latency_stream(stage: Stage, location: str) -> StreamingQuery:
    """Start a stage with no trigger delay and no batch size limit.

    The files in a delivery are unordered, so they must be processed in the same micro-batch.
    """
    return stage.follow(location, every_seconds=0, batch_bytes=None)


def replay_batches(stage: Stage, inbox: str, deliveries: list[Callable]) -> None:
    """Process deliveries one at a time, stopping the query halfway and restarting it from its checkpoint."""
    midpoint = len(deliveries) // 2
    for run_deliveries in filter(None, (deliveries[:midpoint], deliveries[midpoint:])):
        query = start_low_latency_stream(stage, inbox)
        try:
            for deliver in run_deliveries:
                deliver()
                await_idle(query)
        finally:
            query.stop()


def await_idle(query: StreamingQuery) -> None:
    """Block until a running query has processed all input that arrived before this call."""
    # The first call can return early if a source listing was already in progress when the latest files arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def replay_rows(
    stage: Stage, rows: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Stream all rows through a stage."""
    replay = Replay.in_order(rows, num_batches)
    replay_batches(stage, replay.inbox, replay.deliveries())
