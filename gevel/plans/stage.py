"""Base class for the crawler, scraper, writer and monitors, supporting both one-off and continuous runs."""

import logging
import zlib
from abc import ABC, abstractmethod
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gevel.operators.evaluation import Materialized
from gevel.sources.files import Folder
from gevel.sources.inputs import stream_input
from gevel.sources.store import Change, Store
from gevel.sources.tables import Table

log = logging.getLogger(__name__)

FLUSH_SECONDS = 20
# A continuous job processes a backlog in batches of about this size, oldest files first.
BATCH_BYTES = 64 << 30


class Stage(ABC):
    """Applies micro-batches of ``source`` rows to a store, checkpointing its progress there under its ``name``.

    One-off and continuous runs share a checkpoint that tracks processed files, so they can alternate and late files are
    never missed. The batch id is committed atomically with the output: a failed batch is retried, and a committed batch
    that is replayed after a crash is skipped.
    """

    name: str
    source: Table

    def __init__(self, store: Store):
        self.store = store
        self._counted = Counter()

    def arrivals(self, location: str, batch_bytes: int | None) -> DataFrame:
        """Return the input stream."""
        return stream_input(self.store.spark, location, self.source, batch_bytes)

    @abstractmethod
    def prepare(self, batch: DataFrame) -> Materialized:
        """Run the expensive per-row transformations, which don't depend on the store. Called once per batch."""

    @abstractmethod
    def plan(self, prepared: Materialized) -> Change:
        """Build the batch's change set from the store's current state. Called again after a commit conflict."""

    def with_attempt(
        self, change: Change, prepared: Materialized, error: Exception | None
    ) -> Change:
        """Record the outcome of this write attempt in the change set and return it."""
        change.counters["writes_failed" if error else "writes_succeeded"] = 1
        return change

    def process(self, batch: DataFrame, stream_id: str, batch_id: int) -> Counter:
        """Apply a micro-batch atomically and exactly once, and return its counters."""
        prepared = self.prepare(batch)

        def plan_if_needed() -> Change | None:
            if not prepared.count or self.store.position(stream_id) == batch_id:
                return None
            change = self.with_attempt(self.plan(prepared), prepared, None)
            change.append = {
                table: table.in_key_order(df) for table, df in change.append.items()
            }
            change.positions[stream_id] = batch_id
            return change

        try:
            counters = self.store.update(plan_if_needed)
        except Exception as error:
            failed_attempt = self.with_attempt(
                Change(survives=lambda _: True), prepared, error
            )
            self.store.update(lambda: failed_attempt)
            raise
        log.info("%s, batch %s: %s", self.name, batch_id, dict(counters))
        return counters

    def follow(
        self,
        location: str,
        every_seconds: float = FLUSH_SECONDS,
        batch_bytes: int | None = BATCH_BYTES,
    ) -> StreamingQuery:
        """Start a streaming query that processes new data in a folder or another stage's store at a fixed interval."""
        return self._start(
            location, batch_bytes, processingTime=f"{every_seconds} seconds"
        )

    def run(self, location: str) -> Counter:
        """Process all data added to ``location`` since the last run as one batch, and return the counters."""
        self._counted = Counter()
        self._start(location, None, availableNow=True).awaitTermination()
        return self._counted

    def _start(
        self, location: str, batch_bytes: int | None, **trigger
    ) -> StreamingQuery:
        source_hash = zlib.crc32(
            Folder(self.store.spark, location).full_name().encode()
        )
        checkpoint = Folder(
            self.store.spark,
            f"{self.store.location}/progress/{self.name}-{source_hash:08x}",
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Batch ids restart with a new checkpoint, so track them under the query id, which changes along with it.
            self._counted.update(
                self.process(
                    batch, f"stream {checkpoint.read_json('metadata')['id']}", batch_id
                )
            )

        writer = (
            self.arrivals(location, batch_bytes)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        return (
            writer.option("checkpointLocation", checkpoint.location)
            .trigger(**trigger)
            .start()
        )
