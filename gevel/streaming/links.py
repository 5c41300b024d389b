"""Streaming jobs that deduplicate links and match them to scraped records.

State is kept in a table in the job's store rather than in Spark's state store. Built-in deduplication keeps an
arbitrary duplicate within a batch, and a stream-stream join would pair all links of a promoted listing with all its records.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gevel import site
from gevel.functions.columns import alias_columns
from gevel.functions.times import (
    HOUR,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from gevel.operators.evaluation import Materialized, materialize
from gevel.operators.joins import first_per_key, prefilter
from gevel.operators.ordered import forward_asof_join
from gevel.plans.queues import decode_links, pushed_links, pushed_urls
from gevel.plans.stage import Stage
from gevel.sources.inputs import stream_input
from gevel.sources.store import Change, Store
from gevel.sources.tables import DATA_QUEUE, LINK_QUEUE, Table
from gevel.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    Replay,
    replay_batches,
    replay_rows,
)

# The deduplicated link queue. Its link column also serves as the deduplication state.
FIRST_LINKS = LINK_QUEUE.extended(link="string").keyed("link")

PUSHES = (
    Table("pushes", LINK_QUEUE.fields[:2])
    .extended(url="string", is_link="boolean")
    .keyed("pushed_at")
)
# Each link's best match as of a batch. A late-arriving record appends a better match for the same link.
MATCHES = Table.declare(
    "matches", link_seq="bigint", record_seq="bigint", wait_seconds="double"
)


class RepeatFilter(Stage):
    """Emits the first message for each link and drops all later duplicates, with no time limit."""

    name = "repeat-filter"
    source = LINK_QUEUE

    def prepare(self, batch: DataFrame) -> Materialized:
        messages_df = (
            decode_links(batch).filter("state = 'ok'").select(*FIRST_LINKS.columns)
        )
        return materialize(first_per_key(messages_df, ["link"], ["seq"]))

    def plan(self, deduped: Materialized) -> Change:
        seen_df = prefilter(
            self.store.read(FIRST_LINKS).select("link"),
            deduped.rows.select("link"),
            deduped.count,
        )
        change = Change()
        change.append[FIRST_LINKS] = change.counting(
            deduped.rows.join(seen_df, "link", "left_anti"), passed=count("*")
        )
        return change

    def passed_links(self) -> DataFrame:
        """Return the decoded messages of the deduplicated output queue."""
        messages_df = decode_links(self.store.refresh().read(LINK_QUEUE))
        return messages_df.select(
            col("link").alias("url"), "seq", "pushed_at", "sender", "area"
        )


class LinkMatcher(Stage):
    """Matches each link to the next record with the same URL within ``max_wait_hours``. Either stream may lag."""

    name = "link-matcher"
    source = LINK_QUEUE

    def __init__(
        self,
        store: Store,
        data_queue: str,
        max_wait_hours: int = 6,
        host: str = site.HOST,
    ):
        super().__init__(store)
        self.data_queue = data_queue
        self.max_wait_hours = max_wait_hours
        self.host = host

    def arrivals(self, location: str, batch_bytes: int | None) -> DataFrame:
        links_df = pushed_links(super().arrivals(location, batch_bytes), self.host)
        records_df = pushed_urls(
            stream_input(self.store.spark, self.data_queue, DATA_QUEUE, batch_bytes)
        )
        return links_df.withColumn("is_link", lit(True)).unionByName(
            records_df.withColumn("is_link", lit(False))
        )

    def prepare(self, batch: DataFrame) -> Materialized:
        hour = time_bucket_index(col("pushed_at"), HOUR)
        return materialize(batch, first_hour=F.min(hour), last_hour=F.max(hour))

    def plan(self, events: Materialized) -> Change:
        window_start = time_bucket_start(
            lit(events.measures["first_hour"] - self.max_wait_hours), HOUR
        )
        window_end = time_bucket_start(
            lit(events.measures["last_hour"] + self.max_wait_hours + 1), HOUR
        )
        in_window_df = self.store.read(PUSHES).filter(
            col("pushed_at").between(window_start, window_end)
        )
        history_df = prefilter(in_window_df, events.rows.select("url"), events.count)
        combined_df = events.rows.withColumn("is_new", lit(True)).unionByName(
            history_df, allowMissingColumns=True
        )

        order_cols = ["pushed_at", "seq"]
        joined_df = forward_asof_join(
            combined_df.filter("is_link"),
            combined_df.filter("NOT is_link"),
            "url",
            order_cols,
            order_cols,
        )
        wait_seconds = seconds_between(col("pushed_at"), col("answer.pushed_at"))
        new_pairs_df = joined_df.filter("is_new OR answer.is_new").filter(
            wait_seconds <= self.max_wait_hours * HOUR
        )
        matches_df = new_pairs_df.select(
            *alias_columns(
                link_seq="seq", record_seq="answer.seq", wait_seconds=wait_seconds
            )
        )
        return Change(
            append={PUSHES: events.rows, MATCHES: matches_df},
            counters={"pushes": events.count},
        )

    def matched_links(self) -> DataFrame:
        """Return every link so far with its matched record and wait time. Both are null for unmatched links."""
        links_df = (
            self.store.refresh()
            .read(PUSHES)
            .filter("is_link")
            .select(col("seq").alias("link_seq"))
        )
        best_matches_df = first_per_key(
            self.store.read(MATCHES), ["link_seq"], ["wait_seconds", "record_seq"]
        )
        return links_df.join(best_matches_df, "link_seq", "left")


def stream_first_seen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the link queue as a stream with no state expiry, and return the first message for each link."""
    stage = RepeatFilter(Store.scratch(spark, "first-links"))
    replay_rows(stage, LINK_QUEUE.load(spark, data_dir))
    return stage.passed_links()


def stream_link_record_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both queues and return each link's wait time, or null if no record matches within six hours."""
    links, records = (
        Replay.in_order(table.load(spark, data_dir))
        for table in (LINK_QUEUE, DATA_QUEUE)
    )

    def deliver_batch(batch_id: int) -> None:
        links.deliver(batch_id)
        records.deliver(batch_id)

    matcher = LinkMatcher(Store.scratch(spark, "link-matches"), records.inbox)
    replay_batches(
        matcher,
        links.inbox,
        [partial(deliver_batch, batch_id) for batch_id in range(DEFAULT_NUM_BATCHES)],
    )
    return matcher.matched_links()
