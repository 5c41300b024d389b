"""Scraper stage: parse the page of each queued link into a record on the data queue.

Pages are fetched by a separate process that populates the listing page archive. Each link is matched to the first page
fetched from its URL at or after the time the link was queued. Each batch reads only the range of the archive that can
contain its pages. Unmatched links are stored as pending and are matched only against pages that arrive later.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    to_json,
    when,
)

from gevel import site
from gevel.functions.columns import alias_columns
from gevel.functions.responses import is_captcha, status_counts
from gevel.functions.times import HOUR, time_bucket_index, time_bucket_start
from gevel.operators.evaluation import Materialized, materialize, ensure_parallelism
from gevel.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    prefilter,
    salted_join,
)
from gevel.operators.ordered import forward_asof_join
from gevel.plans.pages import extract_records
from gevel.plans.queues import decode, decode_links
from gevel.plans.stage import Stage
from gevel.session import use_small_arrow_batches
from gevel.sources.files import scratch_location
from gevel.sources.inputs import open_input, stream_input
from gevel.sources.store import Change, Store
from gevel.sources.tables import DATA_QUEUE, DETAIL_PAGES, LINK_QUEUE, Table

# The data queue schema plus lineage columns that identify each record's source link message and page.
QUEUED_RECORDS = DATA_QUEUE.extended(link_seq="bigint", fetch_id="bigint", url="string")
PENDING_LINKS = (
    Table("pending_links", LINK_QUEUE.fields).extended(url="string").keyed("url")
)
UNREADABLE_LINKS = Table("unreadable_links", LINK_QUEUE.fields).extended(state="string")

_FETCH_COLUMNS = ("url", "fetched_at", "fetch_id")


class Scraper(Stage):
    """Routes every link message to exactly one of three tables: data queue, pending links or unreadable links."""

    name = "scraper"
    source = LINK_QUEUE

    def __init__(self, store: Store, detail_pages: str, host: str = site.HOST):
        super().__init__(store)
        self.detail_pages = detail_pages
        self.host = host
        self._archive = open_input(store.spark, detail_pages, DETAIL_PAGES, nested=True)

    @classmethod
    def open(
        cls, spark: SparkSession, output: str, detail_pages: str, host: str = site.HOST
    ) -> "Scraper":
        """Create a scraper that writes to ``output`` and reads pages from the archive at ``detail_pages``."""
        return cls(Store(spark, output), detail_pages, host)

    def arrivals(self, location: str, batch_bytes: int | None) -> DataFrame:
        """Union link messages and the keys of new pages into one stream, so that either triggers a batch."""
        messages = decode_links(super().arrivals(location, batch_bytes), self.host)
        fetches = stream_input(
            self.store.spark, self.detail_pages, DETAIL_PAGES
        ).select(*_FETCH_COLUMNS)
        return messages.select(*UNREADABLE_LINKS.columns, "url").unionByName(
            fetches, allowMissingColumns=True
        )

    def prepare(self, batch: DataFrame) -> Materialized:
        return materialize(
            batch,
            messages=count("state"),
            links=count_if(col("state") == "ok"),
            pages=count("fetch_id"),
            first_hour=F.min(time_bucket_index(col("pushed_at"), HOUR)),
        )

    def plan(self, prepared: Materialized) -> Change:
        matched_seq = when(isnotnull("fetch_id"), col("seq"))
        matches = materialize(
            self._match_new_links(prepared).unionByName(
                self._match_pending_links(prepared), allowMissingColumns=True
            ),
            answered=count("fetch_id"),
            taken_up=count("file"),
            files=collect_set("file"),
            first_seq=F.min(matched_seq),
            last_seq=F.max(matched_seq),
            first_page=F.min("fetch_id"),
            last_page=F.max("fetch_id"),
        )
        num_messages = prepared.measures["messages"]
        num_matched = matches.measures["answered"]
        num_resolved = matches.measures["taken_up"]
        num_unmatched = matches.count - num_matched
        num_unreadable = num_messages - prepared.measures["links"]

        change = Change(
            counters={
                "messages": num_messages,
                "pending": num_unmatched - num_resolved,
                "unreadable": num_unreadable,
            }
        )
        if num_unmatched:
            change.append[PENDING_LINKS] = matches.rows.filter("fetch_id IS NULL")
        if num_resolved:
            change.retired = matches.measures["files"]
            affected_rows = self.store.read_with_files(PENDING_LINKS).filter(
                col("file").isin(change.retired)
            )
            resolved_links = broadcast_if_small(
                matches.rows.filter("file IS NOT NULL"), num_resolved
            )
            change.rewrite[PENDING_LINKS] = affected_rows.join(
                resolved_links, ["file", "seq"], "left_anti"
            )
        if num_unreadable:
            change.append[UNREADABLE_LINKS] = prepared.rows.filter("state != 'ok'")
        if num_matched:
            self._queue_records(change, matches)
        return change

    def _match_new_links(self, prepared: Materialized) -> DataFrame:
        links = prepared.rows.filter("state = 'ok'").select(*PENDING_LINKS.columns)
        recent_pages = self._archive().filter(
            col("fetched_at")
            >= time_bucket_start(lit(prepared.measures["first_hour"]), HOUR)
        )
        return _with_first_page(
            links,
            prefilter(recent_pages, links.select("url"), prepared.measures["links"]),
        )

    def _match_pending_links(self, prepared: Materialized) -> DataFrame:
        """Return the pending links that match a page in this batch, with the ``file`` each is stored in."""
        pending = self.store.read_with_files(PENDING_LINKS)
        pages = prepared.rows.filter("fetch_id IS NOT NULL")
        if not (prepared.measures["pages"] and self.store.counters()["pending"]):
            return pending.limit(0)
        candidates = prefilter(pending, pages.select("url"), prepared.measures["pages"])
        return _with_first_page(candidates, pages).filter("fetch_id IS NOT NULL")

    def _queue_records(self, change: Change, matches: Materialized) -> None:
        """Parse the matched pages and add their records to ``change``.

        Pages are parsed before the join, so each is parsed once however many links share it and only records are joined.
        """
        # Records reuse their link's sequence number, shifted if necessary to follow the last one already in the queue.
        last_queued_seq = self.store.position(QUEUED_RECORDS.name)
        seq_shift = (
            0
            if last_queued_seq is None
            else max(0, last_queued_seq + 1 - matches.measures["first_seq"])
        )
        links = matches.rows.select(
            "fetch_id", *alias_columns(link_seq="seq", seq=col("seq") + seq_shift)
        ).dropna()
        num_matched = matches.measures["answered"]

        in_range = col("fetch_id").between(
            matches.measures["first_page"], matches.measures["last_page"]
        )
        archive = self._archive().filter(in_range).drop("worker")
        pages = prefilter(
            ensure_parallelism(archive), links.select("fetch_id"), num_matched
        )
        message_columns = alias_columns(
            pushed_at="fetched_at", payload=to_json("record")
        )
        records = extract_records(pages).select(
            "fetch_id", "url", "status", is_captcha().alias("captcha"), *message_columns
        )
        if is_broadcastable(num_matched):
            queued = records.join(broadcast(links), "fetch_id")
        else:
            # This join reads the pages in the session of `links`, which belongs to the stream and has its own config.
            use_small_arrow_batches(links.sparkSession)
            queued = salted_join(links, records, ["fetch_id"])
        change.append[QUEUED_RECORDS] = change.counting(
            queued, captchas=count_if("captcha"), **status_counts()
        )
        change.positions[QUEUED_RECORDS.name] = matches.measures["last_seq"] + seq_shift
        change.counters["pages_scraped"] = num_matched

    def queued_records(self) -> DataFrame:
        """Return the records in the output queue, exploded to one row per link message and label."""
        records = decode(
            self.store.refresh()
            .read(QUEUED_RECORDS)
            .select("link_seq", "fetch_id", "payload")
        )
        entries = records.select(
            "link_seq", "fetch_id", explode("record").alias("label", "value")
        )
        return entries.select(
            col("link_seq").alias("seq"), "label", "fetch_id", "value"
        )


def _with_first_page(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the ``fetch_id`` of the first page fetched at or after each link was queued, or null if there is none."""
    fetches = pages.select(*_FETCH_COLUMNS)
    matched = forward_asof_join(
        links, fetches, "url", ["pushed_at", "seq"], ["fetched_at", "fetch_id"]
    )
    return matched.select(*links.columns, "answer.fetch_id")


def create_scratch_scraper(spark: SparkSession, data_dir: str) -> Scraper:
    """Create a scraper with an empty output queue that reads the listing pages in ``data_dir``."""
    return Scraper.open(
        spark, scratch_location(spark, "scraper"), DETAIL_PAGES.inside(data_dir)
    )


def scrape_queued_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scraper over the link queue and return the records that it queued."""
    scraper = create_scratch_scraper(spark, data_dir)
    scraper.run(LINK_QUEUE.inside(data_dir))
    return scraper.queued_records()
