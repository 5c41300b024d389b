"""Crawler stage: extract listing links from search pages and enqueue those not already seen or stored."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from gevel import site
from gevel.functions.columns import alias_columns
from gevel.functions.payloads import encode_json_object
from gevel.functions.responses import is_captcha, is_outage, status_counts
from gevel.functions.urls import to_absolute_url, area_slug, link_of
from gevel.operators.evaluation import Materialized, materialize
from gevel.operators.joins import lookup_join, prefilter
from gevel.plans.pages import extract_links
from gevel.plans.queues import decode_links
from gevel.plans.stage import Stage
from gevel.sources.files import scratch_location
from gevel.sources.inputs import open_input, read_input
from gevel.sources.store import Change, Store
from gevel.sources.tables import LINK_QUEUE, LISTINGS, SEARCH_PAGES, SEEN_LINKS, Table

# The link queue schema, extended with the fetch ID of the search page that each link was found on.
QUEUED_LINKS = LINK_QUEUE.extended(fetch_id="bigint")

# Number of new links discovered by each crawler worker.
LINKS_PER_CRAWLER = Table.declare(
    "links_per_crawler", worker="string", new_links="bigint"
).keyed(
    "worker",
    combine=lambda df: df.groupBy("worker").agg(F.sum("new_links").alias("new_links")),
)


class Crawler(Stage):
    """Stage that enqueues new links. The link queue and the seen set share a store, so both are updated atomically."""

    name = "crawler"
    source = SEARCH_PAGES

    def __init__(
        self,
        store: Store,
        stored_listings: Callable[[], DataFrame],
        host: str = site.HOST,
    ):
        super().__init__(store)
        self.stored_listings = stored_listings
        self.host = host

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        output: str,
        listings: str,
        seen_links: str | None = None,
        host: str = site.HOST,
    ) -> "Crawler":
        """Open a crawler that writes to ``output``, seeding its seen set from ``seen_links`` if given."""
        store = Store(spark, output)
        if seen_links:
            store.seed(SEEN_LINKS, read_input(spark, seen_links, SEEN_LINKS))
        return cls(store, open_input(spark, listings, LISTINGS), host)

    def prepare(self, batch: DataFrame) -> Materialized:
        pages = extract_links(
            batch.select("fetch_id", "worker", "area", "fetched_at", "status", "html")
        )
        return _materialize_pages(
            pages,
            captchas=count_if(is_captcha()),
            outages=count_if(is_outage()),
            **status_counts()
        )

    def plan(self, pages: Materialized) -> Change:
        links = _distinct_links(
            pages, self.store.read(SEEN_LINKS), self.stored_listings(), self.host
        )
        next_seq = (self.store.position(QUEUED_LINKS.name) or 0) + 1
        new_links = materialize(
            links.filter("NOT stored AND NOT seen")
            .select("link", "first_page.*")
            .orderBy("fetch_id", "link")
            .withColumn("seq", monotonically_increasing_id() + next_seq),
            last_seq=F.max("seq"),
        )
        worker_increments = pages.rows.selectExpr("worker", "0 AS new_links").union(
            new_links.rows.selectExpr("worker", "1")
        )
        changes = Change(
            counters={"pages": pages.count, "new_links": new_links.count}
            | pages.measures
        )
        changes.append[LINKS_PER_CRAWLER] = LINKS_PER_CRAWLER.combine(worker_increments)
        if new_links.count:
            payload = encode_json_object(
                sender=col("worker"), url=col("link"), area=area_slug(col("area"))
            )
            changes.append[QUEUED_LINKS] = new_links.rows.withColumns(
                {"pushed_at": col("fetched_at"), "payload": payload}
            )
            changes.append[SEEN_LINKS] = new_links.rows.select(col("link").alias("url"))
            changes.positions[QUEUED_LINKS.name] = new_links.measures["last_seq"]
        return changes

    def queued_links(self) -> DataFrame:
        """Return the decoded messages from the output queue."""
        messages = decode_links(self.store.refresh().read(QUEUED_LINKS))
        return messages.select(col("link").alias("url"), "fetch_id", "sender", "area")


def count_link_yield(
    search_pages: DataFrame,
    seen_links: DataFrame,
    listings: DataFrame,
    host: str = site.HOST,
) -> DataFrame:
    """Count each search page's links by status: stored, known (from the seen set or an earlier page), or new."""
    pages = _materialize_pages(extract_links(search_pages.drop("url", "status")))
    link_statuses = _distinct_links(pages, seen_links, listings, host).select(
        "link",
        "stored",
        when(~col("stored") & ~col("seen"), col("first_page.fetch_id")).alias("new_on"),
    )
    page_links = pages.rows.select(
        "fetch_id", "worker", "page_number", explode_outer("links").alias("link")
    )
    total_count = count("link")
    stored_count = count_if("stored")
    new_count = count_if(col("new_on") == col("fetch_id"))
    return (
        lookup_join(page_links, link_statuses, ["link"], "left")
        .groupBy("fetch_id", "worker", "page_number")
        .agg(
            *alias_columns(
                links=total_count,
                stored_links=stored_count,
                known_links=total_count - stored_count - new_count,
                new_links=new_count,
            )
        )
    )


def _materialize_pages(pages: DataFrame, **measures) -> Materialized:
    return materialize(
        pages, links=coalesce(F.sum(array_size("links")), lit(0)), **measures
    )


def _distinct_links(
    pages: Materialized, seen_links: DataFrame, listings: DataFrame, host: str
) -> DataFrame:
    """Deduplicate the pages' links, returning each with its ``first_page`` and its ``seen`` and ``stored`` flags.

    One aggregation over the union of all three sources replaces a deduplication and two joins. Partial aggregation
    reduces a hot key, such as a promoted link that appears on every page, to one row per task before the single shuffle.
    """
    page = struct("fetch_id", "worker", "area", "fetched_at")
    page_links = pages.rows.select(explode("links").alias("link"), page.alias("page"))
    max_links = pages.measures["links"]
    seen_df = prefilter(
        seen_links, page_links.select(col("link").alias("url")), max_links
    )
    stored_df = prefilter(
        listings,
        page_links.select(to_absolute_url(col("link"), host).alias("url")),
        max_links,
    )
    known_links = seen_df.select(
        col("url").alias("link"), lit(False).alias("in_table")
    ).unionByName(
        stored_df.select(
            link_of(col("url"), host).alias("link"), lit(True).alias("in_table")
        )
    )
    in_table = col("in_table")
    return (
        page_links.unionByName(known_links, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            *alias_columns(
                first_page=F.min("page"),
                seen=count_if(~in_table) > 0,
                stored=count_if(in_table) > 0,
            )
        )
        .filter("first_page IS NOT NULL")
    )


def create_scratch_crawler(spark: SparkSession, data_dir: str) -> Crawler:
    """Create a crawler with an empty queue and its own copy of the seen set in ``data_dir``."""
    output = scratch_location(spark, "crawler")
    return Crawler.open(
        spark, output, LISTINGS.inside(data_dir), SEEN_LINKS.inside(data_dir)
    )


def crawl_new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crawler over all search pages and return the enqueued links."""
    crawler = create_scratch_crawler(spark, data_dir)
    crawler.run(SEARCH_PAGES.inside(data_dir))
    return crawler.queued_links()


def new_links_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link yield of each search page, to help decide how many result pages to crawl."""
    return count_link_yield(
        *(table.load(spark, data_dir) for table in (SEARCH_PAGES, SEEN_LINKS, LISTINGS))
    )
