"""Crawler, scraper and writer as streaming jobs. They reuse the batch stages, so both modes give the same results."""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc, unix_date
from pyspark.sql.streaming import StreamingQuery

from gevel.functions.columns import alias_columns
from gevel.plans.chain import STAGES, Chain, create_scratch_pipeline
from gevel.plans.crawler import create_scratch_crawler
from gevel.plans.scraper import (
    PENDING_LINKS,
    QUEUED_RECORDS,
    UNREADABLE_LINKS,
    Scraper,
    create_scratch_scraper,
)
from gevel.plans.stage import FLUSH_SECONDS
from gevel.plans.table import scratch_table
from gevel.plans.writer import Writer
from gevel.sources.store import Store, run_concurrently
from gevel.sources.tables import (
    DATA_QUEUE,
    DETAIL_PAGES,
    LINK_QUEUE,
    LISTINGS,
    SEARCH_PAGES,
)
from gevel.streaming.replay import (
    Replay,
    await_idle,
    start_low_latency_stream,
    replay_batches,
    replay_rows,
)


def start_pipeline(
    pipeline: Chain,
    stage_names: Iterable[str] = STAGES,
    trigger_seconds: float = FLUSH_SECONDS,
) -> dict[str, StreamingQuery]:
    """Start each selected stage as a streaming query with its own checkpoint. The other stages may run elsewhere."""
    return {
        name: stage.follow(location, trigger_seconds)
        for name, (stage, location) in pipeline.open(stage_names).items()
    }


def replay_pipeline(pipeline: Chain, search_pages: Replay) -> None:
    """Stream search pages through all three stages concurrently, until both queues are drained."""
    crawler, *downstream_stages = (
        replace(pipeline, search_pages=search_pages.inbox).open().values()
    )
    downstream_queries = [
        start_low_latency_stream(stage, location)
        for stage, location in downstream_stages
    ]
    try:
        replay_batches(*crawler, search_pages.deliveries())
        for query in downstream_queries:
            await_idle(query)
    finally:
        for query in downstream_queries:
            query.stop()


def read_link_states(store: Store) -> DataFrame:
    """Return each link message's state in a scraper's store: 'scraped' (with its record), 'pending' or 'unreadable'."""
    record_cols = alias_columns(
        seq="link_seq", scraped_week=_week_start("pushed_at"), record="payload"
    )
    dfs_by_state = {
        "scraped": store.read(QUEUED_RECORDS).select("url", "fetch_id", *record_cols),
        "pending": store.read(PENDING_LINKS).select("seq", "url"),
        "unreadable": store.read(UNREADABLE_LINKS).select("seq"),
    }
    labeled_dfs = (
        df.withColumn("state", lit(state)) for state, df in dfs_by_state.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    )
    return combined_df.select(
        "seq", "state", "url", "fetch_id", "scraped_week", "record"
    )


def _week_start(timestamp_col: str) -> Column:
    return trunc(col(timestamp_col).cast("date"), "week")


def retry_pending_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each week's links through the scraper before that week's pages, and return each link's final state."""
    links, pages = (
        Replay(table.load(spark, data_dir), unix_date(_week_start(timestamp_col)))
        for table, timestamp_col in (
            (LINK_QUEUE, "pushed_at"),
            (DETAIL_PAGES, "fetched_at"),
        )
    )
    weeks = sorted({*links.batches, *pages.batches})
    scraper = Scraper(Store.scratch(spark, "scraper"), pages.inbox)
    deliveries = [
        partial(replay.deliver, week) for week in weeks for replay in (links, pages)
    ]
    replay_batches(scraper, links.inbox, deliveries)
    return read_link_states(scraper.store)


def stream_crawl_new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the search pages through the crawler and return the links that it queued."""
    crawler = create_scratch_crawler(spark, data_dir)
    replay_rows(crawler, SEARCH_PAGES.load(spark, data_dir))
    return crawler.queued_links()


def stream_scrape_queued_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the link queue through the scraper and return the records that it queued."""
    scraper = create_scratch_scraper(spark, data_dir)
    replay_rows(scraper, LINK_QUEUE.load(spark, data_dir))
    return scraper.queued_records()


def stream_write_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the data queue through the writer and return the resulting listings table."""
    setup_jobs = [
        partial(scratch_table, spark, data_dir),
        partial(Replay.in_order, DATA_QUEUE.load(spark, data_dir)),
    ]
    store, replay = run_concurrently(spark, setup_jobs)
    replay_batches(Writer(store), replay.inbox, replay.deliveries())
    return store.read(LISTINGS)


def stream_crawl_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the search pages through the three-stage pipeline and return the inserted listings."""
    pipeline = create_scratch_pipeline(spark, data_dir)
    replay_pipeline(pipeline, Replay.in_order(SEARCH_PAGES.load(spark, data_dir)))
    return pipeline.inserted_listings()
