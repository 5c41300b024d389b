"""Command-line interface. Each ``@command`` function is a subcommand whose keyword-only parameters are its options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from gevel import site
from gevel.catalog import discover_queries
from gevel.plans import repair, workers
from gevel.plans import table as listings_table
from gevel.plans.chain import STAGES, Chain
from gevel.plans.crawler import Crawler
from gevel.plans.dashboard import publish_dashboard
from gevel.plans.rescrapes import Refresher
from gevel.plans.sales import ALL_CITIES
from gevel.plans.scraper import Scraper
from gevel.plans.stage import Stage
from gevel.plans.writer import Writer
from gevel.session import start_session
from gevel.sources import dumps
from gevel.sources.inputs import open_input, read_input
from gevel.sources.store import Store
from gevel.sources.tables import (
    DATA_QUEUE,
    DETAIL_PAGES,
    FETCH_LOG,
    LISTINGS,
    SEEN_LINKS,
)
from gevel.streaming.drill import count_output
from gevel.streaming.ingest import start_pipeline
from gevel.streaming.links import LinkMatcher, RepeatFilter
from gevel.streaming.monitors import HealthMonitor, SessionMonitor
from gevel.streaming.prices import PriceWatcher, TrendKeeper

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def create_table(
    spark: SparkSession,
    *,
    table: str,
    listings: str = "",
    dump: str = "",
    copy_text: bool = False,
):
    """Create the listings table, optionally loading Parquet listings or a dump (CSV or PostgreSQL COPY text)."""
    store = listings_table.create_table(Store(spark, table))
    if listings:
        listings_table.load_listings(store, read_input(spark, listings, LISTINGS))
    if dump:
        read_dump = dumps.read_copy_text if copy_text else dumps.read_csv_dump
        listings_table.restore_listings(store, read_dump(spark, dump))
    return store.counters()


@command
def crawl(
    spark: SparkSession,
    *,
    search_pages: str,
    listings: str,
    output: str,
    seen_links: str = "",
    host: str = site.HOST,
    continuous: bool = False,
):
    """Extract links from search pages and enqueue those not already seen or stored."""
    return _run_stage(
        Crawler.open(spark, output, listings, seen_links, host),
        search_pages,
        continuous,
    )


@command
def scrape(
    spark: SparkSession,
    *,
    link_queue: str,
    detail_pages: str,
    output: str,
    host: str = site.HOST,
    continuous: bool = False,
):
    """Parse the detail page of each queued link into a record on the data queue."""
    return _run_stage(
        Scraper.open(spark, output, detail_pages, host), link_queue, continuous
    )


@command
def write(
    spark: SparkSession,
    *,
    data_queue: str,
    table: str,
    listings: str = "",
    continuous: bool = False,
):
    """Validate queued records and insert the listings that aren't stored yet."""
    return _run_stage(Writer.open(spark, table, listings), data_queue, continuous)


@command
def write_part(
    spark: SparkSession,
    *,
    data_queue: str,
    table: str,
    share: int,
    shares: int,
    name: str = "",
    continuous: bool = False,
):
    """Run one of several named writers on the same queue and table; --share is its zero-based shard index."""
    return _run_stage(
        Writer.open(spark, table, name=name, share=share, shares=shares),
        data_queue,
        continuous,
    )


@command
def chain(
    spark: SparkSession,
    *,
    search_pages: str,
    detail_pages: str,
    work_dir: str,
    seen_links: str = "",
    listings: str = "",
    stages: str = ",".join(STAGES),
    host: str = site.HOST,
    continuous: bool = False,
):
    """Run the selected stages (crawler, scraper, writer) on the queues and table in one working directory."""
    pipeline = Chain(
        spark, work_dir, search_pages, detail_pages, seen_links, listings, host
    )
    if not continuous:
        return pipeline.run(stages.split(","))
    start_pipeline(pipeline, stages.split(","))
    return spark.streams.awaitAnyTermination()


@command
def dashboard(
    spark: SparkSession, *, listings: str, output: str, city: str = ALL_CITIES
):
    """Publish the data for all charts for the selected city and print each chart's directory."""
    return publish_dashboard(spark, listings, output, city).contents()


@command
def backfill(spark: SparkSession, *, detail_pages: str, table: str):
    """Reparse the full page archive and insert the listings missing from the table."""
    return repair.backfill(
        Store(spark, table), read_input(spark, detail_pages, DETAIL_PAGES)
    )


@command
def replay_quarantine(spark: SparkSession, *, table: str, labels: str = "{}"):
    """Revalidate quarantined records and insert the valid ones; --labels is a JSON map of old to new label names."""
    return repair.recover_quarantined(Store(spark, table), json.loads(labels))


@command
def refresh(spark: SparkSession, *, data_queue: str, table: str):
    """Upsert listings so that each reflects its latest valid scrape instead of its first."""
    return Refresher.open(spark, table).run(data_queue)


@command
def requeue(
    spark: SparkSession,
    *,
    seen_links: str,
    listings: str,
    data_queue: str,
    fetch_log: str,
    output: str,
    host: str = site.HOST,
):
    """Add seen links that never produced a listing to a retry queue."""
    locations = {
        SEEN_LINKS: seen_links,
        LISTINGS: listings,
        DATA_QUEUE: data_queue,
        FETCH_LOG: fetch_log,
    }
    input_dfs = (
        read_input(spark, location, table) for table, location in locations.items()
    )
    return repair.requeue(
        Store(spark, output), repair.find_lost_links(*input_dfs, host)
    )


@command
def compact(spark: SparkSession, *, table: str):
    """Compact the listings table into large files, clustered by city and sale date."""
    listings_table.compact_table(Store(spark, table))


@command
def export(spark: SparkSession, *, listings: str, output: str, copy_text: bool = False):
    """Export the listings as a dump (CSV or PostgreSQL COPY text) and print its directory."""
    write_dump = dumps.write_copy_text if copy_text else dumps.write_csv_dump
    return write_dump(read_input(spark, listings, LISTINGS), output)


@command
def count_requests(spark: SparkSession, *, fetch_log: str, output: str):
    """Update the monitoring counters for every worker in the fetch log."""
    workers.publish_counters(
        Store(spark, output), read_input(spark, fetch_log, FETCH_LOG)
    )


@command
def watch_health(
    spark: SparkSession, *, fetch_log: str, output: str, continuous: bool = False
):
    """Count requests, blocked requests, captchas and outages per role and five-minute window."""
    return _run_stage(HealthMonitor(Store(spark, output)), fetch_log, continuous)


@command
def watch_sessions(
    spark: SparkSession, *, fetch_log: str, output: str, continuous: bool = False
):
    """Track each worker's activity sessions."""
    return _run_stage(SessionMonitor(Store(spark, output)), fetch_log, continuous)


@command
def watch_trends(
    spark: SparkSession, *, data_queue: str, output: str, continuous: bool = False
):
    """Update the monthly trends directly from the raw records."""
    return _run_stage(TrendKeeper(Store(spark, output)), data_queue, continuous)


@command
def watch_prices(
    spark: SparkSession,
    *,
    data_queue: str,
    listings: str,
    output: str,
    continuous: bool = False,
):
    """Emit an alert whenever a record changes a listing's known asking price."""
    return _run_stage(
        PriceWatcher(Store(spark, output), open_input(spark, listings, LISTINGS)),
        data_queue,
        continuous,
    )


@command
def watch_waits(
    spark: SparkSession,
    *,
    link_queue: str,
    data_queue: str,
    output: str,
    host: str = site.HOST,
    continuous: bool = False,
):
    """Match queued links to their scraped records."""
    return _run_stage(
        LinkMatcher(Store(spark, output), data_queue, host=host), link_queue, continuous
    )


@command
def drop_repeats(
    spark: SparkSession, *, link_queue: str, output: str, continuous: bool = False
):
    """Deduplicate the link queue, keeping the first message for each link."""
    return _run_stage(RepeatFilter(Store(spark, output)), link_queue, continuous)


@command
def status(spark: SparkSession, *, store: str):
    """Show the counters accumulated in a job's output directory."""
    return Store(spark, store).counters()


@command
def worker_output(spark: SparkSession, *, crawler: str, table: str):
    """Show the number of new links per crawler and of successful and failed writes per writer."""
    count_output(Store(spark, crawler), Store(spark, table)).orderBy(
        "role", "worker"
    ).show(10_000, truncate=False)


@command
def query(
    spark: SparkSession, *, name: str, data_dir: str, output: str = "", rows: int = 20
):
    """Run a named query on a directory of tables; write the result to a new Parquet directory or show the first rows."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(rows, truncate=False)


def _run_stage(stage: Stage, location: str, continuous: bool):
    return (
        stage.follow(location).awaitTermination() if continuous else stage.run(location)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gevel", description="From raw listing pages to housing-market reports."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for param in list(inspect.signature(function).parameters.values())[1:]:
            flag = "--" + param.name.replace("_", "-")
            if param.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            elif param.default is param.empty:
                subparser.add_argument(flag, type=param.annotation, required=True)
            else:
                help_text = "default: %(default)s" if param.default else None
                subparser.add_argument(
                    flag, type=param.annotation, default=param.default, help=help_text
                )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print its result, if any, as JSON."""
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gevel").setLevel(logging.INFO)
    handler = COMMANDS[options.pop("command")]
    spark = SparkSession.getActiveSession()
    master = options.pop("master")
    result = handler(spark or start_session(master), **options)
    if result is not None:
        print(json.dumps(result, indent=2))
