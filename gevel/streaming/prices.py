"""Streaming jobs over scraped records: monthly price trends and price change alerts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, count_if, isnull, struct

from gevel.functions.columns import alias_columns
from gevel.operators.evaluation import Materialized, materialize
from gevel.operators.joins import first_per_key, last_per_key, prefilter
from gevel.operators.ordered import max_of, with_earlier
from gevel.plans.records import filter_valid_records, validate_messages
from gevel.plans.rescrapes import extract_price_observations
from gevel.plans.sales import (
    MONTHLY_TOTALS,
    SALE_COLUMNS,
    monthly_totals,
    prepare_sales,
    with_means,
)
from gevel.plans.stage import Stage
from gevel.sources.inputs import open_input
from gevel.sources.store import Change, Store
from gevel.sources.tables import DATA_QUEUE, LISTINGS, Table
from gevel.streaming.replay import replay_rows

COUNTED_IDS = Table.declare("counted_ids", listing_id="string").keyed("listing_id")

# Each listing's latest price.
KNOWN_PRICES = Table.declare(
    "known_prices", listing_id="string", scraped_at="timestamp_ntz", price="int"
).keyed(
    "listing_id",
    combine=lambda prices_df: last_per_key(prices_df, ["listing_id"], ["scraped_at"]),
)
PRICE_ALERTS = Table.declare(
    "price_alerts",
    seq="bigint",
    listing_id="string",
    scraped_at="timestamp_ntz",
    old_price="int",
    new_price="int",
)


class TrendKeeper(Stage):
    """Adds the first valid record of each listing to the monthly totals. Late records can update any month."""

    name = "trend-keeper"
    source = DATA_QUEUE

    def prepare(self, batch_df: DataFrame) -> Materialized:
        valid_df = filter_valid_records(validate_messages(batch_df)).select(
            "listing_id", "seq", "city", *SALE_COLUMNS
        )
        return materialize(first_per_key(valid_df, ["listing_id"], ["seq"]))

    def plan(self, first_records: Materialized) -> Change:
        counted_ids_df = prefilter(
            self.store.read(COUNTED_IDS),
            first_records.rows.select("listing_id"),
            first_records.count,
        )
        new_records = materialize(
            first_records.rows.join(counted_ids_df, "listing_id", "left_anti")
        )
        totals_df = monthly_totals(
            prepare_sales(new_records.rows), earlier=self.store.read(MONTHLY_TOTALS)
        )
        return Change(
            append={COUNTED_IDS: new_records.rows},
            replace={MONTHLY_TOTALS: totals_df},
            counters={"counted": new_records.count},
        )

    def trends(self) -> DataFrame:
        """Return sales, mean price and mean days on the market per month and city, from the stored totals."""
        return with_means(self.store.refresh().read(MONTHLY_TOTALS))


class PriceWatcher(Stage):
    """Emits an alert when a scrape is newer than all previous scrapes of a listing and has a different price."""

    name = "price-watcher"
    source = DATA_QUEUE

    def __init__(self, store: Store, stored_listings: Callable[[], DataFrame]):
        super().__init__(store)
        self.stored_listings = stored_listings

    def prepare(self, batch_df: DataFrame) -> Materialized:
        return materialize(extract_price_observations(batch_df))

    def known_prices(self, observations: Materialized) -> DataFrame:
        """Return the latest row for each listing in the batch that has a known price or scrape time."""
        listing_prices_df = self.stored_listings().select(
            "listing_id", "scraped_at", col("last_asking_price").alias("price")
        )
        tracked_prices_df = self.store.read_with_files(KNOWN_PRICES)
        all_prices_df = listing_prices_df.unionByName(
            tracked_prices_df, allowMissingColumns=True
        )
        candidates_df = prefilter(
            all_prices_df, observations.rows.select("listing_id"), observations.count
        )
        return last_per_key(candidates_df, ["listing_id"], ["scraped_at", "file"]).drop(
            "file"
        )

    def plan(self, observations: Materialized) -> Change:
        known_prices_df = self.known_prices(observations)
        # Known prices have a null seq, so they sort first. Invert seq so the first arrival wins ties on scraped_at.
        timeline = materialize(
            observations.rows.unionByName(known_prices_df, allowMissingColumns=True)
        )
        precedence = struct("scraped_at", isnull("seq"), bitwise_not("seq"), "price")
        with_previous_df = with_earlier(
            timeline, ["listing_id"], ["seq"], before=max_of(precedence)
        )
        is_alert = col("price") != col("before.price")
        newer_scrapes = materialize(
            with_previous_df.filter(
                "seq IS NOT NULL AND (before IS NULL OR scraped_at > before.scraped_at)"
            ),
            alerts=count_if(is_alert),
        )
        alerts_df = newer_scrapes.rows.filter(is_alert).select(
            "*", *alias_columns(old_price="before.price", new_price="price")
        )
        latest_prices_df = KNOWN_PRICES.combine(
            KNOWN_PRICES.conform(newer_scrapes.rows)
        )
        return Change(
            append={KNOWN_PRICES: latest_prices_df, PRICE_ALERTS: alerts_df},
            counters=newer_scrapes.measures,
        )


def stream_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the data queue as a stream and return the stored monthly summary."""
    aggregator = TrendKeeper(Store.scratch(spark, "price-trend"))
    replay_rows(aggregator, DATA_QUEUE.load(spark, data_dir))
    return aggregator.trends()


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the data queue as a stream, compare it with the known asking prices and return all alerts."""
    detector = PriceWatcher(
        Store.scratch(spark, "price-alerts"),
        open_input(spark, LISTINGS.inside(data_dir), LISTINGS),
    )
    replay_rows(detector, DATA_QUEUE.load(spark, data_dir))
    return detector.store.read(PRICE_ALERTS)
