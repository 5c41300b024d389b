"""Diff, upsert and build price history from rescrapes of a listing, which the insert-only writer ignores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from gevel.functions.columns import alias_columns
from gevel.functions.text import digits_as_int
from gevel.functions.times import parse_stamp
from gevel.operators.evaluation import (
    Materialized,
    pushdown_barrier,
    materialize,
    materialize_with_size,
    ensure_parallelism,
)
from gevel.operators.joins import broadcast_if_small, last_per_key, prefilter
from gevel.operators.ordered import max_of, sum_of, with_earlier
from gevel.plans.queues import decode
from gevel.plans.records import (
    QUARANTINE,
    filter_valid_records,
    validate_messages,
    rejected,
)
from gevel.plans.table import TRACED_LISTINGS, scratch_table
from gevel.plans.writer import Writer
from gevel.sources.store import Change, Store
from gevel.sources.tables import DATA_QUEUE, LISTINGS, Table

# Listings inserted or updated by the most recent upsert.
REFRESHED = Table.declare("refreshed", listing_id="string", action="string")

PRICE_HISTORY = Table.declare(
    "price_history",
    listing_id="string",
    version="int",
    price="int",
    valid_from="timestamp_ntz",
    valid_to="timestamp_ntz",
    observations="bigint",
)

# Columns that describe the home itself, excluding the key, scrape metadata and derived columns.
COMPARED_COLUMNS = tuple(
    column
    for column in LISTINGS.columns
    if column
    not in ("listing_id", "sell_duration_days", "scraped_at", "url", "misc_data")
)


def get_latest_scrapes(validated: DataFrame) -> DataFrame:
    """Return the latest valid message per listing by ``scraped_at``, breaking ties by highest ``seq``."""
    return last_per_key(
        filter_valid_records(validated).select("seq", *LISTINGS.columns),
        ["listing_id"],
        ["scraped_at", "seq"],
    )


class Refresher(Writer):
    """Writer that upserts the latest scrape of each listing. Updates rewrite only the files containing those listings."""

    name = "refresher"

    def plan(self, validated: Materialized) -> Change:
        stored = self.store.read_with_files(TRACED_LISTINGS)
        stored_timestamps = stored.select(
            "listing_id", "file", col("scraped_at").alias("stored_at")
        )
        upserts = materialize_with_size(
            get_latest_scrapes(validated.rows)
            .join(
                prefilter(
                    stored_timestamps,
                    validated.rows.select("listing_id"),
                    validated.count,
                ),
                "listing_id",
                "left",
            )
            .filter("stored_at IS NULL OR scraped_at > stored_at")
            .withColumn("fetch_id", lit(None).cast("bigint"))
            .withColumn(
                "action", when(isnull("stored_at"), "inserted").otherwise("updated")
            ),
            updated=count("stored_at"),
            files=collect_set("file"),
        )
        updated_count = upserts.measures["updated"]
        rejected_count = validated.measures["rejected"]

        counters = {
            "messages": validated.count,
            "updated": updated_count,
            "inserted": upserts.count - updated_count,
        }
        change_set = Change(
            replace={REFRESHED: upserts.rows},
            counters=counters | {"rejected": rejected_count},
        )
        if updated_count:
            change_set.retired = upserts.measures["files"]
            upsert_ids = broadcast_if_small(
                upserts.rows.select("listing_id"), upserts.weight
            )
            affected_file_rows = stored.filter(col("file").isin(change_set.retired))
            change_set.rewrite[TRACED_LISTINGS] = affected_file_rows.join(
                upsert_ids, "listing_id", "left_anti"
            )
        if upserts.count:
            change_set.append[TRACED_LISTINGS] = upserts.rows
        if rejected_count:
            invalid_records = QUARANTINE.conform(rejected(validated.rows))
            already_quarantined = prefilter(
                self.store.read(QUARANTINE),
                invalid_records.select("seq"),
                rejected_count,
            )
            change_set.append[QUARANTINE] = invalid_records.join(
                already_quarantined, ["seq", "payload"], "left_anti"
            )
        return change_set


def compare_with_stored(validated: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per stored listing and column that differs from the latest valid scrape, with both values as strings."""
    stored = listings.select("listing_id", struct(*COMPARED_COLUMNS).alias("stored"))
    comparisons = (
        alias_columns(
            field=lit(name),
            stored_value=col("stored")[name].cast("string"),
            scraped_value=col(name).cast("string"),
        )
        for name in COMPARED_COLUMNS
    )
    return (
        get_latest_scrapes(validated.withColumn("misc_data", lit(None)))
        .join(stored, "listing_id")
        .select("listing_id", "seq", inline(array(*map(struct, comparisons))))
        .filter("stored_value IS DISTINCT FROM scraped_value")
        .select("listing_id", "field", "seq", "stored_value", "scraped_value")
    )


def extract_price_observations(data_queue: DataFrame) -> DataFrame:
    """Extract timestamped listing prices from queue messages, including messages that fail validation on another label."""
    records = decode(
        ensure_parallelism(data_queue), "listing_id", "scraped_at", "Laatste vraagprijs"
    ).select("seq", "record.*")
    parsed_columns = alias_columns(
        scraped_at=parse_stamp(col("scraped_at")),
        price=digits_as_int(col("Laatste vraagprijs")),
    )
    return pushdown_barrier(
        records.select("seq", "listing_id", *parsed_columns)
    ).dropna()


def build_price_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with one row per listing and run of consecutive observations at the same price.

    Each run is derived from its start and end boundaries. There is a boundary at every price change, plus a sentinel
    after the last observation.
    """
    with_previous = with_earlier(
        materialized_observations := materialize(observations),
        ["listing_id"],
        ["scraped_at", "seq"],
        previous=max_of(struct("scraped_at", "seq", "price")),
        position=sum_of(lit(1)),
    )
    price_changes = with_previous.filter(
        "previous.price IS DISTINCT FROM price"
    ).fillna({"position": 0})
    end_sentinels = materialized_observations.rows.groupBy("listing_id").agg(
        count("*").alias("position")
    )
    boundaries = price_changes.drop("seq", "previous").unionByName(
        end_sentinels, allowMissingColumns=True
    )
    intervals = with_earlier(
        materialize(boundaries),
        ["listing_id"],
        ["position"],
        opening=max_of(struct("position", "scraped_at", "price")),
        version=sum_of(lit(1)),
    )
    return intervals.filter("opening IS NOT NULL").selectExpr(
        "listing_id",
        "CAST(version AS int) AS version",
        "opening.price",
        "opening.scraped_at AS valid_from",
        "scraped_at AS valid_to",
        "position - opening.position AS observations",
    )


def upsert_latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid scrape of each listing and return the table with the action taken for each row."""
    writer = Refresher(scratch_table(spark, data_dir))
    writer.run(DATA_QUEUE.inside(data_dir))
    listings = writer.store.read(LISTINGS)
    actions = writer.store.read(REFRESHED)
    return listings.join(actions, "listing_id", "left").fillna({"action": "kept"})


def rescrape_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored values that differ from the latest valid scrape, i.e. the updates that insert-if-absent skips."""
    return compare_with_stored(
        validate_messages(DATA_QUEUE.load(spark, data_dir)),
        LISTINGS.load(spark, data_dir),
    )


def asking_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of each listing's asking prices with their validity periods."""
    history = build_price_history(
        extract_price_observations(DATA_QUEUE.load(spark, data_dir))
    )
    return (
        Store.scratch(spark, "price-history")
        .seed(PRICE_HISTORY, history)
        .read(PRICE_HISTORY)
    )
