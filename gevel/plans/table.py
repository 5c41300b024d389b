"""Listings table setup: constraints, initial load and file layout."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year

from gevel.functions.columns import alias_columns
from gevel.operators.evaluation import materialize_as_table
from gevel.sources.dumps import read_csv_dump, write_csv_dump
from gevel.sources.files import scratch_location
from gevel.sources.store import Change, Store
from gevel.sources.tables import LISTINGS

# The listings schema plus lineage columns for each row's source message or page. Both are null for bulk-loaded rows.
TRACED_LISTINGS = LISTINGS.extended(seq="bigint", fetch_id="bigint")


class ConstraintViolation(ValueError):
    """A load would leave the table with a null or repeated listing_id, or with a null scraped_at."""


def create_table(store: Store) -> Store:
    """Create an empty listings table with the declared schema if it does not already exist."""
    return store.seed(LISTINGS, store.read(LISTINGS))


def load_listings(store: Store, listings: DataFrame) -> Counter:
    """Insert the typed rows whose id isn't stored yet. Any constraint violation rejects the entire load."""
    check_constraints(listings)

    def plan() -> Change | None:
        new_listings = listings.join(
            store.read(LISTINGS).select("listing_id"), "listing_id", "left_anti"
        )
        if new_listings.isEmpty():
            return None
        change = Change()
        change.append[LISTINGS] = change.counting(
            cluster_listings(new_listings), loaded=count("*")
        )
        return change

    return store.update(plan)


def restore_listings(store: Store, dump: DataFrame) -> Counter:
    """Load listings from a dump, materializing it first so that it is parsed once and in full before any write."""
    return load_listings(store, materialize_as_table(dump).rows)


def check_constraints(listings: DataFrame) -> None:
    """Raise ``ConstraintViolation`` with one example if any rows violate the unique or not-null constraints."""
    id_counts = listings.groupBy("listing_id").agg(
        *alias_columns(copies=count("*"), stamped=count("scraped_at"))
    )
    violation = id_counts.filter(
        "listing_id IS NULL OR copies > 1 OR stamped < copies"
    ).first()
    if violation is None:
        return
    if violation.listing_id is None:
        raise ConstraintViolation(f"{violation.copies} row(s) have a null listing_id")
    reason = (
        f"comes {violation.copies} times"
        if violation.copies > 1
        else "has a null scraped_at"
    )
    raise ConstraintViolation(f"listing_id {violation.listing_id!r} {reason}")


def cluster_listings(listings: DataFrame) -> DataFrame:
    """Sort rows so that Parquet statistics let lookups by city and sale date skip most files.

    Unlike directory partitioning by city, range partitioning spreads a large city over evenly sized files and keeps
    null and empty city names distinct.
    """
    return listings.orderBy("city", "sell_date", "listing_id")


def compact_table(store: Store) -> None:
    """Rewrite the whole table clustered for reporting queries, replacing the id order that writers produce."""
    store.update(
        lambda: Change(
            replace={TRACED_LISTINGS: cluster_listings(store.read(TRACED_LISTINGS))}
        )
    )


def summarize_table(listings: DataFrame) -> DataFrame:
    """Compute control totals per city and sale year, for reconciling a table with its source."""
    return listings.groupBy("city", year("sell_date").alias("sale_year")).agg(
        count("*").alias("listings"),
        F.sum("last_asking_price").alias("price_sum"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
    )


def scratch_table(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store seeded with a copy of the listings in ``data_dir``."""
    return Store.scratch(spark, "listings").seed(
        LISTINGS, LISTINGS.load(spark, data_dir)
    )


def create_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the table, load the existing listings and return control totals for the written table."""
    store = create_table(Store.scratch(spark, "listings"))
    load_listings(store, LISTINGS.load(spark, data_dir))
    return summarize_table(store.read(LISTINGS))


def dump_and_restore_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listings as CSV, load that dump into a new table, and return the restored table."""
    dump_dir = scratch_location(spark, "dumps")
    store = create_table(Store.scratch(spark, "listings"))
    write_csv_dump(LISTINGS.load(spark, data_dir), dump_dir)
    restore_listings(store, read_csv_dump(spark, dump_dir))
    return store.read(LISTINGS)
