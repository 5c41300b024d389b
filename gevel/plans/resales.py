"""Repeat sales and entity resolution for homes that are listed more than once."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    datediff,
    lag,
    left,
    length,
    lit,
    position,
    reverse,
    when,
)

from gevel.functions.columns import alias_columns
from gevel.functions.homes import address_key
from gevel.operators.evaluation import pushdown_barrier, materialize
from gevel.operators.graph import connected_components
from gevel.operators.joins import first_per_key, lookup_join
from gevel.sources.tables import LISTINGS


def pair_repeat_sales(listings: DataFrame) -> DataFrame:
    """Pair each sale of a home with its previous sale.

    Same-day listings are deduplicated into one sale, which limits each window partition to one row per date.
    """
    priced_sales = listings.filter("last_asking_price > 0 AND sell_date IS NOT NULL")
    keyed_sales = pushdown_barrier(
        priced_sales.select(
            address_key().alias("home"), "sell_date", "listing_id", "last_asking_price"
        )
    )
    deduplicated_sales = first_per_key(
        keyed_sales.dropna(subset="home"), ["home", "sell_date"], ["listing_id"]
    )
    home_window = Window.partitionBy("home").orderBy("sell_date")
    resale_columns = alias_columns(
        previous_listing_id=lag("listing_id").over(home_window),
        sell_date="sell_date",
        held_days=datediff("sell_date", lag("sell_date").over(home_window)),
        price_ratio=col("last_asking_price")
        / lag("last_asking_price").over(home_window),
    )
    return deduplicated_sales.select("listing_id", *resale_columns).dropna(
        subset="previous_listing_id"
    )


def group_homes(listings: DataFrame) -> DataFrame:
    """Assign the same ``home_id`` to listings that are transitively linked by a shared address or URL folder.

    Graph nodes are addresses rather than listings. Only folders that span multiple addresses produce edges, one from
    each address to the folder's minimum address. This keeps the graph far smaller than the table and avoids cliques.
    """
    # Address keys contain a space but never start with one, so the fallback key for a missing address cannot collide.
    node = coalesce(address_key(), concat(lit(" "), "listing_id"))
    keyed_listings = materialize(
        listings.select("listing_id", *alias_columns(node=node, folder=_url_folder()))
    ).rows

    with_folder = keyed_listings.dropna(subset="folder")
    shared_folders = (
        with_folder.groupBy("folder")
        .agg(*alias_columns(target=F.min("node"), last=F.max("node")))
        .filter("target != last")
    )
    edges = lookup_join(with_folder, shared_folders.drop("last"), ["folder"]).select(
        col("node").alias("source"), "target"
    )
    with_component = lookup_join(
        keyed_listings, connected_components(edges), ["node"], "left"
    )
    listing_homes = materialize(
        with_component.select("listing_id", coalesce("component", "node").alias("home"))
    ).rows

    homes = listing_homes.groupBy("home").agg(
        *alias_columns(home_id=F.min("listing_id"), home_listings=count("*"))
    )
    return (
        lookup_join(listing_homes, homes.filter("home_listings > 1"), ["home"], "left")
        .select(
            "listing_id",
            coalesce("home_id", "listing_id").alias("home_id"),
            "home_listings",
        )
        .fillna({"home_listings": 1})
    )


def _url_folder() -> Column:
    """Return the URL prefix before the last '/<listing_id>', or null if there is no match or the prefix is empty."""
    id_segment = concat(lit("/"), "listing_id")
    position_from_end = position(reverse(id_segment), reverse("url"))
    prefix_length = length("url") - length(id_segment) - position_from_end + 1
    return when(
        (position_from_end > 0) & (prefix_length > 0), left("url", prefix_length)
    )


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resale with its holding period and price ratio."""
    return pair_repeat_sales(LISTINGS.load(spark, data_dir))


def same_home_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings that refer to the same home, including relistings with differently spelled addresses or URLs."""
    return group_homes(LISTINGS.load(spark, data_dir))
