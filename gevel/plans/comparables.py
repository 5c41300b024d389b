"""Comparable sales: for each listing, find recent sales of the same home type and neighborhood closest in floor area.

This is an exact nearest-neighbor search that avoids an all-pairs join. Listings with the same market, sale day and
area form a cell and share their comparables, so a crowded cell (a hot key) is searched once and the result is joined
back to its listings. All other listings are searched individually. In dense markets, sales with exactly the same area
are enough, and a small window frame finds them. Only the remaining cells go on to a radius search, which expands until
they have enough matches; each iteration appends to the earlier results. An unresolved cell has few sales within the
previous radius, so such cells are sparse wherever sales are dense, and each sale joins only a few per iteration.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)

from gevel.functions.columns import all_not_null, alias_columns
from gevel.functions.homes import has_unit_price, home_type
from gevel.operators.evaluation import Materialized, materialize
from gevel.operators.joins import (
    broadcast_or_salted_join,
    broadcast_if_small,
    is_broadcastable,
)
from gevel.sources.tables import LISTINGS

_MARKET_KEYS = ["city", "neighborhood", "kind"]
_CELL_KEYS = [*_MARKET_KEYS, "day", "area"]
_TILE_KEYS = [*_MARKET_KEYS, "period", "band"]
_SEARCH_KEYS = [*_CELL_KEYS, "place", "crowded"]
_SALE_FIELDS = ["day", "area", "place", "listing_id", "price"]
_MATCH_FIELDS = ["area_difference", "days_earlier", "comparable_id", "comparable_price"]
_INITIAL_RADIUS = 4
_RADIUS_GROWTH_FACTOR = 10

# Width of an area band as a multiple of the search diameter, so that most sales are needed in only one band.
_BAND_WIDTH_FACTOR = 4

# Target number of sales plus missing matches per join task. The join has a high fan-out, which Spark can't estimate.
_ROWS_PER_TASK = 100_000


def find_comparables(
    listings: DataFrame, wanted: int = 5, max_days: int = 365
) -> DataFrame:
    """Return each listing's top ``wanted`` sales from 1 to ``max_days`` days earlier, by area difference, recency and ID."""
    homes = (
        listings.filter(
            has_unit_price()
            & all_not_null("city", "neighborhood", "listing_type", "sell_date")
        )
        .withColumns({"kind": home_type(), "day": unix_date("sell_date")})
        .select(
            "listing_id",
            *_MARKET_KEYS,
            "day",
            *alias_columns(area="surface_area", price="last_asking_price"),
        )
    )
    match_count = col("found") + array_size("matches")
    cells = candidates = materialize(
        _match_same_area(homes, wanted, max_days),
        missing=F.sum(wanted - match_count),
        crowded_sales=count_if("crowded"),
        area_range=F.max("area") - F.min("area"),
    )

    result_dfs, radius = [candidates.rows], 0
    while cells.measures["missing"] and radius < candidates.measures["area_range"]:
        previous_radius = radius
        radius = radius * _RADIUS_GROWTH_FACTOR or _INITIAL_RADIUS
        unresolved_cells = cells.rows.filter(match_count < wanted).select(
            *_SEARCH_KEYS, match_count.alias("found")
        )
        nearby_sales = _find_sales_within_radius(
            unresolved_cells,
            cells.measures["missing"],
            candidates,
            previous_radius,
            radius,
            max_days,
        )
        cells = materialize(
            _top_matches_per_cell(nearby_sales, wanted),
            missing=F.sum(wanted - match_count),
        )
        result_dfs.append(cells.rows)

    all_matches = reduce(
        DataFrame.union,
        (
            df.select(*_SEARCH_KEYS, "listing_id", "found", "matches")
            for df in result_dfs
        ),
    )
    crowded_cell_matches = all_matches.filter(
        "crowded AND array_size(matches) > 0"
    ).drop("listing_id")
    crowded_listing_matches = broadcast_or_salted_join(
        homes.drop("price"),
        crowded_cell_matches,
        candidates.measures["crowded_sales"],
        _CELL_KEYS,
    )
    ranked = (
        all_matches.filter("NOT crowded")
        .unionByName(crowded_listing_matches)
        .select("listing_id", "found", posexplode("matches"))
    )
    match_columns = (
        "col.comparable_id",
        "col.area_difference",
        "col.days_earlier",
        "col.comparable_price",
    )
    return ranked.select(
        "listing_id",
        (col("found") + col("pos") + 1).alias("match_rank"),
        *match_columns,
    )


def _to_match_struct(sale: Column) -> Column:
    """Build the match struct of a sale relative to the current cell. Fields are ordered so the best match sorts first."""
    return struct(
        F.abs(sale["area"] - col("area")).alias("area_difference"),
        (col("day") - sale["day"]).alias("days_earlier"),
        sale["listing_id"].alias("comparable_id"),
        sale["price"].alias("comparable_price"),
    )


def _match_same_area(homes: DataFrame, wanted: int, max_days: int) -> DataFrame:
    """Return the first ``wanted`` sales of each cell with their same-area ``matches``. Later ones can never be selected.

    A cell with more sales is flagged as ``crowded``, and matches are only computed for its first sale. Spark applies
    the per-cell limit within each task before the shuffle, so these cells don't cause skew. A sale is a candidate until
    its ``last_day``, after which it is either too old or outranked by ``wanted`` sales with the same area.
    """
    cell_window = Window.partitionBy(*_CELL_KEYS)
    day = col("day")
    row_number = col("place")
    candidates = (
        homes.withColumn(
            "place", F.row_number().over(cell_window.orderBy("listing_id", "price"))
        )
        .filter(row_number <= wanted + 1)
        .withColumn("crowded", F.max(row_number).over(cell_window) > wanted)
        .filter(row_number <= wanted)
        .select(*_SEARCH_KEYS, struct(*_SALE_FIELDS).alias("sale"))
    )
    recency_window = Window.partitionBy(*_MARKET_KEYS, "area").orderBy(
        desc("day"), "place"
    )
    candidate_matches = transform(
        collect_list("sale").over(recency_window.rowsBetween(1, 2 * wanted - 1)),
        _to_match_struct,
    )
    recent_matches = F.filter(
        candidate_matches, lambda match: match["days_earlier"].between(1, max_days)
    )
    matches = when(
        (row_number == 1) | ~col("crowded"), F.slice(recent_matches, 1, wanted)
    )
    last_day = least(day + max_days, lag(day, wanted).over(recency_window))
    derived_columns = alias_columns(last_day=last_day, found=lit(0), matches=matches)
    return (
        candidates.select(*_SEARCH_KEYS, "sale", *derived_columns)
        .select("*", "sale.listing_id", "sale.price")
        .drop("sale")
    )


def _find_sales_within_radius(
    cells: DataFrame,
    missing_count: int,
    candidates: Materialized,
    previous_radius: int,
    radius: int,
    max_days: int,
) -> DataFrame:
    """Join each cell to the sales in its lookback period that lie beyond ``previous_radius`` and within ``radius``.

    This is a binned range join: a cell falls in one grid tile and each sale is replicated to the tiles that its range
    overlaps (at most four), so a cell's matches can be ranked in the partition where they are joined. Each probe row
    also matches its own sale, so the inner join never drops it.
    """
    day = col("day")
    area = col("area").cast("long")
    band_width = _BAND_WIDTH_FACTOR * (2 * radius + 1)

    def explode_bins(low: Column, high: Column, bin_size: int) -> Column:
        return explode(sequence(floor(low / bin_size), floor(high / bin_size)))

    probes = cells.withColumns(
        {"period": floor(day / max_days), "band": floor(area / band_width)}
    )
    sales = candidates.rows.withColumn(
        "period", explode_bins(day, col("last_day"), max_days)
    ).withColumn(
        "band", explode_bins(greatest(area - radius, lit(0)), area + radius, band_width)
    )
    if not is_broadcastable(missing_count):
        sales = sales.repartition(
            1 + (candidates.count + missing_count) // _ROWS_PER_TASK, *_TILE_KEYS
        )
    match = _to_match_struct(col("sale"))
    area_difference = match["area_difference"]
    days_earlier = match["days_earlier"]
    is_in_range = (
        area_difference.between(previous_radius + 1, radius)
        & (days_earlier > 0)
        & (day <= col("last_day"))
    )
    is_self_match = (
        (area_difference == 0)
        & (days_earlier == 0)
        & (col("sale.place") == col("place"))
    )
    return (
        sales.select(*_TILE_KEYS, "last_day", struct(*_SALE_FIELDS).alias("sale"))
        .join(broadcast_if_small(probes, missing_count), _TILE_KEYS)
        .filter(is_in_range | is_self_match)
        .select(
            *probes.columns, *(match[field].alias(field) for field in _MATCH_FIELDS)
        )
    )


def _top_matches_per_cell(nearby_sales: DataFrame, wanted: int) -> DataFrame:
    """Return each probe's self-match, which ranks first, with the best ``matches`` to add to those already ``found``.

    The window is also partitioned by the tile keys, so rows shuffled for the join don't need a second shuffle.
    """
    rank_window = Window.partitionBy(*_SEARCH_KEYS, "period", "band").orderBy(
        *_MATCH_FIELDS
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matches = F.slice("best", 2, wanted - col("found"))
    return (
        nearby_sales.withColumn("rank", F.row_number().over(rank_window))
        .filter(col("rank") <= 1 + wanted)
        .withColumn("best", collect_list(struct(*_MATCH_FIELDS)).over(unbounded_window))
        .filter("rank = 1")
        .select(
            *_SEARCH_KEYS,
            "found",
            *alias_columns(listing_id="comparable_id", matches=matches),
        )
    )


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar sales in each listing's neighborhood over the preceding year, for valuation."""
    return find_comparables(LISTINGS.load(spark, data_dir))
