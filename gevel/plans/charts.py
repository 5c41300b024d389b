"""Queries for the dashboard charts.

Line and bar charts only use additive measures, so they accept either individual sales or sales pre-aggregated by the
chart's dimensions. Every sum is partially aggregated before the shuffle, so skew toward one city adds no cost.
Windows and sorts only run on the few rows that a chart displays.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
)

from gevel.functions.columns import all_not_null, alias_columns
from gevel.functions.homes import (
    ENERGY_CLASSES,
    energy_class_from_rank,
    energy_rank,
    home_type,
)
from gevel.plans.sales import (
    ALL_CITIES,
    filter_by_city,
    monthly_totals,
    prepare_sales,
    with_means,
)
from gevel.sources.tables import LISTINGS

MAX_BINS = 200
AXIS_PADDING_FACTOR = 1.1

# Maps each scatter chart to its x-axis column. The y-axis is always the price.
SCATTER_AXES = {"price_vs_area": "surface_area", "price_vs_days": "sell_duration_days"}


def monthly_trends(sales: DataFrame) -> DataFrame:
    """Compute ``sales``, ``mean_price`` and ``mean_days`` per month and city. One aggregation serves three charts."""
    return with_means(monthly_totals(sales)).drop("added")


def axis_ceilings(trends: DataFrame) -> DataFrame:
    """Return the upper axis limits of both trend charts, for each city and for the all-cities view."""
    selections = trends.withColumn("selection", explode(array("city", lit(ALL_CITIES))))
    return selections.groupBy("selection").agg(
        *alias_columns(
            price_ceiling=F.max("mean_price") * AXIS_PADDING_FACTOR,
            days_ceiling=F.max("mean_days") * AXIS_PADDING_FACTOR,
        )
    )


def rank_cities(sales: DataFrame) -> DataFrame:
    """Rank cities by mean asking price, highest first."""
    return _rank_by_price(sales, "city", within=[])


def rank_home_types(sales: DataFrame) -> DataFrame:
    """Rank home types by mean asking price within each city."""
    sales_with_type = sales.filter(all_not_null("listing_type")).withColumn(
        "home_type", home_type()
    )
    return _rank_by_price(sales_with_type, "home_type", within=["city"])


def rank_neighborhoods(sales: DataFrame) -> DataFrame:
    """Rank neighborhoods by mean asking price within each city."""
    return _rank_by_price(
        sales.filter(all_not_null("neighborhood")), "neighborhood", within=["city"]
    )


def _rank_by_price(sales: DataFrame, dimension: str, within: list[str]) -> DataFrame:
    mean_prices = sales.groupBy(*within, dimension).agg(
        *alias_columns(
            sales=F.sum("sales"), mean_price=F.sum("price_sum") / F.sum("sales")
        )
    )
    rank_window = Window.partitionBy(*within).orderBy(desc("mean_price"), dimension)
    return mean_prices.withColumn("price_rank", row_number().over(rank_window)).orderBy(
        *within, "price_rank"
    )


def choose_bin_width(min_value: int, max_value: int, max_bins: int = MAX_BINS) -> int:
    """Return the smallest width in 1, 2, 5, 10, 20, ... covering the range in at most ``max_bins`` aligned bins."""
    if max_bins < 2:
        raise ValueError("a range around zero needs at least two bins")
    widths = (digit * 10**power for power in count() for digit in (1, 2, 5))
    return next(
        width for width in widths if max_value // width - min_value // width < max_bins
    )


def duration_histogram(sales: DataFrame, max_bins: int = MAX_BINS) -> DataFrame:
    """Count sales per city and days-on-market bin. All cities share the same bins so that the bars can be stacked."""
    days = col("sell_duration_days")
    min_days, max_days = sales.agg(F.min(days), F.max(days)).first()
    bin_width = choose_bin_width(min_days or 0, max_days or 0, max_bins)
    bin_start = floor(days / bin_width) * bin_width
    bins = sales.groupBy(
        bin_start.alias("bin_start"), "city", (bin_start + bin_width).alias("bin_end")
    )
    return bins.agg(F.sum("sales").alias("sales")).orderBy("bin_start", "city")


def count_energy_classes(sales: DataFrame) -> DataFrame:
    """Count sales per energy class and city, ordered by class. Classes missing from a city are zero-filled."""
    class_sums = (
        expr(f"sum(if(rank = {rank}, sales, 0))")
        for rank in range(1, len(ENERGY_CLASSES) + 1)
    )
    city_counts = (
        sales.withColumn("rank", energy_rank())
        .groupBy("city")
        .agg(array(*class_sums).alias("counts"))
    )
    class_counts = city_counts.select("city", posexplode("counts"))
    rank = col("pos") + 1
    chart_data = class_counts.select(
        *alias_columns(
            energy_label=energy_class_from_rank(rank),
            city="city",
            label_rank=rank,
            sales="col",
        )
    )
    return chart_data.orderBy("label_rank", "city")


def scatter_points(sales: DataFrame) -> DataFrame:
    """Return one point per sale and scatter chart, including the tooltip columns."""
    points = array(
        *(
            struct(*alias_columns(chart=lit(chart), x=axis))
            for chart, axis in SCATTER_AXES.items()
        )
    )
    exploded = sales.select("*", inline(points))
    return exploded.select(
        "chart",
        "listing_id",
        "x",
        "last_asking_price",
        "city",
        "listing_type",
        "bedrooms",
    )


def _trend_by_city(sales: DataFrame, measure: str) -> DataFrame:
    return (
        monthly_trends(sales)
        .select("sell_month", "city", measure)
        .orderBy("sell_month", "city")
    )


def price_trend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean asking price per sale month and city."""
    return _trend_by_city(prepare_sales(LISTINGS.load(spark, data_dir)), "mean_price")


def days_on_market_trend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean days on market per sale month and city."""
    return _trend_by_city(prepare_sales(LISTINGS.load(spark, data_dir)), "mean_days")


def monthly_sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the homes sold per month and city."""
    return _trend_by_city(prepare_sales(LISTINGS.load(spark, data_dir)), "sales")


def monthly_trends_one_city(
    spark: SparkSession, data_dir: str, city: str = "Tilburg"
) -> DataFrame:
    """Return the monthly sales count, mean asking price and mean days on market for the given city."""
    return monthly_trends(
        filter_by_city(prepare_sales(LISTINGS.load(spark, data_dir)), city)
    ).orderBy("sell_month", "city")


def trend_axis_ceilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper axis limits of the price and duration trends for every city selection."""
    return axis_ceilings(monthly_trends(prepare_sales(LISTINGS.load(spark, data_dir))))


def city_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean asking price."""
    return rank_cities(prepare_sales(LISTINGS.load(spark, data_dir)))


def type_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank home types by mean asking price within each city."""
    return rank_home_types(prepare_sales(LISTINGS.load(spark, data_dir)))


def neighborhood_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighborhoods by mean asking price within each city."""
    return rank_neighborhoods(prepare_sales(LISTINGS.load(spark, data_dir)))


def days_on_market_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days on market per city."""
    return duration_histogram(prepare_sales(LISTINGS.load(spark, data_dir)))


def energy_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the homes sold per energy class and city."""
    return count_energy_classes(prepare_sales(LISTINGS.load(spark, data_dir)))


def price_scatter_points(
    spark: SparkSession, data_dir: str, city: str = "amsterdam"
) -> DataFrame:
    """Return the points of both scatter charts for the given city."""
    return scatter_points(
        filter_by_city(prepare_sales(LISTINGS.load(spark, data_dir)), city)
    )
