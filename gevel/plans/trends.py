"""Additional monthly market time series. Windows run over city-month aggregates, never over individual sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lag,
    percentile_approx,
    posexplode,
    try_divide,
)

from gevel.functions.columns import alias_columns
from gevel.functions.times import month_index, month_start
from gevel.operators.calendar import fill_gaps
from gevel.plans.sales import prepare_sales
from gevel.sources.tables import LISTINGS

# Quantile sketches with this accuracy have a rank error of at most 0.1 percent.
_SKETCH_ACCURACY = 1000


def compare_year_over_year(sales: DataFrame) -> DataFrame:
    """Compute the mean price, trailing 12-month mean and year-over-year ratio per city and month, filling gaps."""
    monthly = sales.groupBy("city", month_index(col("sell_date")).alias("month")).agg(
        *alias_columns(sales=count("*"), price_sum=F.sum("last_asking_price"))
    )
    month_window = Window.partitionBy("city").orderBy("month")
    trailing_year = month_window.rowsBetween(-11, 0)
    mean_price = try_divide("price_sum", "sales")
    return fill_gaps(monthly, ["city"], "month").select(
        "city",
        *alias_columns(
            sell_month=month_start(col("month")),
            sales="sales",
            mean_price=mean_price,
            trailing_mean_price=try_divide(
                F.sum("price_sum").over(trailing_year),
                F.sum("sales").over(trailing_year),
            ),
            year_ratio=try_divide(mean_price, lag(mean_price, 12).over(month_window)),
        ),
    )


def track_supply(listings: DataFrame) -> DataFrame:
    """Count the homes offered, sold and still on the market per city and month.

    Each listing is exploded into just two events, offer and sale, regardless of its time on market.
    """
    valid_listings = listings.filter("city IS NOT NULL AND sell_date >= offer_since")
    events = valid_listings.select(
        "city", posexplode(array("offer_since", "sell_date")).alias("is_sale", "day")
    )
    monthly = events.groupBy("city", month_index(col("day")).alias("month")).agg(
        *alias_columns(offered=count_if(col("is_sale") == 0), sold=F.sum("is_sale"))
    )
    on_market = F.sum(col("offered") - col("sold")).over(
        Window.partitionBy("city").orderBy("month")
    )
    return fill_gaps(monthly, ["city"], "month").select(
        "city",
        month_start(col("month")).alias("month_start"),
        "offered",
        "sold",
        *alias_columns(
            on_market=on_market, months_of_supply=try_divide(on_market, "sold")
        ),
    )


def estimate_percentile_bands(sales: DataFrame) -> DataFrame:
    """Estimate percentiles of price and days on market per month and city, using mergeable sketches."""
    percentiles = sales.groupBy("sell_month", "city").agg(
        count("*").alias("sales"),
        percentile_approx("last_asking_price", [0.1, 0.5, 0.9], _SKETCH_ACCURACY).alias(
            "price"
        ),
        percentile_approx("sell_duration_days", [0.5, 0.9], _SKETCH_ACCURACY).alias(
            "days"
        ),
    )
    price, days = col("price"), col("days")
    bands = alias_columns(
        price_p10=price[0],
        price_p50=price[1],
        price_p90=price[2],
        days_p50=days[0],
        days_p90=days[1],
    )
    return percentiles.select("sell_month", "city", "sales", *bands)


def price_trend_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's gap-filled monthly price trend, with a moving average and year-over-year comparison."""
    return compare_year_over_year(prepare_sales(LISTINGS.load(spark, data_dir)))


def homes_on_market_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly inventory and months of supply per city."""
    return track_supply(LISTINGS.load(spark, data_dir))


def approx_market_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentile bands to plot around the mean trends."""
    return estimate_percentile_bands(prepare_sales(LISTINGS.load(spark, data_dir)))
