"""Price analysis by location, energy class, building age, size and free-form attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    inline,
    lit,
    regr_intercept,
    regr_slope,
    stddev_pop,
    struct,
    try_divide,
    when,
    year,
)

from gevel.functions.columns import all_not_null, exact_mean, alias_columns
from gevel.functions.homes import (
    ENERGY_CLASSES,
    energy_class_from_rank,
    energy_rank,
    has_unit_price,
    postcode_area,
    unit_price,
)
from gevel.functions.payloads import decode_object
from gevel.operators.joins import lookup_join
from gevel.operators.quantiles import exact_quantiles
from gevel.plans.charts import scatter_points
from gevel.plans.sales import prepare_sales
from gevel.sources.tables import LISTINGS


def summarize_unit_prices(listings: DataFrame) -> DataFrame:
    """Compute the median and pooled price per square metre overall and per city, neighborhood and postcode area."""
    city, all_literal = col("city"), lit("all")
    levels = {
        "all": (all_literal, all_literal),
        "city": (city, all_literal),
        "neighborhood": (city, col("neighborhood")),
        "postcode_area": (city, postcode_area()),
    }
    level_structs = (
        struct(*alias_columns(level=lit(name), city=city_col, place=place_col))
        for name, (city_col, place_col) in levels.items()
    )
    exploded = (
        listings.filter(has_unit_price() & city.isNotNull())
        .select(inline(array(*level_structs)), "last_asking_price", "surface_area")
        .dropna(subset="place")
    )
    group_keys = ["level", "city", "place"]
    pooled = exploded.groupBy(*group_keys).agg(
        (F.sum("last_asking_price") / F.sum("surface_area")).alias("pooled_per_m2")
    )
    medians = exact_quantiles(exploded, group_keys, unit_price(), median_per_m2=0.5)
    return medians.withColumnRenamed("values", "listings").join(pooled, group_keys)


def measure_label_premium(listings: DataFrame) -> DataFrame:
    """Compute the median ratio of a home's unit price to the mean of its peers, per energy class.

    Peers are the other homes sold in the same neighborhood and year. Their leave-one-out mean is derived from the
    group total minus the home's own price, which avoids a pairwise self-join.
    """
    derived_columns = alias_columns(
        year=year("sell_date"), label_rank=energy_rank(), price=unit_price()
    )
    homes = (
        listings.filter(has_unit_price())
        .select("listing_id", "city", "neighborhood", *derived_columns)
        .dropna()
    )
    group_keys = ["city", "neighborhood", "year"]
    totals = (
        homes.groupBy(*group_keys)
        .agg(*alias_columns(peers=count("*") - 1, total=F.sum("price")))
        .filter("peers > 0")
    )
    ratio = try_divide(col("price") * col("peers"), col("total") - col("price"))
    medians = exact_quantiles(
        lookup_join(homes, totals, group_keys), ["label_rank"], ratio, median_ratio=0.5
    )
    label = energy_class_from_rank(col("label_rank"))
    return medians.select(
        *alias_columns(energy_label=label, label_rank="label_rank", listings="values"),
        "median_ratio"
    )


def flag_outliers(
    listings: DataFrame, iqr_multiplier: float = 3.0, min_listings: int = 20
) -> DataFrame:
    """Return listings whose unit price is over ``iqr_multiplier`` IQRs outside the quartiles of their city and year."""
    homes = listings.filter(
        has_unit_price() & all_not_null("city", "sell_date")
    ).select(
        "listing_id",
        "city",
        *alias_columns(sale_year=year("sell_date"), price_per_m2=unit_price())
    )
    group_keys = ["city", "sale_year"]
    price = col("price_per_m2")
    quartiles = exact_quantiles(homes, group_keys, price, q1=0.25, q3=0.75).filter(
        col("values") >= min_listings
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    fences = quartiles.select(
        *group_keys,
        *alias_columns(lower_fence=col("q1") - margin, upper_fence=col("q3") + margin)
    )
    side = when(price < col("lower_fence"), "low").when(
        price > col("upper_fence"), "high"
    )
    flagged = lookup_join(homes, fences, group_keys).select(
        *homes.columns, "lower_fence", "upper_fence", side.alias("side")
    )
    return flagged.dropna(subset="side")


def profile_decades(sales: DataFrame) -> DataFrame:
    """Aggregate price, area, days on market and share of energy class A or better per city and construction decade."""
    decade = (floor(year("building_year") / 10) * 10).cast("int")
    agg_exprs = alias_columns(
        sales=count("*"),
        mean_price=exact_mean("last_asking_price"),
        mean_area=exact_mean("surface_area"),
        mean_days=exact_mean("sell_duration_days"),
        class_a_share=count_if(energy_rank() <= ENERGY_CLASSES.index("a") + 1)
        / count("*"),
    )
    return sales.groupBy("city", decade.alias("decade")).agg(*agg_exprs)


def summarize_attributes(listings: DataFrame) -> DataFrame:
    """Compute the mean price and days on market per label and value in ``misc_data``."""
    entries = explode(decode_object(col("misc_data"))).alias("label", "value")
    means = alias_columns(
        mean_price=exact_mean("last_asking_price"),
        mean_days=exact_mean("sell_duration_days"),
    )
    attributes = listings.select(entries, "last_asking_price", "sell_duration_days")
    return attributes.groupBy("label", "value").agg(
        count("*").alias("listings"), *means
    )


def fit_trendlines(sales: DataFrame) -> DataFrame:
    """Compute the least-squares line and Pearson correlation per city and scatter chart, or null where undefined."""
    x, y = "x", "last_asking_price"
    # Compare min and max: floating-point error when merging partial aggregates can give constant values a nonzero variance.
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    agg_exprs = alias_columns(
        sales=count("*"),
        slope=when(x_varies, regr_slope(y, x)),
        intercept=when(x_varies, regr_intercept(y, x)),
        correlation=when(
            x_varies & y_varies,
            try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
        ),
    )
    return scatter_points(sales).groupBy("city", "chart").agg(*agg_exprs)


def price_per_m2_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price per square metre at each geographic level."""
    return summarize_unit_prices(LISTINGS.load(spark, data_dir))


def energy_label_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price premium of each energy class relative to comparable homes."""
    return measure_label_premium(LISTINGS.load(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose price per square metre is an outlier, often because of incorrectly parsed digits."""
    return flag_outliers(LISTINGS.load(spark, data_dir))


def building_decade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales statistics per city and construction decade."""
    return profile_decades(prepare_sales(LISTINGS.load(spark, data_dir)))


def attribute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price and days on market per free-form attribute, such as a garden or garage."""
    return summarize_attributes(LISTINGS.load(spark, data_dir))


def scatter_trendlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trendline and correlation of both scatter charts for each city."""
    return fit_trendlines(prepare_sales(LISTINGS.load(spark, data_dir)))
