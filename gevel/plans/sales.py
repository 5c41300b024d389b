"""Sales data for the dashboard: listings with all required fields in the seven tracked cities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from gevel.functions.columns import all_not_null, alias_columns
from gevel.functions.times import DAY
from gevel.sources.tables import LISTINGS, Table

# Dashboard cities as spelled in the table ('Den' is Den Haag), and the filter option that selects all of them.
CITIES = (
    "Amsterdam",
    "Rotterdam",
    "Den",
    "Groningen",
    "Tilburg",
    "Eindhoven",
    "Utrecht",
)
ALL_CITIES = "Alle"

# Columns that must be non-null for a listing to count as a sale.
SALE_COLUMNS = (
    "last_asking_price",
    "surface_area",
    "sell_duration_days",
    "sell_date",
    "offer_since",
    "energy_label",
)

# Maximum number of points to render in the browser.
SAMPLE_SIZE = 100_000

# Chart measures. Sums rather than means, so that single sales and pre-aggregated rows can be aggregated alike.
ADDITIVE_MEASURES = ("sales", "price_sum", "days_sum")

MONTHLY_TOTALS = Table.declare(
    "monthly_totals",
    sell_month="date",
    city="string",
    sales="bigint",
    price_sum="bigint",
    days_sum="bigint",
)


def prepare_sales(listings: DataFrame) -> DataFrame:
    """Filter listings to sales and add ``sell_month`` and ``ADDITIVE_MEASURES``. The filter is pushed down."""
    return listings.filter(
        all_not_null(*SALE_COLUMNS) & col("city").isin(*CITIES)
    ).selectExpr(
        "*",
        "trunc(sell_date, 'month') AS sell_month",
        "1 AS sales",
        "last_asking_price AS price_sum",
        "sell_duration_days AS days_sum",
    )


def sum_measures() -> list[Column]:
    """Return a sum expression for each of the ``ADDITIVE_MEASURES``."""
    return [F.sum(measure).alias(measure) for measure in ADDITIVE_MEASURES]


def resolve_city_choice(choice: str) -> str:
    """Resolve a case-insensitive city choice to its canonical spelling."""
    for option in (ALL_CITIES, *CITIES):
        if option.lower() == choice.lower():
            return option
    raise ValueError(
        f"unknown city {choice!r}; choose {ALL_CITIES} or one of {', '.join(CITIES)}"
    )


def filter_by_city(df: DataFrame, choice: str) -> DataFrame:
    """Filter to the chosen city. Comparing with the stored spelling lets the scan skip other cities' files."""
    city = resolve_city_choice(choice)
    return df if city == ALL_CITIES else df.filter(col("city") == city)


def monthly_totals(sales: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Aggregate sales into ``MONTHLY_TOTALS``, merging any ``earlier`` totals. ``added`` counts only the new sales."""
    combined = sales.select(*MONTHLY_TOTALS.columns, col("sales").alias("added"))
    if earlier is not None:
        combined = combined.unionByName(
            earlier.select(*MONTHLY_TOTALS.columns, lit(0).alias("added"))
        )
    return combined.groupBy("sell_month", "city").agg(
        *sum_measures(), F.sum("added").alias("added")
    )


def with_means(totals: DataFrame) -> DataFrame:
    """Replace the sum columns of monthly totals with ``mean_price`` and ``mean_days``."""
    means = {
        "mean_price": expr("price_sum / sales"),
        "mean_days": expr("days_sum / sales"),
    }
    return totals.withColumns(means).drop("price_sum", "days_sum")


def sample_sales(sales: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Return a uniform sample of exactly ``size`` sales, or all of them if there are fewer.

    The sample consists of the sales with the lowest id hashes, so it does not depend on input order. A hash threshold
    first reduces the input to about twice the sample size, so that tasks don't each send ``size`` rows.
    """
    total_count = sales.count()
    if total_count <= size:
        return sales
    id_hash = xxhash64("listing_id")
    fraction = 2 * size / total_count
    while (
        candidates := sales.filter(id_hash / 2.0**64 + 0.5 <= fraction)
    ).count() < size:
        fraction *= 2
    return candidates.orderBy(id_hash, "listing_id").limit(size)


def analytics_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales table used by all charts, with time on market in days and seconds."""
    duration_days = col("sell_duration_days").cast("double")
    return prepare_sales(LISTINGS.load(spark, data_dir)).select(
        "listing_id",
        "last_asking_price",
        "surface_area",
        "bedrooms",
        "listing_type",
        "sell_date",
        "neighborhood",
        "offer_since",
        "city",
        "energy_label",
        *alias_columns(
            sell_duration_days=duration_days, sell_duration_seconds=duration_days * DAY
        ),
        "sell_month",
    )


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, deterministic sample of sales that is small enough to plot."""
    columns = (
        "city",
        "sell_date",
        "last_asking_price",
        "surface_area",
        "sell_duration_days",
        "listing_type",
        "bedrooms",
    )
    return sample_sales(
        prepare_sales(LISTINGS.load(spark, data_dir)).select("listing_id", *columns)
    )
