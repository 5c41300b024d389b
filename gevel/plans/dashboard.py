"""Dashboard job: publish the data of all charts for one city choice from a single snapshot of the listings table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from gevel.operators.evaluation import materialize
from gevel.plans import charts
from gevel.plans.sales import (
    ALL_CITIES,
    filter_by_city,
    resolve_city_choice,
    prepare_sales,
    sum_measures,
)
from gevel.sources.files import scratch_location
from gevel.sources.inputs import read_input
from gevel.sources.store import Change, Store
from gevel.sources.tables import LISTINGS, Table

# Line and bar charts share one schema: a value per city and x-axis item.
SERIES = {
    name: Table.declare(name, city="string", item="string", value="double")
    for name in (
        "price_trend",
        "days_trend",
        "monthly_sales",
        "city_price",
        "days_histogram",
        "energy_labels",
        "type_price",
        "neighborhood_price",
    )
}
POINTS = {
    name: Table.declare(
        name,
        listing_id="string",
        x="int",
        last_asking_price="int",
        city="string",
        listing_type="string",
        bedrooms="int",
    )
    for name in charts.SCATTER_AXES
}
AXIS_CEILINGS = Table.declare(
    "axis_ceilings", selection="string", price_ceiling="double", days_ceiling="double"
)


def build_chart_data(
    listings: DataFrame, city_choice: str = ALL_CITIES
) -> dict[Table, DataFrame]:
    """Build the DataFrame for each chart, keyed by output table.

    The city ranking always covers all cities. Choosing a single city adds home type and neighborhood rankings.
    """
    city_choice = resolve_city_choice(city_choice)
    all_sales = prepare_sales(listings)
    sales = filter_by_city(all_sales, city_choice)
    ranking_columns = (
        [] if city_choice == ALL_CITIES else ["listing_type", "neighborhood"]
    )
    all_aggs = _aggregate_by_each_column(
        all_sales,
        ["sell_month", "sell_duration_days", "energy_label", *ranking_columns],
    )
    city_aggs = {
        column: filter_by_city(df, city_choice) for column, df in all_aggs.items()
    }

    trends = charts.monthly_trends(city_aggs["sell_month"])
    month_expr = "substring(CAST(sell_month AS string), 1, 7)"
    city_item_expr = "'all'" if city_choice == ALL_CITIES else "city"
    series_specs = {
        "price_trend": (trends, month_expr, "mean_price"),
        "days_trend": (trends, month_expr, "mean_days"),
        "monthly_sales": (trends, month_expr, "sales"),
        "city_price": (
            charts.rank_cities(all_aggs["sell_month"]),
            city_item_expr,
            "mean_price",
        ),
        "days_histogram": (
            charts.duration_histogram(city_aggs["sell_duration_days"]),
            "bin_start",
            "sales",
        ),
        "energy_labels": (
            charts.count_energy_classes(city_aggs["energy_label"]),
            "energy_label",
            "sales",
        ),
    }
    if ranking_columns:
        series_specs["type_price"] = (
            charts.rank_home_types(city_aggs["listing_type"]),
            "home_type",
            "mean_price",
        )
        series_specs["neighborhood_price"] = (
            charts.rank_neighborhoods(city_aggs["neighborhood"]),
            "neighborhood",
            "mean_price",
        )

    chart_data = {
        SERIES[name]: df.selectExpr(
            "city", f"{item_expr} AS item", f"{value_expr} AS value"
        )
        for name, (df, item_expr, value_expr) in series_specs.items()
    }
    chart_data |= {
        POINTS[name]: sales.withColumn("x", col(axis))
        for name, axis in charts.SCATTER_AXES.items()
    }
    return chart_data | {
        AXIS_CEILINGS: charts.axis_ceilings(trends).filter(
            col("selection") == city_choice
        )
    }


def _aggregate_by_each_column(
    sales: DataFrame, columns: list[str]
) -> dict[str, DataFrame]:
    """Aggregate sales by city and each given column, using grouping sets to share one scan and one shuffle."""
    grouped = sales.groupingSets(
        [("city", column) for column in columns], "city", *columns
    )
    aggregates = materialize(grouped.agg(*sum_measures())).rows
    return {column: aggregates.filter(isnotnull(column)) for column in columns}


def publish_dashboard(
    spark: SparkSession, listings: str, output: str, city_choice: str = ALL_CITIES
) -> Store:
    """Atomically replace all charts in the store at ``<output>/<city_choice>``, with one directory per chart.

    The input files are listed only once, so rows appended by a concurrent writer are excluded from every chart.
    """
    store = Store(spark, f"{output}/{resolve_city_choice(city_choice)}")
    store.update(
        lambda: Change(
            replace=build_chart_data(read_input(spark, listings, LISTINGS), city_choice)
        )
    )
    return store


def read_published_series(store: Store) -> DataFrame:
    """Union all line and bar charts of a published dashboard into one DataFrame."""
    chart_names = (name for name in store.contents() if name in SERIES)
    chart_dfs = (
        store.read(SERIES[name]).select(lit(name).alias("chart"), "*")
        for name in chart_names
    )
    return reduce(DataFrame.unionByName, chart_dfs)


def dashboard_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard for all cities and return its line and bar charts."""
    return read_published_series(
        publish_dashboard(
            spark, LISTINGS.inside(data_dir), scratch_location(spark, "dashboard")
        )
    )


def dashboard_one_city(
    spark: SparkSession, data_dir: str, city: str = "Tilburg"
) -> DataFrame:
    """Publish the dashboard for one city and return its line and bar charts."""
    store = publish_dashboard(
        spark, LISTINGS.inside(data_dir), scratch_location(spark, "dashboard"), city
    )
    return read_published_series(store).drop("city")
