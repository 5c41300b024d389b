"""The dashboard's monthly summary table, updated incrementally with each load."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit, trunc

from gevel.plans.sales import MONTHLY_TOTALS, monthly_totals, prepare_sales, with_means
from gevel.sources.files import scratch_location
from gevel.sources.store import Change, Store
from gevel.sources.tables import LISTINGS

# Cumulative totals after a load, with the number of sales that the load added to each row.
SUMMARY = MONTHLY_TOTALS.extended(added="bigint", load_month="date")


def merge_load(store: Store, sales: DataFrame, load_month: date) -> None:
    """Merge one load of sales into the stored summary without rereading earlier loads. Idempotent per load month."""
    load_key = f"load of {load_month}"

    def plan() -> Change | None:
        if store.position(load_key):
            return None
        merged = monthly_totals(sales, earlier=store.read(SUMMARY)).withColumn(
            "load_month", lit(load_month)
        )
        return Change(replace={SUMMARY: merged}, positions={load_key: 1})

    store.update(plan)


def split_monthly_loads(sales: DataFrame) -> dict[date, DataFrame]:
    """Split sales by scrape month, oldest first. A single partitioned write gives each load its own files."""
    spark = sales.sparkSession
    observation = Observation()
    location = scratch_location(spark, "loads")
    load_month = trunc(col("scraped_at").cast("date"), "month").alias("load_month")
    df = sales.select(*MONTHLY_TOTALS.columns, load_month)
    df.observe(
        observation, collect_set("load_month").alias("months")
    ).write.partitionBy("load_month").parquet(location)
    loads = spark.read.schema(df.schema).parquet(location)
    return {
        month: loads.filter(col("load_month") == month)
        for month in sorted(observation.get["months"])
    }


def read_summary_history(store: Store) -> DataFrame:
    """Return the summary rows that each load changed, with their values as of that load."""
    changed_rows = with_means(store.read_history(SUMMARY).filter("added > 0"))
    return changed_rows.select(
        "load_month", "sell_month", "city", "added", "sales", "mean_price", "mean_days"
    )


def incremental_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary incrementally, one scrape month at a time, and return its change history."""
    store = Store.scratch(spark, "summary")
    for load_month, sales in split_monthly_loads(
        prepare_sales(LISTINGS.load(spark, data_dir))
    ).items():
        merge_load(store, sales, load_month)
    return read_summary_history(store)
