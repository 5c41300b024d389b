"""Traffic metrics across all workers: request outcomes and repeated fetches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from gevel import site
from gevel.functions.columns import alias_columns
from gevel.functions.responses import status_counts, worker_role
from gevel.sources.tables import FETCH_LOG

# 2^16 HyperLogLog registers give a standard error of 0.4 percent.
_LOG2_REGISTERS = 16
_MERGE_GROUPS = 64


def health_aggregates() -> dict[str, Column]:
    """Return aggregates that count requests in total and per monitored outcome. Input must be deduplicated."""
    return {
        "requests": count("*"),
        **status_counts(),
        "no_response": count_if(isnull("status")),
        "captchas": count_if("captcha"),
        "outages": count_if("outage"),
    }


def count_statuses(fetch_log: DataFrame) -> DataFrame:
    """Count distinct requests per role and monitored HTTP status. The status filter is pushed down to the scan."""
    monitored = fetch_log.filter(col("status").isin(*site.MONITORED_STATUSES))
    return monitored.groupBy(*alias_columns(role=worker_role()), "status").agg(
        *alias_columns(requests=count_distinct("request_id"))
    )


def estimate_distinct_urls(fetch_log: DataFrame) -> DataFrame:
    """Estimate distinct URLs per day, per trailing week and to date, in one scan by merging daily HLL sketches."""
    daily_sketches = fetch_log.groupBy(col("fetched_at").cast("date").alias("day")).agg(
        hll_sketch_agg(xxhash64("url"), _LOG2_REGISTERS).alias("sketch")
    )
    day_window = Window.orderBy(unix_date("day"))
    sketches = {
        "urls_day": col("sketch"),
        "urls_week": hll_union_agg("sketch").over(day_window.rangeBetween(-6, 0)),
        "urls_total": hll_union_agg("sketch").over(day_window),
    }
    return daily_sketches.select(
        "day",
        *(hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()),
    )


def estimate_frequent_urls(
    fetch_log: DataFrame, min_fraction: float = 0.0002
) -> DataFrame:
    """Estimate which URLs account for more than ``min_fraction`` of the log's rows.

    A frequent-items sketch that tracks m URLs overcounts by at most 2.7 N / m, which here is less than half the
    threshold. Sketches are merged in two stages, so that no task receives one from every input split.
    """
    max_tracked = int(8 / min_fraction)
    top_k = int(2 / min_fraction)
    partial_sketches = fetch_log.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        *alias_columns(
            sketch=expr(f"approx_top_k_accumulate(url, {max_tracked})"),
            log_rows=count("*"),
        )
    )
    # Group by a constant so that an empty log yields no rows; a global aggregate would fail on zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        *alias_columns(
            sketch=expr(f"approx_top_k_combine(sketch, {max_tracked})"),
            log_rows=F.sum("log_rows"),
        )
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "log_rows"
    )
    frequent_urls = estimates.filter(col("count") > col("log_rows") * min_fraction)
    return frequent_urls.select(*alias_columns(url="item", estimated_rows="count"))


def status_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, forbidden and rate-limited requests per worker role."""
    return count_statuses(FETCH_LOG.load(spark, data_dir))


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct URLs fetched, to measure redundant work."""
    return estimate_distinct_urls(FETCH_LOG.load(spark, data_dir))


def approx_most_fetched_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently fetched URLs with their estimated counts."""
    return estimate_frequent_urls(FETCH_LOG.load(spark, data_dir))
