"""Hourly anomaly detection on worker traffic. All windows operate on data aggregated by role and hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    median,
    percentile,
    pmod,
    sqrt,
    try_divide,
    when,
)

from gevel.functions.columns import alias_columns
from gevel.functions.responses import worker_role
from gevel.functions.times import HOUR, time_bucket_index, time_bucket_start
from gevel.operators.calendar import fill_gaps
from gevel.operators.evaluation import materialize
from gevel.plans.traffic import health_aggregates
from gevel.plans.workers import deduplicate_requests
from gevel.sources.tables import FETCH_LOG, FLEET_LOG

ERROR_MEASURES = (
    "status_403",
    "status_429",
    "no_response",
    "captchas",
    "outages",
    "blocked",
)

_MAD_TO_STDDEV = 1.4826
# Hours more than this many deviations from the median are outliers and are excluded from the baseline.
_BASELINE_DEVIATIONS = 3


def detect_anomalies(fetch_log: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return the hours in which a role had unusually high or low request volume, or unusually many errors.

    Every hour from a role's first to the log's last is scored, including hours without traffic. The ``expected``
    baseline is estimated from non-outlier hours: volume by hour of day, and a rate for each error type. ``score`` is
    the residual in the role's own robust standard deviations, floored at the sampling noise. As a result, neither two
    errors in a low-traffic hour nor the idle periods of a bursty role trigger an alert.
    """
    series_window = Window.partitionBy("role", "measure")
    hour_of_day_window = Window.partitionBy("role", "measure", pmod("hour", lit(24)))
    is_volume = col("measure") == "volume"
    observed = col("observed")
    requests = col("requests")

    def mask_outliers(value: Column) -> Column:
        return when(F.abs("score") <= _BASELINE_DEVIATIONS, value)

    def add_scores(
        series: DataFrame, expected_volume: Column, expected_rate: Column
    ) -> DataFrame:
        # Error rates also drift from hour to hour. Unlike sampling noise, this doesn't average out over many requests.
        exposure = when(is_volume, 1).otherwise(requests)
        overdispersion = when(
            requests > 0, ((col("departure") * _MAD_TO_STDDEV) ** 2 - 1) / exposure
        )
        variance = 1 + exposure * greatest(
            median(overdispersion).over(series_window), lit(0)
        )
        return (
            series.withColumn(
                "expected",
                when(is_volume, expected_volume).otherwise(requests * expected_rate),
            )
            .withColumn(
                "departure",
                _stabilize_variance(observed, is_volume)
                - _stabilize_variance(col("expected"), is_volume),
            )
            .withColumn("score", col("departure") / sqrt(variance))
        )

    median_volume = percentile(observed, 0.5).over(series_window)
    initial_scores = add_scores(
        _hourly_series(fetch_log),
        median_volume,
        median(try_divide(observed, requests)).over(series_window),
    )
    # Add the median as one extra observation, to smooth the hours of day that occur only once in a short log.
    baseline_volume = (
        coalesce(F.sum(mask_outliers(observed)).over(hour_of_day_window), lit(0))
        + median_volume
    ) / (F.count(mask_outliers(observed)).over(hour_of_day_window) + 1)
    baseline_rate = try_divide(
        F.sum(mask_outliers(observed)).over(series_window),
        F.sum(mask_outliers(requests)).over(series_window),
    )
    return (
        add_scores(initial_scores, baseline_volume, baseline_rate)
        .filter(
            (col("score") >= threshold) | (is_volume & (col("score") <= -threshold))
        )
        .withColumn("hour_start", time_bucket_start(col("hour"), HOUR))
        .select(
            "role", "hour_start", "measure", "requests", "observed", "expected", "score"
        )
    )


def _hourly_series(fetch_log: DataFrame) -> DataFrame:
    """Return the ``observed`` count per role, hour and measure, along with the hour's total ``requests``."""
    hour = time_bucket_index(col("fetched_at"), HOUR)
    grouped = deduplicate_requests(fetch_log).groupBy(
        *alias_columns(role=worker_role(), hour=hour)
    )
    counts = materialize(
        grouped.agg(*alias_columns(**health_aggregates(), blocked=count_if("blocked"))),
        last_hour=F.max("hour"),
    )
    series = fill_gaps(
        counts.rows, ["role"], "hour", until=counts.measures["last_hour"]
    )
    measures = [col("requests").alias("volume"), *ERROR_MEASURES]
    return series.unpivot(["role", "hour", "requests"], measures, "measure", "observed")


def _stabilize_variance(count: Column, is_volume: Column) -> Column:
    """Apply the Anscombe transform, giving Poisson (volume) and binomial (error) counts roughly unit variance."""
    requests = col("requests")
    binomial_transform = sqrt(requests + 1 / 2) * asin(
        sqrt((count + 3 / 8) / (requests + 3 / 4))
    )
    return 2 * when(is_volume, sqrt(count + 3 / 8)).otherwise(binomial_transform)


def fetch_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours with anomalous request volume or error rates, separately for crawlers and scrapers."""
    return detect_anomalies(FETCH_LOG.load(spark, data_dir))


def fleet_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalous hours of the 24/7 deployment: traffic gaps and spikes, error bursts and stopped roles."""
    return detect_anomalies(FLEET_LOG.load(spark, data_dir))
