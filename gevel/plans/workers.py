"""Per-worker monitoring metrics for crawlers and scrapers, computed from the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from gevel import site
from gevel.functions.columns import alias_columns
from gevel.functions.responses import (
    is_blocked,
    is_captcha,
    is_outage,
    status_counts,
    worker_role,
)
from gevel.functions.times import seconds_between
from gevel.operators.evaluation import materialize
from gevel.operators.joins import last_per_key
from gevel.operators.ordered import max_of, min_of, with_earlier, with_later
from gevel.operators.quantiles import exact_quantiles
from gevel.sources.store import Change, Store
from gevel.sources.tables import FETCH_LOG, Table

WORKER_COUNTERS = Table.declare(
    "worker_counters",
    worker="string",
    role="string",
    pages="bigint",
    status_200="bigint",
    status_403="bigint",
    status_429="bigint",
    captchas="bigint",
    outages="bigint",
)


def flag_requests(fetch_log: DataFrame) -> DataFrame:
    """Replace page titles with boolean flags to avoid shuffling long strings."""
    flags = alias_columns(
        captcha=is_captcha(), outage=is_outage(), blocked=is_blocked()
    )
    return fetch_log.select("request_id", "worker", "fetched_at", "status", *flags)


def deduplicate_requests(fetch_log: DataFrame) -> DataFrame:
    """Return the distinct rows of ``flag_requests``."""
    return flag_requests(fetch_log).distinct()


def count_per_worker(fetch_log: DataFrame) -> DataFrame:
    """Count pages, monitored statuses, captchas and (for crawlers only) outages per worker."""
    outages = when(worker_role() == "crawler", count_if("outage"))
    counters = alias_columns(
        role=worker_role(),
        pages=count("*"),
        **status_counts(),
        captchas=count_if("captcha"),
        outages=outages
    )
    return deduplicate_requests(fetch_log).groupBy("worker").agg(*counters)


def publish_counters(store: Store, fetch_log: DataFrame) -> None:
    """Upsert the counters of the workers in the log, leaving other workers' counters unchanged."""
    updates = count_per_worker(fetch_log).withColumn("is_fresh", lit(True))

    def plan() -> Change:
        combined = updates.unionByName(
            store.read(WORKER_COUNTERS).withColumn("is_fresh", lit(False))
        )
        return Change(
            replace={WORKER_COUNTERS: last_per_key(combined, ["worker"], ["is_fresh"])}
        )

    store.update(plan)


def find_blocked_streaks(fetch_log: DataFrame) -> DataFrame:
    """Find each worker's runs of consecutive blocked requests by grouping on the next unblocked request."""
    request_key = struct("fetched_at", "request_id")
    requests = with_later(
        materialize(
            deduplicate_requests(fetch_log).select(
                "worker", "fetched_at", "request_id", "blocked"
            )
        ),
        ["worker"],
        ["fetched_at", "request_id"],
        recovery=min_of(when(~col("blocked"), request_key)),
    )
    streak_aggregates = alias_columns(
        first_request_id=F.min(request_key)["request_id"],
        started_at=F.min("fetched_at"),
        ended_at=F.max("fetched_at"),
        requests=count("*"),
        recovered_at="recovery.fetched_at",
    )
    streaks = (
        requests.filter("blocked").groupBy("worker", "recovery").agg(*streak_aggregates)
    )
    return streaks.select(
        "first_request_id",
        "worker",
        "started_at",
        "ended_at",
        "requests",
        "recovered_at",
    )


def measure_pauses(
    fetch_log: DataFrame, min_pause: float = site.MIN_PAUSE_SECONDS
) -> DataFrame:
    """Summarize the gaps between each worker's consecutive requests: count below ``min_pause``, minimum and median."""
    requests = with_earlier(
        materialize(fetch_log.select("worker", "fetched_at", "request_id").distinct()),
        ["worker"],
        ["fetched_at", "request_id"],
        previous=max_of(col("fetched_at")),
    )
    gap = seconds_between(col("previous"), col("fetched_at")).cast("double")
    gaps = materialize(requests.select("worker", gap.alias("gap"))).rows
    totals = gaps.groupBy("worker").agg(
        *alias_columns(
            requests=count("*"),
            short_gaps=count_if(col("gap") < min_pause),
            min_gap_seconds=F.min("gap"),
        )
    )
    medians = exact_quantiles(gaps, ["worker"], col("gap"), median_gap_seconds=0.5)
    return totals.join(medians.drop("values"), "worker", "left")


def worker_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every worker's monitoring counters to a table and return it."""
    store = Store.scratch(spark, "worker-counters")
    publish_counters(store, FETCH_LOG.load(spark, data_dir))
    return store.read(WORKER_COUNTERS)


def blocked_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a worker was refused or served captchas, and when it recovered."""
    return find_blocked_streaks(FETCH_LOG.load(spark, data_dir))


def throttle_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each worker respects the minimum delay between requests."""
    return measure_pauses(FETCH_LOG.load(spark, data_dir))
