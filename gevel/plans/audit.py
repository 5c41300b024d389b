"""Audit reports on backlog, drop-off and data quality across the pipeline stages."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    posexplode,
    regexp_extract,
    try_divide,
    when,
)

from gevel import site
from gevel.functions.columns import all_not_null, exact_mean, alias_columns
from gevel.functions.homes import energy_rank
from gevel.functions.times import (
    HOUR,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from gevel.functions.urls import link_of, listing_id_of
from gevel.operators.calendar import fill_gaps
from gevel.operators.evaluation import materialize, ensure_parallelism
from gevel.operators.ordered import forward_asof_join
from gevel.plans.queues import pushed_links, pushed_urls
from gevel.plans.records import (
    REASONS,
    REQUIRED_COLUMNS,
    filter_valid_records,
    validate_messages,
)
from gevel.sources.tables import (
    DATA_QUEUE,
    DETAIL_PAGES,
    FETCH_LOG,
    LINK_QUEUE,
    LISTINGS,
    SEEN_LINKS,
)

# Columns that the writer always populates, even though the table schema allows nulls.
NON_NULL_COLUMNS = (
    *REQUIRED_COLUMNS,
    "sell_duration_days",
    "city",
    "postcode",
    "url",
    "misc_data",
)


def audit_listings(listings: DataFrame) -> DataFrame:
    """Return one row per listing and violated rule. Rules with null inputs are skipped."""
    rules = {f"null_{column}": isnull(column) for column in NON_NULL_COLUMNS} | {
        "duration_mismatch": col("sell_duration_days")
        != datediff("sell_date", "offer_since"),
        "sold_before_offer": col("sell_date") < col("offer_since"),
        "id_not_in_url": isnotnull("url")
        & ~listing_id_of(col("url")).eqNullSafe(col("listing_id")),
        "unknown_energy_label": isnotnull("energy_label") & energy_rank().isNull(),
    }
    findings = array(*(when(is_violated, name) for name, is_violated in rules.items()))
    return listings.select("listing_id", explode(findings).alias("finding")).dropna(
        subset="finding"
    )


def split_cities(listings: DataFrame) -> DataFrame:
    """Break down each stored city by the place name in its listing URLs, with each place's share and mean price."""
    place = nullif(regexp_extract("url", site.CITY_URL_PATTERN, 1), lit(""))
    grouped = listings.filter(all_not_null("city")).groupBy(
        "city", place.alias("place")
    )
    place_stats = grouped.agg(
        *alias_columns(listings=count("*"), mean_price=exact_mean("last_asking_price"))
    )
    return place_stats.withColumn(
        "share", col("listings") / F.sum("listings").over(Window.partitionBy("city"))
    )


def count_funnel(**links_by_step: DataFrame) -> DataFrame:
    """Count distinct listing links by the set of steps they appear in. Each step is a single-column DataFrame of links.

    Uses a union and a bitmask aggregation instead of a chain of outer joins.
    """
    step_bits = {step: 1 << index for index, step in enumerate(links_by_step)}
    tagged_dfs = (
        links.toDF("link").withColumn("steps", lit(step_bits[step]))
        for step, links in links_by_step.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .filter(col("link").startswith(site.LISTING_PREFIX))
        .groupBy("link")
        .agg(bit_or("steps").alias("steps"))
        .groupBy(
            *(
                (col("steps").bitwiseAND(bit) > 0).alias(step)
                for step, bit in step_bits.items()
            )
        )
        .agg(count("*").alias("addresses"))
    )


def count_daily_outcomes(
    validated_messages: DataFrame, listings: DataFrame
) -> DataFrame:
    """Count the messages the writer would insert, ignore or reject per push date, given the existing listings."""
    day = col("pushed_at").cast("date").alias("day")
    messages = materialize(
        validated_messages.select(day, "seq", "listing_id", "reason")
    ).rows
    rejection_counts = {reason: count_if(col("reason") == reason) for reason in REASONS}
    totals = messages.groupBy("day").agg(
        *alias_columns(
            messages=count("*"), rejected=count("reason"), **rejection_counts
        )
    )
    inserts = (
        filter_valid_records(messages)
        .groupBy("listing_id")
        .agg(min_by("day", "seq").alias("day"))
        .join(listings, "listing_id", "left_anti")
        .groupBy("day")
        .agg(count("*").alias("inserted"))
    )
    daily_counts = totals.join(inserts, "day", "left").fillna({"inserted": 0})
    ignored_expr = "messages - inserted - rejected AS ignored"
    reject_share_expr = "rejected / messages AS reject_share"
    return daily_counts.selectExpr(
        "day", "messages", "inserted", ignored_expr, *REASONS, reject_share_expr
    )


def track_backlog(
    link_queue: DataFrame, data_queue: DataFrame, host: str = site.HOST
) -> DataFrame:
    """Return hourly counts of links pushed, matched by a scraped record and still pending, with the mean wait time."""
    order_columns = ["pushed_at", "seq"]
    links = forward_asof_join(
        pushed_links(link_queue, host),
        pushed_urls(ensure_parallelism(data_queue)),
        "url",
        order_columns,
        order_columns,
    )
    pushed_at = col("pushed_at")
    answered_at = col("answer.pushed_at")
    events = links.select(
        posexplode(array(pushed_at, answered_at)).alias("is_answer", "time"),
        seconds_between(pushed_at, answered_at).alias("wait"),
    ).dropna(subset="time")
    hourly_totals = events.groupBy(
        time_bucket_index(col("time"), HOUR).alias("hour")
    ).agg(
        count_if(col("is_answer") == 0).alias("pushed"),
        F.sum("is_answer").alias("answered"),
        F.sum(when(col("is_answer") == 1, col("wait"))).cast("double").alias("waited"),
    )
    return fill_gaps(hourly_totals, [], "hour").select(
        time_bucket_start(col("hour"), HOUR).alias("hour_start"),
        "pushed",
        "answered",
        F.sum(col("pushed") - col("answered"))
        .over(Window.orderBy("hour"))
        .alias("backlog"),
        try_divide("waited", "answered").alias("mean_wait_seconds"),
    )


def stored_listing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored table against the writer's rules, which are stricter than the table's constraints."""
    return audit_listings(LISTINGS.load(spark, data_dir))


def places_behind_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the places grouped under each city. Only a name's first word is stored, so 'Den' is not just Den Haag."""
    return split_cities(LISTINGS.load(spark, data_dir))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all stages by URL to show how many listing links drop off at each one."""
    link = link_of(col("url")).alias("url")
    return count_funnel(
        seen=SEEN_LINKS.load(spark, data_dir),
        queued=pushed_urls(LINK_QUEUE.load(spark, data_dir)).select("url"),
        fetched=FETCH_LOG.load(spark, data_dir)
        .select(link)
        .union(DETAIL_PAGES.load(spark, data_dir).select(link)),
        scraped=pushed_urls(
            ensure_parallelism(DATA_QUEUE.load(spark, data_dir))
        ).select(link),
        stored=LISTINGS.load(spark, data_dir).select(link),
    )


def daily_writer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the writer's messages per day by outcome: inserted, ignored, or rejected (by reason)."""
    return count_daily_outcomes(
        validate_messages(DATA_QUEUE.load(spark, data_dir)),
        LISTINGS.load(spark, data_dir),
    )


def link_backlog_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly backlog of queued links, which shows when more scrapers are needed."""
    return track_backlog(
        LINK_QUEUE.load(spark, data_dir), DATA_QUEUE.load(spark, data_dir)
    )
