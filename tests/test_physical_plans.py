"""Test physical plan properties that cannot be verified from query results on small tables."""

import re

import pytest
from pyspark.sql.functions import concat, count, lit, md5, spark_partition_id, xxhash64

from gevel.operators.joins import MAX_PUSHDOWN_KEYS, lookup_join, prefilter
from gevel.plans import charts, pages, records
from gevel.plans.comparables import find_comparables
from gevel.plans.crawler import Crawler
from gevel.plans.scraper import Scraper
from gevel.plans.table import compact_table
from gevel.plans.writer import Writer
from gevel.site import HOST
from gevel.sources.store import Store
from gevel.sources.tables import (
    DATA_QUEUE,
    DETAIL_PAGES,
    LINK_QUEUE,
    LISTINGS,
    SEEN_LINKS,
)
from gevel.streaming.links import FIRST_LINKS, RepeatFilter
from gevel.streaming.prices import COUNTED_IDS, PriceWatcher, TrendKeeper
from tests.events import capture_spark_events, count_rows_read
from tests.made_up import (
    deliver,
    make_detail_page,
    link,
    queue,
    record,
    make_search_page,
)


@pytest.fixture
def configure(spark):
    """Set Spark SQL options for the duration of one test."""
    option_names = []

    def set_option(name: str, value):
        option_names.append(name)
        spark.conf.set(name, value)

    yield set_option
    for name in option_names:
        spark.conf.unset(name)


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_chart_query_prunes_columns_and_pushes_down_filters(spark, samples, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)
    plan = final_plan(
        charts.monthly_trends_one_city(spark, str(samples / "sf0.001"), "tilburg")
    )
    assert (
        "EqualTo(city,Tilburg)" in plan
        and "IsNotNull(energy_label)" in plan
        and "partial_sum" in plan
    )
    assert not re.search(r"ReadSchema:.*(title|url|misc_data)", plan)


@pytest.fixture(scope="module")
def many_files(spark, samples, tmp_path_factory) -> str:
    """Write tables with one file split per core. Only tables with fewer splits are repartitioned before parsing."""
    data_dir = tmp_path_factory.mktemp("many-files")
    for name in ("data_queue", "search_pages", "detail_pages"):
        df = spark.read.parquet(f"{samples}/sf0.1/{name}.parquet")
        df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def large_tables(spark, tmp_path_factory) -> Store:
    """Return a store with 500,000 keys in each lookup table used by the micro-batches."""
    store = Store(spark, tmp_path_factory.mktemp("large"))
    listing_id = xxhash64("id").cast("string")
    url_path = concat(lit("/detail/"), md5(listing_id))
    null_columns = dict.fromkeys([*LISTINGS.columns, *FIRST_LINKS.columns], lit(None))
    df = spark.range(500_000).withColumns(
        null_columns | {"listing_id": listing_id, "url": url_path, "link": url_path}
    )
    for table in (SEEN_LINKS, FIRST_LINKS, COUNTED_IDS):
        store.seed(table, df)
    return store.seed(LISTINGS, df.withColumn("url", concat(lit(HOST), "url")))


def test_normalize_messages_parses_json_once_without_python_udf_or_shuffle(
    spark, many_files, configure
):
    configure("spark.sql.debug.maxToStringFields", 1000)
    plan = final_plan(
        records.normalize_messages(spark, many_files).filter("city = 'Den'")
    )
    assert plan.count("from_json") == 1
    assert not re.search("Python|Arrow|Exchange", plan)


@pytest.mark.parametrize("query", [pages.search_page_links, pages.detail_page_records])
def test_pages_are_parsed_once_without_shuffle(spark, many_files, query):
    plan = final_plan(query(spark, many_files))
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan


def test_prefilter_does_not_shuffle_table(spark):
    table_df = spark.range(10_000)
    keys_df = spark.range(3_000)
    plan = final_plan(prefilter(table_df, keys_df, at_most=3_000))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert prefilter(table_df, keys_df, at_most=10**9) is table_df


def test_prefilter_pushes_down_all_keys_at_pushdown_limit(spark, large_tables):
    table_df = large_tables.read(COUNTED_IDS)
    keys_df = spark.createDataFrame(
        table_df.filter("listing_id > '5'")
        .orderBy("listing_id")
        .take(MAX_PUSHDOWN_KEYS)
    )
    matched_df = prefilter(table_df, keys_df, MAX_PUSHDOWN_KEYS)
    assert (
        0 < count_rows_read(spark, matched_df.collect) < 10_000
        and matched_df.count() == MAX_PUSHDOWN_KEYS
    )


@pytest.mark.parametrize(
    "kind", [Writer, Crawler, RepeatFilter, TrendKeeper, PriceWatcher]
)
def test_small_batch_scans_fraction_of_large_tables(
    spark, large_tables, tmp_path, kind
):
    stage = kind(
        large_tables,
        *[lambda: large_tables.read(LISTINGS)] * (kind in (Crawler, PriceWatcher)),
    )
    messages = queue(
        *(record(number, url=f"/detail/{number}") for number in (17, 55, 81))
    )
    rows = (
        [make_search_page(1, "/detail/17", "/detail/c5")]
        if kind is Crawler
        else messages
    )
    assert (
        0
        < count_rows_read(
            spark, lambda: stage.run(deliver(tmp_path, stage.source, rows))
        )
        < 15_000
    )


def test_data_skipping_works_after_compaction(spark, large_tables, tmp_path):
    city = (xxhash64("listing_id") % 500).cast("string")
    store = Store(spark, tmp_path / "table").seed(
        LISTINGS, large_tables.read(LISTINGS).withColumn("city", city)
    )
    compact_table(store)
    input_dir = deliver(tmp_path / "queue", DATA_QUEUE, queue(record(44)))
    assert 0 < count_rows_read(spark, lambda: Writer(store).run(input_dir)) < 15_000


def test_pending_links_are_matched_with_new_pages_only(spark, tmp_path):
    pages_dir = deliver(
        tmp_path / "pages",
        DETAIL_PAGES,
        [make_detail_page(number, record(3)) for number in range(5_000)],
    )
    links_dir = deliver(
        tmp_path / "links", LINK_QUEUE, queue({"url": link(1)}, {"url": link(2)})
    )
    scraper = Scraper.open(spark, str(tmp_path / "out"), pages_dir)
    scraper.run(links_dir)
    deliver(tmp_path / "pages", DETAIL_PAGES, [make_detail_page(5_000, record(1))])
    assert 0 < count_rows_read(spark, lambda: scraper.run(links_dir)) < 100
    assert (
        scraper.store.counters().items() >= {"pages_scraped": 1, "pending": 1}.items()
    )


def test_lookup_join_distributes_skewed_key_when_too_large_to_broadcast(
    spark, as_if_large, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(60_000).selectExpr("id", "if(id % 2 = 0, id, -1) AS key")
    joined_df = lookup_join(
        skewed_df,
        skewed_df.filter("key < 1000").groupBy("key").count(),
        ["key"],
        "left",
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), count("count"))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts),
        sum(row[2] for row in partition_counts),
    ) == (60_000, 30_500)
    assert max(row[1] for row in partition_counts) < 15_000


def test_find_comparables_does_not_shuffle_result_rows(spark, as_if_large, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    listings_df = spark.range(2_000).selectExpr(
        "string(id) AS listing_id",
        "'Tilburg' AS city",
        "'Centrum' AS neighborhood",
        "'Villa' AS listing_type",
        "date_from_unix_date(pmod(hash(id), 1500)) AS sell_date",
        "60 + pmod(hash(id, 1), 40) AS surface_area",
        "300000 AS last_asking_price",
    )
    comparables = []
    events = capture_spark_events(
        spark,
        lambda: comparables.extend(find_comparables(listings_df, wanted=20).collect()),
    )
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    assert (
        0
        < sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )
        < len(comparables)
    )


def test_adaptive_execution_is_enabled_within_micro_batches(spark, tmp_path):
    aqe_enabled = []

    class SpyWriter(Writer):
        def plan(self, validated):
            aqe_enabled.append(
                "AdaptiveSparkPlan"
                in final_plan(validated.rows.groupBy("listing_id").count())
            )
            return super().plan(validated)

    SpyWriter(Store(spark, tmp_path / "table")).run(
        deliver(tmp_path / "queue", DATA_QUEUE, queue(record(1)))
    )
    assert aqe_enabled == [True]
