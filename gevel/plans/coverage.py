"""Crawl planning and coverage analysis of past crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from gevel import site
from gevel.functions.columns import alias_columns
from gevel.functions.responses import is_captcha, is_outage
from gevel.functions.urls import (
    area_slug,
    build_multi_area_search_url,
    link_of,
    build_search_url,
)
from gevel.operators import bloom
from gevel.operators.evaluation import ensure_parallelism
from gevel.operators.graph import shortest_depths
from gevel.operators.markup import extract
from gevel.plans.pages import extract_links
from gevel.sources.store import Change, Store
from gevel.sources.tables import (
    DETAIL_PAGES,
    SEARCH_AREAS,
    SEARCH_PAGES,
    SEEN_LINKS,
    Table,
)

SEEN_SUMMARY = Table.declare(
    "seen_summary",
    block="bigint",
    blocks="bigint",
    **dict.fromkeys(bloom.WORD_COLUMNS, "bigint"),
)


def plan_crawl(
    search_areas: DataFrame, search_pages: DataFrame, host: str = site.HOST
) -> DataFrame:
    """Return the URL of every result page for every area, with its last fetch time."""
    page_number = explode(sequence(lit(1), lit(site.RESULT_PAGES)))
    latest_fetches = search_pages.groupBy("url").agg(
        F.max("fetched_at").alias("last_fetched_at")
    )
    return (
        search_areas.select(area_slug(col("area")).alias("area"))
        .distinct()
        .withColumn("page_number", page_number)
        .withColumn("url", build_search_url(col("area"), col("page_number"), host))
        .join(latest_fetches, "url", "left")
        .select("area", "page_number", "url", "last_fetched_at")
    )


def plan_multi_area_searches(
    search_areas: DataFrame, host: str = site.HOST
) -> DataFrame:
    """Return the result page URLs for two searches: one over the 'default' areas and one over 'all' listed areas."""
    slugs = search_areas.groupBy(area_slug(col("area")).alias("slug")).agg(
        F.min("area_id").alias("first_id")
    )
    all_slugs = slugs.agg(
        sort_array(collect_list(struct("first_id", "slug")))["slug"].alias("all")
    )
    searches = all_slugs.withColumn("default", lit(list(site.DEFAULT_AREAS))).unpivot(
        [], None, "search", "slugs"
    )
    pages = searches.withColumn(
        "page_number", explode(sequence(lit(1), lit(site.RESULT_PAGES)))
    )
    url = build_multi_area_search_url(col("slugs"), col("page_number"), host)
    return pages.select(
        "search", "page_number", *alias_columns(areas=size("slugs"), url=url)
    ).filter("areas > 0")


def find_coverage_gaps(search_pages: DataFrame) -> DataFrame:
    """Return the ranges of result pages without a successful fetch, per worker and area."""
    is_valid_response = expr(
        f"status = 200 AND html != '' AND page_number BETWEEN 1 AND {site.RESULT_PAGES}"
    )
    pages = ensure_parallelism(search_pages).select(
        "worker",
        "area",
        when(is_valid_response, col("page_number")).alias("number"),
        "html",
    )
    pages_with_title = extract(pages, title="title")
    # The set holds at most RESULT_PAGES page numbers per run, regardless of how often they were fetched.
    covered_pages = collect_set(when(~is_captcha() & ~is_outage(), col("number")))
    runs = pages_with_title.groupBy("worker", "area").agg(
        sort_array(covered_pages).alias("covered")
    )
    gaps = zip_with(
        array_prepend("covered", 0),
        array_append("covered", site.RESULT_PAGES + 1),
        lambda prev_page, next_page: struct(
            *alias_columns(
                first_page=prev_page + 1,
                last_page=next_page - 1,
                pages=next_page - prev_page - 1,
            )
        ),
    )
    return runs.select("worker", "area", inline(gaps)).filter("pages > 0")


def measure_link_depth(
    search_pages: DataFrame, detail_pages: DataFrame, host: str = site.HOST
) -> DataFrame:
    """Return every link reachable from a search result through stored detail pages, with its shortest-path depth."""
    start_nodes = extract_links(search_pages.select("html")).select(
        explode("links").alias("node")
    )
    pages = extract_links(
        detail_pages.select(link_of(col("url"), host).alias("source"), "html"),
        selector="a",
    )
    return shortest_depths(
        start_nodes, pages.select("source", explode("links").alias("target"))
    ).toDF("link", "depth")


def write_seen_bloom_filter(store: Store, seen_links: DataFrame) -> None:
    """Write a Bloom filter of the seen set (about two bytes per link), overwriting any existing one."""
    store.update(
        lambda: Change(
            replace={SEEN_SUMMARY: bloom.build_bloom_filter(seen_links, "url")}
        )
    )


def filter_unseen_links(store: Store, search_pages: DataFrame) -> DataFrame:
    """Return the result links absent from the stored Bloom filter. False positives drop about 0.1% of unseen links."""
    links = extract_links(search_pages.select("fetch_id", "html")).select(
        explode("links").alias("url"), "fetch_id"
    )
    first_occurrences = links.groupBy("url").agg(F.min("fetch_id").alias("fetch_id"))
    return bloom.filter_definitely_absent(
        first_occurrences, "url", store.read(SEEN_SUMMARY)
    )


def seed_search_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed URLs for a crawl of all areas."""
    return plan_crawl(
        SEARCH_AREAS.load(spark, data_dir), SEARCH_PAGES.load(spark, data_dir)
    )


def multi_area_search_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed URLs for a crawl that searches several areas at once."""
    return plan_multi_area_searches(SEARCH_AREAS.load(spark, data_dir))


def crawl_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result pages that each crawl run needs to refetch."""
    return find_coverage_gaps(SEARCH_PAGES.load(spark, data_dir))


def related_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link depth of reachable listings, including those that are only linked from detail pages."""
    return measure_link_depth(
        SEARCH_PAGES.load(spark, data_dir), DETAIL_PAGES.load(spark, data_dir)
    )


def approx_unseen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the seen set and use it to filter the links from all search pages."""
    store = Store.scratch(spark, "seen-summary")
    write_seen_bloom_filter(store, SEEN_LINKS.load(spark, data_dir))
    return filter_unseen_links(store, SEARCH_PAGES.load(spark, data_dir))
