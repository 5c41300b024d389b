"""Extract titles, listing links and label-value records from archived pages. The extraction requires no shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    struct,
)

from gevel import site
from gevel.functions.columns import alias_columns
from gevel.functions.payloads import last_value_per_label
from gevel.functions.responses import is_captcha, is_outage
from gevel.functions.times import format_timestamp
from gevel.functions.urls import to_absolute_url, listing_id_of, filter_listing_links
from gevel.operators.evaluation import pushdown_barrier, ensure_parallelism
from gevel.operators.markup import Each, extract
from gevel.sources.tables import DETAIL_PAGES, SEARCH_PAGES

_HISTORY = Each(site.HISTORY_ENTRIES_SELECTOR, label="dt", value="dd")
_FEATURES = Each(site.FEATURE_LISTS_SELECTOR, label="dt", value="dd span")


def classify(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the page ``title`` and the ``is_captcha`` and ``is_outage`` flags derived from it."""
    return extract(ensure_parallelism(pages), title="title").withColumns(
        {"is_captcha": is_captcha(), "is_outage": is_outage()}
    )


def extract_links(
    pages: DataFrame, selector: str = site.RESULT_LINKS_SELECTOR
) -> DataFrame:
    """Replace ``html`` with the page ``title`` and the distinct listing ``links`` in anchors matching ``selector``."""
    anchors = extract(
        ensure_parallelism(pages), title="title", links=Each(selector, href="@href")
    )
    return pushdown_barrier(
        anchors.withColumn("links", filter_listing_links(col("links.href")))
    )


def extract_records(detail_pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the page ``title`` and a ``record`` map from label to value.

    The record contains the listing ID, URL and fetch time, followed by the header fields, sale history and features.
    Duplicate labels keep their last value. Only the first label-value pair of each feature list is extracted.
    """
    extracted = extract(
        detail_pages,
        title="title",
        **site.HEADER_FIELD_SELECTORS,
        history=_HISTORY,
        features=_FEATURES,
    )
    base_fields = {
        "listing_id": listing_id_of(col("url")),
        "url": col("url"),
        "scraped_at": format_timestamp(col("fetched_at")),
    } | {label: col(label) for label in site.HEADER_FIELD_SELECTORS}
    base_entries = array(
        *(
            struct(*alias_columns(label=lit(label), value=value))
            for label, value in base_fields.items()
        )
    )
    record = last_value_per_label(concat(base_entries, "history", "features"))
    return pushdown_barrier(
        extracted.withColumn("record", record).drop(
            *site.HEADER_FIELD_SELECTORS, "history", "features"
        )
    )


def count_missed_features(detail_pages: DataFrame) -> DataFrame:
    """Per feature label, count the pages that show it and those where it is missed because it is never first in a list."""
    feature_lists = extract(
        ensure_parallelism(detail_pages.select("html")),
        shown=Each(f"{site.FEATURE_LISTS_SELECTOR} dt", label="."),
        read=Each(site.FEATURE_LISTS_SELECTOR, label="dt"),
    )
    labels = feature_lists.select(
        explode(array_compact(array_distinct("shown.label"))).alias("label"), "read"
    )
    is_extracted = array_contains("read.label", col("label")).eqNullSafe(True)
    return labels.groupBy("label").agg(
        *alias_columns(pages_showing=count("*"), pages_missed=count_if(~is_extracted))
    )


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title of every archived search and detail page, with captcha and outage pages flagged."""
    search_pages, detail_pages = (
        table.load(spark, data_dir).select(
            lit(source).alias("source"), "fetch_id", "html"
        )
        for source, table in (("search", SEARCH_PAGES), ("detail", DETAIL_PAGES))
    )
    return classify(search_pages.unionByName(detail_pages))


def search_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct listing links of each search page, with their absolute URL and listing ID."""
    pages = extract_links(SEARCH_PAGES.load(spark, data_dir).select("fetch_id", "html"))
    url = to_absolute_url(col("link"))
    links = pages.select("fetch_id", explode("links").alias("link"))
    return links.withColumns({"url": url, "listing_id": listing_id_of(url)})


def detail_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record of each detail page, exploded to one row per label."""
    pages = ensure_parallelism(
        DETAIL_PAGES.load(spark, data_dir).select(
            "fetch_id", "url", "fetched_at", "html"
        )
    )
    return extract_records(pages).select(
        "fetch_id", explode("record").alias("label", "value")
    )


def missed_feature_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the features that the scraper misses by extracting only the first pair of each feature list."""
    return count_missed_features(DETAIL_PAGES.load(spark, data_dir))
