"""Python memory usage stays bounded regardless of how many pages a task reads. Uses padded synthetic pages."""

import tracemalloc

import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql.classic.dataframe import DataFrame

from gevel.operators.markup import Each, _PageReader
from gevel.plans.chain import crawl_to_listings
from gevel.plans.crawler import new_links_per_page
from gevel.sources.tables import DETAIL_PAGES, SEARCH_PAGES
from gevel.streaming.drill import worker_output_counters
from tests.made_up import make_detail_page, link, record, make_search_page, write_tables

PAGE_BYTES = 100_000
MAX_HELD_BYTES = 2 << 20


@pytest.fixture
def session(spark):
    """Return a new session without the configuration set by earlier jobs."""
    return spark.newSession()


@pytest.fixture
def numbers(spark) -> range:
    """Return enough page numbers to give each core twice MAX_HELD_BYTES of input."""
    return range(
        1, 1 + spark.sparkContext.defaultParallelism * 2 * MAX_HELD_BYTES // PAGE_BYTES
    )


@pytest.fixture
def batch_bytes(spark, monkeypatch):
    """Record the size in bytes of every Arrow batch passed to Python."""
    sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    map_in_arrow = DataFrame.mapInArrow

    def track_batch_sizes(batches):
        for batch in batches:
            sizes.add([batch.nbytes])
            yield batch

    def instrumented_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(track_batch_sizes(batches)), schema
        )

    monkeypatch.setattr(DataFrame, "mapInArrow", instrumented_map_in_arrow)
    return sizes


def pad_page(page: dict) -> dict:
    """Return the page with a large, unique script element prepended to its HTML."""
    return page | {
        "html": f"<script>{page['fetch_id']:<{PAGE_BYTES}}</script>{page['html']}"
    }


def test_crawler_limits_arrow_batch_size(session, numbers, batch_bytes, tmp_path):
    pages = [pad_page(make_search_page(number, link(number))) for number in numbers]
    counters_df = worker_output_counters(
        session, write_tables(tmp_path, {SEARCH_PAGES: pages})
    )
    assert counters_df.filter("role = 'crawler'").collect() == [
        ("Crawler-a", "new_links", "crawler", len(pages))
    ]
    assert max(batch_bytes.value) < MAX_HELD_BYTES


def test_crawl_to_listings_limits_arrow_batch_size(
    session, numbers, batch_bytes, tmp_path, any_size
):
    tables = {
        SEARCH_PAGES: [make_search_page(1, *map(link, numbers))],
        DETAIL_PAGES: [
            pad_page(make_detail_page(number, record(number))) for number in numbers
        ],
    }
    listings_df = crawl_to_listings(session, write_tables(tmp_path, tables))
    assert sorted(int(row.listing_id) for row in listings_df.collect()) == list(numbers)
    assert max(batch_bytes.value) < MAX_HELD_BYTES


def test_new_links_per_page_limits_batch_size_and_reads_oversized_page(
    session, numbers, batch_bytes, tmp_path
):
    pages = [pad_page(make_search_page(number, link(number))) for number in numbers]
    pages.append(make_search_page(0, link("last"), title="x" * MAX_HELD_BYTES))
    link_counts_df = new_links_per_page(
        session, write_tables(tmp_path, {SEARCH_PAGES: pages})
    )
    assert {
        row.fetch_id: row.new_links for row in link_counts_df.collect()
    } == dict.fromkeys([0, *numbers], 1)
    *other_sizes, largest_size = sorted(batch_bytes.value)
    assert max(other_sizes) < MAX_HELD_BYTES < largest_size < 2 * MAX_HELD_BYTES


def test_reader_does_not_retain_scripts_across_pages():
    reader = _PageReader({"links": Each("div a", href="@href")})
    tracemalloc.start()
    try:
        for number in range(100):
            assert reader.read(
                pad_page(make_search_page(number, link(number)))["html"]
            ) == {"links": [{"href": link(number)}]}
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < MAX_HELD_BYTES


@pytest.mark.parametrize("tag", ['<section id="{}">', '<section class="{}">', "<x{}>"])
def test_reader_does_not_retain_long_ids_classes_or_tag_names_across_pages(tag):
    reader = _PageReader({"links": Each("div a", href="@href")})
    tracemalloc.start()
    try:
        for number in range(100):
            html = (
                tag.format(f"{number:x<{PAGE_BYTES}}")
                + make_search_page(number, link(number))["html"]
            )
            assert reader.read(html) == {"links": [{"href": link(number)}]}
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < MAX_HELD_BYTES


def test_long_tags_are_not_truncated():
    href = "/x" * PAGE_BYTES
    html = (
        f'<div class="k" title="{href}"><a href="{href}"></a></div><a href="outside">'
    )
    assert _PageReader({"links": Each("div.k a", href="@href")}).read(html) == {
        "links": [{"href": href}]
    }
