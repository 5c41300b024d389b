"""Compare the HTML parsing queries against a brute-force reference implementation."""

import json
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import pytest

from gevel import site
from gevel.equivalent_sql import load_sql_statement
from gevel.plans import chain, coverage, crawler, pages, repair, scraper
from gevel.sources.tables import (
    DATA_QUEUE,
    DETAIL_PAGES,
    LISTINGS,
    SEARCH_PAGES,
    SEEN_LINKS,
)
from gevel.streaming import drill, ingest
from tests import made_up
from tests.brute_force import (
    extract_listing_links,
    new_links,
    find_page_for_url,
    parse_html,
    record_of,
)
from tests.compare import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)


def expected_new_links(data_dir) -> dict[str, dict]:
    return new_links(
        *(
            read_table_rows(data_dir, table)
            for table in (SEARCH_PAGES, SEEN_LINKS, LISTINGS)
        )
    )


def expected_inserts(data_dir, detail_pages: list[dict]) -> dict[int, dict]:
    """Return the rows inserted by processing the pages in order, keyed by page index."""
    connection = connect_duckdb(data_dir)
    messages = made_up.queue(*map(record_of, detail_pages), first_seq=0)
    connection.register("data_queue", made_up.make_arrow_table(DATA_QUEUE, messages))
    return {
        row.pop("seq"): row
        for row in connection.sql(load_sql_statement("inserted_listings"))
        .to_arrow_table()
        .to_pylist()
    }


def test_classify_pages(result_of, data_dir):
    expected = []
    for source, table in (("search", SEARCH_PAGES), ("detail", DETAIL_PAGES)):
        for page in read_table_rows(data_dir, table):
            title = parse_html(page["html"]).text("title")
            flags = {
                "is_captcha": site.CAPTCHA_TITLE in (title or ""),
                "is_outage": "Storing" in (title or ""),
            }
            expected.append(
                {"source": source, "fetch_id": page["fetch_id"], "title": title} | flags
            )
    assert_same_rows(result_of(pages.classify_pages), expected)


def test_search_page_links(result_of, data_dir):
    expected = (
        {
            "fetch_id": page["fetch_id"],
            "link": link,
            "url": site.HOST + link,
            "listing_id": link.rsplit("/", 2)[1],
        }
        for page in read_table_rows(data_dir, SEARCH_PAGES)
        for link in extract_listing_links(page)
    )
    assert_same_rows(result_of(pages.search_page_links), expected)


def test_detail_page_records(result_of, data_dir):
    expected = (
        {"fetch_id": page["fetch_id"], "label": label, "value": value}
        for page in read_table_rows(data_dir, DETAIL_PAGES)
        for label, value in record_of(page).items()
    )
    assert_same_rows(result_of(pages.detail_page_records), expected)


def test_missed_feature_labels(result_of, data_dir):
    shown_counts, missed_counts = Counter(), Counter()
    for page in read_table_rows(data_dir, DETAIL_PAGES):
        feature_lists = parse_html(page["html"]).select(site.FEATURE_LISTS_SELECTOR)
        label_lists = [
            [term.own_text() for term in features.select("dt") if term.texts]
            for features in feature_lists
        ]
        page_labels = {label for labels in label_lists for label in labels}
        shown_counts.update(page_labels)
        missed_counts.update(
            page_labels - {labels[0] for labels in label_lists if labels}
        )
    expected = (
        {
            "label": label,
            "pages_showing": shown_counts[label],
            "pages_missed": missed_counts[label],
        }
        for label in shown_counts
    )
    assert_same_rows(result_of(pages.missed_feature_labels), expected)


@pytest.mark.parametrize(
    "query", [crawler.crawl_new_links, ingest.stream_crawl_new_links]
)
def test_crawler_queues_each_new_link(result_of, data_dir, query):
    expected = (
        {
            "url": link,
            "fetch_id": page["fetch_id"],
            "sender": page["worker"],
            "area": page["area"].lower().replace(" ", "-"),
        }
        for link, page in expected_new_links(data_dir).items()
    )
    assert_same_rows(result_of(query), expected)


def test_new_links_per_page(result_of, data_dir):
    stored_urls = {row["url"] for row in read_table_rows(data_dir, LISTINGS)}
    new_per_page = Counter(
        page["fetch_id"] for page in expected_new_links(data_dir).values()
    )
    expected = []
    for page in read_table_rows(data_dir, SEARCH_PAGES):
        links, new_count = extract_listing_links(page), new_per_page[page["fetch_id"]]
        stored_count = sum(site.HOST + link in stored_urls for link in links)
        known_count = len(links) - stored_count - new_count
        counts = {
            "links": len(links),
            "stored_links": stored_count,
            "known_links": known_count,
            "new_links": new_count,
        }
        expected.append(
            {column: page[column] for column in ("fetch_id", "worker", "page_number")}
            | counts
        )
    assert_same_rows(result_of(crawler.new_links_per_page), expected)


@pytest.mark.parametrize(
    "query", [scraper.scrape_queued_links, ingest.stream_scrape_queued_links]
)
def test_scraper_queues_one_record_per_link(result_of, data_dir, query):
    detail_pages = read_table_rows(data_dir, DETAIL_PAGES)
    expected = (
        {
            "seq": message["seq"],
            "label": label,
            "fetch_id": page["fetch_id"],
            "value": value,
        }
        for message in run_duckdb_query(data_dir, load_sql_statement("link_messages"))
        if (
            page := find_page_for_url(
                message["address"], message["pushed_at"], detail_pages
            )
        )
        for label, value in record_of(page).items()
    )
    assert_same_rows(result_of(query), expected)


def test_retrying_pending_links_produces_same_records(result_of, data_dir):
    detail_pages = read_table_rows(data_dir, DETAIL_PAGES)
    expected = []
    for message in run_duckdb_query(data_dir, load_sql_statement("link_messages")):
        row = {
            "seq": message["seq"],
            "state": "pending" if message["address"] else "unreadable",
        }
        row |= {
            "url": message["address"],
            "fetch_id": None,
            "scraped_week": None,
            "record": None,
        }
        if page := find_page_for_url(
            message["address"], message["pushed_at"], detail_pages
        ):
            week_start = page["fetched_at"].date() - timedelta(
                page["fetched_at"].weekday()
            )
            row |= {
                "state": "scraped",
                "fetch_id": page["fetch_id"],
                "scraped_week": week_start,
            }
            row["record"] = json.dumps(record_of(page))
        expected.append(row)
    assert_same_rows(result_of(ingest.retry_pending_links), expected)


def test_worker_counters_match_queue_and_write_log(result_of, data_dir):
    counts = {
        (page["worker"], "new_links", "crawler"): 0
        for page in read_table_rows(data_dir, SEARCH_PAGES)
    }
    for page in expected_new_links(data_dir).values():
        counts[page["worker"], "new_links", "crawler"] += 1
    write_log = run_duckdb_query(data_dir, load_sql_statement("writer_batch_outcomes"))
    attempts = Counter((row["writer"], row["outcome"]) for row in write_log)
    for writer in ("Writer-a", "Writer-b"):
        counts[writer, "writes_succeeded", "writer"] = attempts[writer, "success"]
        counts[writer, "writes_failed", "writer"] = attempts[writer, "failure"]
    expected = (
        dict(zip(("worker", "counter", "role", "value"), (*key, value)))
        for key, value in counts.items()
    )
    assert_same_rows(result_of(drill.worker_output_counters), expected)


@pytest.mark.parametrize(
    "query", [chain.crawl_to_listings, ingest.stream_crawl_to_listings]
)
def test_crawl_to_listings_inserts_listings_for_new_links(result_of, data_dir, query):
    detail_pages = read_table_rows(data_dir, DETAIL_PAGES)
    queued_links = expected_new_links(data_dir)
    scraped_pages = (
        find_page_for_url(site.HOST + link, page["fetched_at"], detail_pages)
        for link, page in queued_links.items()
    )
    assert_same_rows(
        result_of(query),
        expected_inserts(data_dir, list(filter(None, scraped_pages))).values(),
    )


def test_backfill_from_pages(result_of, data_dir):
    detail_pages = sorted(
        read_table_rows(data_dir, DETAIL_PAGES),
        key=lambda page: (page["fetched_at"], page["fetch_id"]),
    )
    inserts = expected_inserts(data_dir, detail_pages)
    expected = (
        row | {"fetch_id": detail_pages[index]["fetch_id"]}
        for index, row in inserts.items()
    )
    assert_same_rows(result_of(repair.backfill_from_pages), expected)


def test_crawl_coverage_gaps(result_of, data_dir):
    covered_pages = defaultdict(set)
    for page in read_table_rows(data_dir, SEARCH_PAGES):
        title = parse_html(page["html"]).text("title") or ""
        is_usable = (
            page["status"] == 200
            and page["html"]
            and site.CAPTCHA_TITLE not in title
            and "Storing" not in title
        )
        covered_pages[page["worker"], page["area"]].add(
            page["page_number"] if is_usable else None
        )
    expected = (
        {
            "worker": worker,
            "area": area,
            "first_page": gap[0],
            "last_page": gap[-1],
            "pages": len(gap),
        }
        for (worker, area), page_numbers in covered_pages.items()
        for is_covered, group in groupby(range(1, 167), key=page_numbers.__contains__)
        if not is_covered and (gap := list(group))
    )
    assert_same_rows(result_of(coverage.crawl_coverage_gaps), expected)


def test_related_link_depth(result_of, data_dir):
    outgoing_links = defaultdict(set)
    for page in read_table_rows(data_dir, DETAIL_PAGES):
        outgoing_links[page["url"]].update(extract_listing_links(page, "a"))
    depths = {
        link: 0
        for page in read_table_rows(data_dir, SEARCH_PAGES)
        for link in extract_listing_links(page)
    }
    bfs_queue = list(depths)
    for link in bfs_queue:
        for target in outgoing_links[site.HOST + link] - depths.keys():
            depths[target] = depths[link] + 1
            bfs_queue.append(target)
    expected = ({"link": link, "depth": depth} for link, depth in depths.items())
    assert_same_rows(result_of(coverage.related_link_depth), expected)


def test_approx_unseen_links_excludes_seen_links_with_high_recall(result_of, data_dir):
    unseen_links = new_links(
        read_table_rows(data_dir, SEARCH_PAGES),
        read_table_rows(data_dir, SEEN_LINKS),
        [],
    )
    actual = collect_rows(result_of(coverage.approx_unseen_links))
    assert all(
        unseen_links[row["url"]]["fetch_id"] == row["fetch_id"] for row in actual
    )
    assert (
        len({row["url"] for row in actual}) == len(actual) >= 0.99 * len(unseen_links)
    )
