"""Tests for batch job behavior beyond the output rows: counters, auxiliary tables, idempotency and CLI entry points."""

import json
from datetime import date
from functools import partial
from threading import Barrier

import pytest

from gevel.cli import main
from gevel.equivalent_sql import load_sql_statement
from gevel.plans import dashboard, repair, summary, workers
from gevel.plans.crawler import Crawler
from gevel.plans.records import QUARANTINE
from gevel.plans.rescrapes import Refresher
from gevel.plans.sales import prepare_sales
from gevel.plans.scraper import PENDING_LINKS, UNREADABLE_LINKS, Scraper
from gevel.plans.writer import LEDGER, WRITE_LOG, Writer, concurrent_writers
from gevel.sources.store import Change, Store, run_concurrently
from gevel.sources.tables import (
    DATA_QUEUE,
    DETAIL_PAGES,
    FETCH_LOG,
    INPUT_TABLES,
    LINK_QUEUE,
    LISTINGS,
    SEARCH_PAGES,
    SEEN_LINKS,
)
from tests.compare import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)
from tests.made_up import (
    CAPTCHA_PAGE_TITLE,
    START_TIME,
    make_arrow_table,
    deliver,
    make_detail_page,
    make_df,
    link,
    listing,
    queue,
    record,
    make_search_page,
)


def column(store: Store, table, name: str) -> list:
    """Return the values of a column in a stored table, ordered by the table's first column."""
    return [
        row[name]
        for row in store.refresh().read(table).orderBy(table.columns[0]).collect()
    ]


def run_command(capsys, name: str, **options):
    main(
        [
            name,
            *(
                f"--{option.replace('_', '-')}={value}"
                for option, value in options.items()
            ),
        ]
    )
    return json.loads(capsys.readouterr().out or "null")


def test_crawler_deduplicates_links_across_runs(spark, tmp_path):
    seen_path = deliver(tmp_path / "seen", SEEN_LINKS, [{"url": link(1)}])
    listings_path = deliver(tmp_path / "listings", LISTINGS, [listing(2)])
    first_batch = [
        make_search_page(1, link(4), link(1), link(2), link(3), link(3)),
        make_search_page(2, title=CAPTCHA_PAGE_TITLE, status=403),
    ]
    pages_path = deliver(tmp_path / "pages", SEARCH_PAGES, first_batch)
    crawler = Crawler.open(spark, str(tmp_path / "out"), listings_path, seen_path)

    expected = {
        "pages": 2,
        "links": 4,
        "new_links": 2,
        "captchas": 1,
        "status_200": 1,
        "status_403": 1,
    }
    assert +crawler.run(pages_path) == expected | {"writes_succeeded": 1}
    assert (
        Crawler.open(spark, str(tmp_path / "out"), listings_path, seen_path).run(
            f"file://{pages_path}/"
        )
        == {}
    )
    deliver(
        tmp_path / "pages",
        SEARCH_PAGES,
        [make_search_page(3, link(3), link(5), title="Storing")],
    )
    assert (
        crawler.run(pages_path).items()
        >= {"pages": 1, "new_links": 1, "outages": 1}.items()
    )

    messages = [
        json.loads(payload) for payload in column(crawler.store, LINK_QUEUE, "payload")
    ]
    assert messages == [
        {"sender": "Crawler-a", "url": link(n), "area": "den-haag"} for n in (3, 4, 5)
    ]
    assert column(crawler.store, SEEN_LINKS, "url") == [link(n) for n in (1, 3, 4, 5)]


def test_scraper_retries_pending_links_when_their_page_arrives(spark, tmp_path):
    messages = queue({"url": link(1)}, "ping", {}, {"url": link(2)}, {"url": link(2)})
    links_path = deliver(tmp_path / "links", LINK_QUEUE, messages)
    captcha_page = make_detail_page(
        1, record(2, Buurt=None), title=CAPTCHA_PAGE_TITLE, status=429
    )
    pages_path = deliver(tmp_path / "pages", DETAIL_PAGES, [captcha_page])
    scraper = Scraper.open(spark, str(tmp_path / "out"), pages_path)
    writer = Writer.open(spark, str(tmp_path / "table"))

    expected = {
        "messages": 5,
        "pages_scraped": 2,
        "captchas": 2,
        "status_429": 2,
        "pending": 1,
        "unreadable": 2,
    }
    assert +scraper.run(links_path) == expected | {"writes_succeeded": 1}
    assert scraper.run(links_path) == {}
    assert column(scraper.store, PENDING_LINKS, "seq") == [1]
    assert column(scraper.store, UNREADABLE_LINKS, "state") == ["bad_json", "no_url"]
    assert [
        json.loads(payload)["Buurt"]
        for payload in column(scraper.store, DATA_QUEUE, "payload")
    ] == [None, None]
    assert writer.run(scraper.store.location)["rejected"] == 2

    deliver(tmp_path / "pages", DETAIL_PAGES, [make_detail_page(2, record(1))])
    assert scraper.run(links_path)["pages_scraped"] == 1
    assert (
        column(scraper.store, PENDING_LINKS, "seq") == []
        and scraper.store.counters()["pending"] == 0
    )
    assert (
        writer.run(scraper.store.location).items()
        >= {"messages": 1, "inserted": 1}.items()
    )


def test_writer_records_every_message_outcome_and_is_insert_only(spark, tmp_path):
    records = [
        record(1, Titel="nieuw"),
        record(2, Postcode=None),
        record(2, Titel="eerst"),
        record(2),
    ]
    messages = queue(*records, "{'a': 1}")
    queue_path = deliver(tmp_path / "queue", DATA_QUEUE, messages)
    seed_path = deliver(tmp_path / "start", LISTINGS, [listing(1, title=None)])
    writer = Writer.open(spark, str(tmp_path / "table"), seed_path)

    assert (
        writer.run(queue_path).items()
        >= {"messages": 5, "inserted": 1, "ignored": 2, "rejected": 2}.items()
    )
    assert writer.run(queue_path) == {}
    assert column(writer.store, LEDGER, "outcome") == [
        "already_stored",
        "rejected",
        "inserted",
        "repeat",
        "rejected",
    ]
    assert column(writer.store, QUARANTINE, "payload") == [
        messages[1]["payload"],
        "{'a': 1}",
    ]

    assert writer.run(deliver(tmp_path / "copy", DATA_QUEUE, messages))["inserted"] == 0
    assert column(writer.store, LISTINGS, "title") == [None, "eerst"]


@pytest.mark.parametrize("ids, plans_made", [((1, 1, 2, 3), 3), ((1, 2, 3, 4), 2)])
def test_concurrent_writer_replans_only_on_listing_id_conflict(
    spark, tmp_path, ids, plans_made
):
    barrier, plans = Barrier(2, timeout=120), []

    class RacingWriter(Writer):
        def plan(self, validated):
            change_set = super().plan(validated)
            plans.append(change_set)
            if len(plans) <= 2:
                barrier.wait()
            return change_set

    queue_path = deliver(tmp_path / "queue", DATA_QUEUE, queue(*map(record, ids)))
    store = Store(spark, tmp_path)
    writers = (
        RacingWriter(Store(spark, tmp_path), name, shard, 2)
        for shard, name in enumerate("ab")
    )
    results = run_concurrently(
        spark, [partial(writer.run, queue_path) for writer in writers]
    )
    assert (
        sum(counters["inserted"] for counters in results) == len(set(ids))
        and len(plans) == plans_made
    )
    assert column(store, LISTINGS, "listing_id") == sorted(set(map(str, ids)))
    assert (
        column(store, WRITE_LOG, "writer") == ["a", "b"]
        and store.counters()["messages"] == 4
    )


def test_writer_skips_batch_committed_by_concurrent_run(spark, tmp_path):
    messages_df = make_df(spark, DATA_QUEUE, queue("ping"))

    class SlowWriter(Writer):
        def plan(self, validated):
            Writer(Store(spark, tmp_path)).process(messages_df, "nightly", 0)
            return super().plan(validated)

    assert SlowWriter(Store(spark, tmp_path)).process(messages_df, "nightly", 0) == {}
    assert column(Store(spark, tmp_path), LEDGER, "outcome") == ["rejected"]


def test_concurrent_writers_insert_each_new_listing_once_from_a_single_message(
    result_of, data_dir
):
    def to_tuple(row: dict, origin: str) -> tuple:
        return row["listing_id"], origin, row["last_asking_price"], row["scraped_at"]

    existing = {to_tuple(row, "stored") for row in read_table_rows(data_dir, LISTINGS)}
    new_listings_sql = f"FROM ({load_sql_statement('normalize_messages')}) ANTI JOIN listings USING (listing_id)"
    allowed = existing | {
        to_tuple(row, "queue") for row in run_duckdb_query(data_dir, new_listings_sql)
    }
    actual = [
        to_tuple(row, row["origin"])
        for row in collect_rows(result_of(concurrent_writers))
    ]
    assert set(actual) <= allowed
    assert sorted(row[0] for row in actual) == sorted({row[0] for row in allowed})


def test_quarantine_replay_recovers_legacy_labels_idempotently(spark, tmp_path, capsys):
    legacy = {"Gebruiksoppervlakten": ..., "Woonoppervlak": "70 m²"}
    records = [
        record(1),
        record(1, **legacy),
        record(2, **legacy),
        record(2, **legacy),
        record(3, **legacy, Buurt=...),
    ]
    messages = queue(
        *records, record(4, Gebruiksoppervlakten=None, Woonoppervlak="70 m²"), "ping"
    )
    writer = Writer.open(spark, str(tmp_path / "table"))
    writer.run(deliver(tmp_path / "queue", DATA_QUEUE, messages))

    options = {
        "table": writer.store.location,
        "labels": json.dumps(repair.LEGACY_LABEL_MAPPING),
    }
    replays = [run_command(capsys, "replay-quarantine", **options) for _ in range(2)]
    assert replays == [{"recovered": 3, "recovered_listings": 1}, {}]
    assert column(writer.store, repair.RECOVERED, "outcome") == [
        "ignored",
        "inserted",
        "ignored",
    ]
    assert column(writer.store, LISTINGS, "surface_area") == [84, 70]
    assert column(writer.store, QUARANTINE, "field") == [
        "neighborhood",
        "Gebruiksoppervlakten",
        "payload",
    ]
    assert column(writer.store, QUARANTINE, "payload") == [
        message["payload"] for message in messages[4:]
    ]


def test_quarantine_replay_revalidates_messages_after_renaming_labels(
    result_of, data_dir
):
    rejected_seqs = {
        row["seq"]
        for row in run_duckdb_query(data_dir, load_sql_statement("rejected_messages"))
    }
    stored_ids = {
        row["listing_id"]
        for row in run_duckdb_query(data_dir, load_sql_statement("write_listings"))
    }
    messages = [
        message
        for message in read_table_rows(data_dir, DATA_QUEUE)
        if message["seq"] in rejected_seqs
    ]
    for message in messages:
        if '"Gebruiksoppervlakten":' not in message["payload"]:
            message["payload"] = message["payload"].replace(
                '"Woonoppervlak":', '"Gebruiksoppervlakten":'
            )
    connection = connect_duckdb(data_dir)
    expected = []
    connection.register("data_queue", make_arrow_table(DATA_QUEUE, messages))
    validation_sql = f"SELECT seq, listing_id, surface_area, reason, field FROM ({load_sql_statement('checked_messages')})"
    for row in collect_rows(
        connection.sql(validation_sql).to_arrow_table().sort_by("seq")
    ):
        if row["reason"]:
            expected.append(row | {"outcome": "rejected", "surface_area": None})
        else:
            expected.append(
                row
                | {
                    "outcome": (
                        "ignored" if row["listing_id"] in stored_ids else "inserted"
                    )
                }
            )
            stored_ids.add(row["listing_id"])
    assert_same_rows(result_of(repair.replay_quarantine), expected)


def test_upsert_rewrites_only_the_affected_file(spark, tmp_path):
    store = Store(spark, tmp_path / "table")
    listings_df = make_df(spark, LISTINGS, [*map(listing, range(40))])
    store.update(lambda: Change(append={LISTINGS: listings_df.repartition(4)}))
    before = dict(
        store.read_with_files(LISTINGS).select("listing_id", "file").collect()
    )
    Refresher(store).run(
        deliver(
            tmp_path / "queue",
            DATA_QUEUE,
            queue(record(7, scraped_at="2025-04-01 00:00:00")),
        )
    )
    after = store.read_with_files(LISTINGS).select("listing_id", "file").collect()
    assert len(after) == 40 and len(set(before.values())) == 4
    assert all(
        (file == before[listing_id]) == (before[listing_id] != before["7"])
        for listing_id, file in after
    )


def test_upsert_applies_only_newer_scrapes_even_after_writer_consumed_the_queue(
    spark, tmp_path
):
    newer = {"scraped_at": "2025-04-01 00:00:00"}
    older = {"scraped_at": "2025-01-01 00:00:00"}
    queue_path = deliver(
        tmp_path / "queue",
        DATA_QUEUE,
        queue(record(1, **newer), record(2, **older), "ping"),
    )
    store = Store(spark, tmp_path / "table").seed(
        LISTINGS, make_df(spark, LISTINGS, [listing(1), listing(2)])
    )
    Writer(store).run(queue_path)
    assert [Refresher(store).run(queue_path)["updated"] for _ in range(2)] == [1, 0]
    assert column(store, LISTINGS, "last_asking_price") == [425_000, 300_000]
    assert column(store, QUARANTINE, "payload") == ["ping"]


def test_backfill_quarantines_invalid_pages_and_is_idempotent(spark, tmp_path):
    store = Store(spark, tmp_path)
    pages_df = make_df(
        spark,
        DETAIL_PAGES,
        [make_detail_page(1, record(1), html=None), make_detail_page(2, record(1))],
    )
    assert [repair.backfill(store, pages_df) for _ in range(2)] == [
        {"backfilled": 1, "rejected_pages": 1},
        {},
    ]
    assert column(store, repair.REJECTED_PAGES, "field") == ["Postcode"]


def test_lost_links_are_requeued_once_and_consumed_by_scraper(spark, tmp_path, capsys):
    inputs = {
        table.name: deliver(tmp_path / table.name, table, [])
        for table in (LISTINGS, DATA_QUEUE, FETCH_LOG)
    }
    inputs["seen_links"] = deliver(tmp_path / "seen", SEEN_LINKS, [{"url": link(1)}])
    runs = [
        run_command(capsys, "requeue", **inputs, output=tmp_path / "retry")
        for _ in range(2)
    ]
    assert runs == [{"requeued": 1}, {}]
    pages_path = deliver(
        tmp_path / "pages",
        DETAIL_PAGES,
        [make_detail_page(1, record(1), fetched_at=START_TIME.replace(year=2200))],
    )
    counters = run_command(
        capsys,
        "scrape",
        link_queue=tmp_path / "retry",
        detail_pages=pages_path,
        output=tmp_path / "out",
    )
    assert counters["pages_scraped"] == 1


def test_summary_merge_is_idempotent_per_load(spark, tmp_path):
    store = Store(spark, tmp_path)
    sales_df = prepare_sales(make_df(spark, LISTINGS, [listing(1)]))
    for month in (1, 2, 1, 2):
        summary.merge_load(store, sales_df, date(2025, month, 1))
    assert column(store, summary.SUMMARY, "sales") == [2]


def test_counters_are_upserted_per_worker(spark, tmp_path):
    store = Store(spark, tmp_path)
    for names in (["a", "a", "b"], ["a", "c"]):
        fetch_log = [
            {"request_id": i, "worker": name, "fetched_at": START_TIME}
            for i, name in enumerate(names)
        ]
        workers.publish_counters(store, make_df(spark, FETCH_LOG, fetch_log))
    assert column(store, workers.WORKER_COUNTERS, "pages") == [1, 1, 1]


def test_pipeline_resumes_after_partial_run_and_is_idempotent(spark, tmp_path, capsys):
    run_pipeline = partial(
        run_command,
        capsys,
        "chain",
        search_pages=deliver(
            tmp_path / "search", SEARCH_PAGES, [make_search_page(1, link(1), link(2))]
        ),
        detail_pages=deliver(
            tmp_path / "detail", DETAIL_PAGES, [make_detail_page(1, record(1))]
        ),
        work_dir=tmp_path / "work",
    )
    partial_run = run_pipeline(stages="writer,crawler")
    assert (partial_run["crawler"]["new_links"], partial_run["writer"]) == (2, {})
    resumed_run = run_pipeline()
    assert (
        resumed_run["crawler"],
        resumed_run["scraper"]["pending"],
        resumed_run["writer"]["inserted"],
    ) == ({}, 1, 1)
    assert run_pipeline() == {"crawler": {}, "scraper": {}, "writer": {}}
    assert (
        run_command(capsys, "status", store=tmp_path / "work" / "writer")["messages"]
        == 1
    )
    with pytest.raises(ValueError, match="unknown stages"):
        run_pipeline(stages="fetcher")


def test_dashboard_overwrites_charts_only_for_the_selected_city(
    spark, tmp_path, capsys
):
    listings_path = deliver(
        tmp_path / "listings",
        LISTINGS,
        [listing(1), listing(2, city="Den", last_asking_price=500_000)],
    )
    publish = partial(
        run_command,
        capsys,
        "dashboard",
        listings=listings_path,
        output=tmp_path / "charts",
    )
    all_cities_charts = publish()
    tilburg_charts = publish(city="tilburg")
    assert tilburg_charts.keys() - all_cities_charts.keys() == {
        "type_price",
        "neighborhood_price",
    }

    deliver(
        tmp_path / "listings",
        LISTINGS,
        [listing(3, surface_area=50, last_asking_price=100_000)],
    )
    assert all(len(folders) == 1 for folders in publish(city="TILBURG").values())
    tilburg_store, all_cities_store = (
        Store(spark, tmp_path / "charts" / city) for city in ("Tilburg", "Alle")
    )
    assert column(tilburg_store, dashboard.POINTS["price_vs_area"], "x") == [100, 50]
    assert column(tilburg_store, dashboard.AXIS_CEILINGS, "price_ceiling") == [
        pytest.approx(220_000)
    ]
    assert column(all_cities_store, dashboard.POINTS["price_vs_days"], "x") == [29, 29]
    with pytest.raises(ValueError, match="unknown city"):
        publish(city="Atlantis")


def test_named_query_runs_on_table_created_via_cli(spark, tmp_path, capsys):
    seed_path = deliver(tmp_path / "start", LISTINGS, [listing(1), listing(2)])
    run_command(capsys, "export", listings=seed_path, output=tmp_path / "dump")
    assert run_command(
        capsys, "create-table", table=LISTINGS.inside(tmp_path), dump=tmp_path / "dump"
    ) == {"loaded": 2}
    main(
        [
            "query",
            "--name=monthly_sales_by_city",
            f"--data-dir={tmp_path}",
            f"--output={tmp_path / 'report'}",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).first().sales == 2


@pytest.mark.parametrize(
    "name, options, written",
    [
        ("crawl", "search_pages listings output", "link_queue"),
        ("write", "data_queue table", "listings"),
        ("write-part", "data_queue table share shares", "listings"),
        ("refresh", "data_queue table", "listings"),
        ("backfill", "detail_pages table", "listings"),
        ("compact", "table", "listings"),
        ("count-requests", "fetch_log output", "worker_counters"),
        ("watch-health", "fetch_log output", "fetch_health"),
        ("watch-sessions", "fetch_log output", "worker_sessions"),
        ("watch-trends", "data_queue output", "monthly_totals"),
        ("watch-prices", "data_queue listings output", "price_alerts"),
        ("watch-waits", "link_queue data_queue output", "matches"),
        ("drop-repeats", "link_queue output", "link_queue"),
    ],
)
def test_each_command_writes_to_its_output_location(
    spark, samples, tmp_path, capsys, name, options, written
):
    option_values = {
        table.name: table.inside(samples / "sf0.001") for table in INPUT_TABLES
    }
    option_values |= {"output": tmp_path, "table": tmp_path, "share": 1, "shares": 2}
    run_command(
        capsys, name, **{option: option_values[option] for option in options.split()}
    )
    assert written in Store(spark, tmp_path).contents()
