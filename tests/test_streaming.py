"""Test streaming guarantees across micro-batches: restarts, failures, late data and duplicates."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

from gevel.cli import main
from gevel.plans.records import QUARANTINE
from gevel.plans.scraper import PENDING_LINKS, Scraper
from gevel.plans.writer import LEDGER, WRITE_LOG, Writer
from gevel.sources import store as store_module
from gevel.sources.store import Store
from gevel.sources.tables import (
    DATA_QUEUE,
    DETAIL_PAGES,
    FETCH_LOG,
    LINK_QUEUE,
    LISTINGS,
    WRITE_FAULTS,
)
from gevel.streaming.drill import simulate_write_faults, simulate_crash_recovery
from gevel.streaming.ingest import read_link_states
from gevel.streaming.links import FIRST_LINKS, LinkMatcher, RepeatFilter
from gevel.streaming.monitors import (
    FETCH_HEALTH,
    WORKER_SESSIONS,
    HealthMonitor,
    SessionMonitor,
)
from gevel.streaming.prices import PRICE_ALERTS, PriceWatcher
from gevel.streaming.replay import await_idle, replay_rows
from tests.made_up import (
    at,
    deliver,
    make_detail_page,
    make_df,
    link,
    listing,
    queue,
    record,
)


def make_request(request_id: int, minute: float, status: int = 200) -> dict:
    return {
        "request_id": request_id,
        "worker": "Scraper-a",
        "url": "u",
        "fetched_at": at(minute),
        "status": status,
    }


def test_replay_splits_rows_into_ordered_batches(spark, tmp_path):
    writer = Writer(Store(spark, tmp_path))
    messages = queue(*(record(1, Titel=str(number)) for number in range(9)))
    replay_rows(writer, make_df(spark, DATA_QUEUE, messages[::-1]))
    assert (
        writer.store.counters().items()
        >= {"writes_succeeded": 3, "messages": 9, "inserted": 1}.items()
    )
    assert writer.store.read(LISTINGS).first().title == "0"


def test_writer_recovers_from_failed_write_and_crash(spark, tmp_path, monkeypatch):
    batch_ids, original_process = [], Writer.process

    def spy_process(writer, batch_df, reader, batch_id):
        batch_ids.append(batch_id)
        return original_process(writer, batch_df, reader, batch_id)

    monkeypatch.setattr(Writer, "process", spy_process)
    store = Store(spark, tmp_path)
    simulate_crash_recovery(
        store,
        make_df(
            spark,
            DATA_QUEUE,
            queue(record(1), "ping", record(2), "ping", record(1), "ping"),
        ),
    )

    assert batch_ids == [0, 0, 1, 1, 2]
    assert (
        store.counters().items()
        >= {"writes_succeeded": 3, "writes_failed": 1, "messages": 6}.items()
    )
    assert [store.read(table).count() for table in (LISTINGS, QUARANTINE, LEDGER)] == [
        2,
        3,
        6,
    ]
    write_log = (
        store.read(WRITE_LOG)
        .orderBy("attempted_at")
        .select("first_seq", "size", "outcome", "error")
        .collect()
    )
    assert write_log == [
        (1, 1, "failure", "the write failed"),
        *((seq, 1, "success", None) for seq in (1, 3, 5)),
    ]
    assert not list(tmp_path.rglob("_draft-*"))


def test_fault_simulation_plans_each_write_once_when_writers_share_listings(
    spark, tmp_path, monkeypatch
):
    plan_calls, original_plan = [], Writer.plan

    def spy_plan(writer, validated):
        plan_calls.append(writer.name)
        return original_plan(writer, validated)

    monkeypatch.setattr(Writer, "plan", spy_plan)
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 4)
    # Synthetic data: each day has one listing shared by both writers, a null and an empty payload, and a duplicate seq.
    messages = []
    for day in range(3):
        first, *others, last = queue(*[record(day)] * 4, "", "", first_seq=1 + 6 * day)
        daily_messages = [first, first, *others, last | {"payload": None}]
        messages += [
            message | {"pushed_at": at(day * 24 * 60)} for message in daily_messages
        ]
    faults = [
        {"fault_id": 1, "writer": "Writer-a", "occurred_at": at(0), "error": None}
    ]
    store = Store(spark, tmp_path)
    simulate_write_faults(
        store,
        make_df(spark, DATA_QUEUE, messages),
        make_df(spark, WRITE_FAULTS, faults),
    )

    write_log = sorted(store.read(WRITE_LOG).select("writer", "outcome").collect())
    assert write_log == [
        ("Writer-a", "failure"),
        *[("Writer-a", "success")] * 3,
        *[("Writer-b", "success")] * 3,
    ]
    assert (
        store.counters().items()
        >= {"messages": 21, "inserted": 3, "rejected": 6}.items()
    )
    assert store.read(LEDGER).count() == 21
    assert sorted(plan_calls) == [writer for writer, _ in write_log]


def test_empty_batch_writes_nothing(spark, tmp_path):
    writer = Writer(Store(spark, tmp_path / "table"))
    writer.run(deliver(tmp_path / "queue", DATA_QUEUE, []))
    assert writer.store.refresh().contents() == {} and writer.store.counters() == {}


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    writer = Writer(Store(spark, tmp_path / "table"))
    input_dir = tmp_path / "queue"
    writer.run(deliver(input_dir, DATA_QUEUE, queue(record(1))))
    deliver(input_dir, DATA_QUEUE, queue(record(2), first_seq=2))
    os.utime(max(input_dir.iterdir()), (1e9, 1e9))
    writer.run(str(input_dir))
    assert writer.store.counters()["inserted"] == 2


def test_late_files_are_processed_exactly_once_across_single_and_continuous_runs(
    spark, tmp_path
):
    writer = Writer(Store(spark, tmp_path / "table"))
    for seq, continuous in ((10, False), (5, False), (3, True), (1, False)):
        input_dir = deliver(
            tmp_path / "queue", DATA_QUEUE, queue(record(seq), first_seq=seq)
        )
        if continuous:
            query = writer.follow(input_dir, every_seconds=0)
            await_idle(query)
            query.stop()
        else:
            writer.run(input_dir)
    assert sorted(row.seq for row in writer.store.read(LEDGER).collect()) == [
        1,
        3,
        5,
        10,
    ]
    assert writer.store.counters().items() >= {"messages": 4, "inserted": 4}.items()


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    writer = Writer(Store(spark, tmp_path / "table"))
    for seq in range(3):
        input_dir = deliver(
            tmp_path / "queue", DATA_QUEUE, queue(record(seq), first_seq=seq)
        )
    query = writer.follow(input_dir, every_seconds=0, batch_bytes=1)
    await_idle(query)
    query.stop()
    assert (
        writer.store.counters().items()
        >= {"writes_succeeded": 3, "inserted": 3}.items()
    )


def test_continuous_writer_flushes_on_twenty_second_trigger(spark, tmp_path):
    store = Store(spark, tmp_path / "table")
    input_dir = deliver(tmp_path / "queue", DATA_QUEUE, queue(record(1)))

    def await_writes(count: int) -> None:
        deadline = time.monotonic() + 90
        while store.refresh().counters()["writes_succeeded"] < count:
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        pool.submit(
            main,
            [
                "write",
                f"--data-queue={input_dir}",
                f"--table={store.location}",
                "--continuous",
            ],
        )
        try:
            await_writes(1)
            deliver(tmp_path / "queue", DATA_QUEUE, queue(record(2), first_seq=2))
            await_writes(2)
            (query,) = spark.streams.active
            assert query._jsq.streamingQuery().trigger().intervalMs() == 20_000
        finally:
            for query in spark.streams.active:
                query.stop()


def test_new_page_resolves_pending_link_before_and_after_restart(spark, tmp_path):
    links_dir = deliver(
        tmp_path / "links",
        LINK_QUEUE,
        queue(*({"url": link(number)} for number in (1, 2, 3))),
    )
    pages_dir = deliver(tmp_path / "pages", DETAIL_PAGES, [])
    for number in (1, 2):
        scraper = Scraper.open(spark, str(tmp_path / "out"), pages_dir)
        query = scraper.follow(links_dir, every_seconds=0)
        for fetch_id in (number, number + 10):
            await_idle(query)
            deliver(
                tmp_path / "pages",
                DETAIL_PAGES,
                [make_detail_page(fetch_id, record(number))],
            )
        await_idle(query)
        query.stop()
    states_df = read_link_states(scraper.store).select("seq", "state", "fetch_id")
    assert sorted(states_df.collect()) == [
        (1, "scraped", 1),
        (2, "scraped", 2),
        (3, "pending", None),
    ]
    assert (
        scraper.store.counters()["pending"] == scraper.store.read(PENDING_LINKS).count()
        and scraper.run(links_dir) == {}
    )


def test_consumer_reads_no_duplicates_after_queue_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    deduplicator = RepeatFilter(Store(spark, tmp_path / "out"))
    consumer = Writer(Store(spark, tmp_path / "table"))
    for seq in range(3):
        deduplicator.run(
            deliver(
                tmp_path / "links", LINK_QUEUE, queue({"url": link(seq)}, first_seq=seq)
            )
        )
    assert (
        len(deduplicator.store.folders(FIRST_LINKS)) == 1
        and deduplicator.passed_links().count() == 3
    )
    consumer.source = LINK_QUEUE
    assert consumer.run(deduplicator.store.location)["messages"] == 3


def test_known_prices_returns_only_latest_price_for_hot_key(spark, tmp_path, any_size):
    def make_price_messages(start: int, count: int) -> list[dict]:
        overrides = (
            {"scraped_at": str(at(n)), "Laatste vraagprijs": f"€ {n // 2}"}
            for n in range(start, start + count)
        )
        return queue(*(record(1, **fields) for fields in overrides), first_seq=start)

    detector = PriceWatcher(
        Store(spark, tmp_path / "out"),
        lambda: make_df(spark, LISTINGS, [listing(1), listing(2)]),
    )
    for start in (2, 102):
        detector.run(
            deliver(tmp_path / "queue", DATA_QUEUE, make_price_messages(start, 100))
        )
    known_prices_df = detector.known_prices(
        detector.prepare(make_df(spark, DATA_QUEUE, make_price_messages(300, 1)))
    )
    assert known_prices_df.filter("listing_id = '1'").collect() == [("1", at(201), 100)]
    assert detector.store.read(PRICE_ALERTS).count() == 100


def test_late_requests_update_their_window_and_duplicates_are_ignored(spark, tmp_path):
    monitor = HealthMonitor(Store(spark, tmp_path / "out"))
    for batch in (
        [make_request(1, 0), make_request(2, 5000)],
        [make_request(1, 0), make_request(3, 4.99, 403), make_request(3, 4.99, 403)],
    ):
        monitor.run(deliver(tmp_path / "log", FETCH_LOG, batch))
    windows_df = monitor.store.read(FETCH_HEALTH).select(
        "window_start", "requests", "status_403"
    )
    assert sorted(windows_df.collect()) == [(at(0), 2, 1), (at(5000), 1, 0)]

    assert spark.read.parquet(monitor.store.contents()["fetch_health"][-1]).count() == 1
    state_df = spark.read.format("statestore").load(
        str(*(tmp_path / "out" / "progress").iterdir())
    )
    assert state_df.select("key.*").columns == ["request_id"] and state_df.count() == 3


def test_late_request_merges_two_sessions(spark, tmp_path):
    monitor = SessionMonitor(Store(spark, tmp_path / "out"))
    monitor.run(
        deliver(
            tmp_path / "log",
            FETCH_LOG,
            [make_request(1, 0), make_request(2, 20), make_request(3, 30.01)],
        )
    )
    assert monitor.store.read(WORKER_SESSIONS).count() == 3
    monitor.run(
        deliver(
            tmp_path / "log", FETCH_LOG, [make_request(2, 20), make_request(4, 10, 429)]
        )
    )
    sessions_df = monitor.store.read(WORKER_SESSIONS).drop("worker")
    assert sorted(sessions_df.collect()) == [
        (at(0), at(20), 3, 1),
        (at(30.01), at(30.01), 1, 0),
    ]


def test_batch_with_only_duplicates_emits_no_links(spark, tmp_path):
    deduplicator = RepeatFilter(Store(spark, tmp_path / "out"))
    for seq in (1, 2):
        deduplicator.run(
            deliver(
                tmp_path / "links", LINK_QUEUE, queue({"url": link(1)}, first_seq=seq)
            )
        )
    assert (
        [row.seq for row in deduplicator.passed_links().collect()]
        == [1]
        == [deduplicator.store.counters()["passed"]]
    )


def test_links_and_records_match_regardless_of_arrival_order(spark, tmp_path):
    def make_message(seq: int, minute: float, payload: dict) -> dict:
        return queue(payload, first_seq=seq)[0] | {"pushed_at": at(minute)}

    matcher = LinkMatcher(Store(spark, tmp_path / "out"), str(tmp_path / "records"))
    batches = [
        (
            [make_message(1, 0, {"url": link(1)})],
            [make_message(1, 50, record(1)), make_message(2, 360, record(2))],
        ),
        (
            [
                make_message(2, 0, {"url": link(2)}),
                make_message(3, -0.001, {"url": link(2)}),
            ],
            [make_message(3, 0.5, record(1))],
        ),
    ]
    for links, records in batches:
        deliver(tmp_path / "records", DATA_QUEUE, records)
        matcher.run(deliver(tmp_path / "links", LINK_QUEUE, links))
    assert sorted(matcher.matched_links().collect()) == [
        (1, 3, 30.0),
        (2, 2, 21600.0),
        (3, None, None),
    ]
