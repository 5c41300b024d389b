"""Test that store commits are atomic and that the listings table enforces its constraints."""

import csv
from datetime import date, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gevel.operators.evaluation import materialize
from gevel.plans.table import (
    ConstraintViolation,
    compact_table,
    create_table,
    load_listings,
    restore_listings,
)
from gevel.sources import store as store_module
from gevel.sources.dumps import (
    read_copy_text,
    read_csv_dump,
    write_copy_text,
    write_csv_dump,
)
from gevel.sources.files import Folder, checkpoint_folder
from gevel.sources.store import (
    FOLDERS_PER_MERGE,
    Change,
    Store,
    CommitConflictError,
    run_concurrently,
)
from gevel.sources.tables import LISTINGS, Table
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import at, make_df, listing, edge_case_rows

LEFT = Table.declare("left", id="bigint")
RIGHT = Table.declare("right", id="bigint")


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_table_write_rolls_back_entire_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    failing_df = spark.range(3).selectExpr(
        "CAST(raise_error('disk full') AS bigint) AS id"
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.update(
            lambda: Change(
                append={LEFT: spark.range(3), RIGHT: failing_df}, positions={"input": 3}
            )
        )
    assert store.refresh().contents() == {} and store.position("input") is None
    assert not list(tmp_path.rglob("*.parquet"))


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    store = Store(spark, tmp_path).seed(LEFT, spark.range(2)).seed(LEFT, spark.range(9))
    snapshot_df = store.read(LEFT)
    store.update(lambda: Change(replace={LEFT: spark.range(5, 6)}))
    store.update(lambda: Change(append={LEFT: spark.range(7, 8)}))
    assert (ids(snapshot_df), ids(Store(spark, tmp_path).read(LEFT))) == (
        [0, 1],
        [5, 7],
    )


def test_update_is_replanned_after_commit_conflict(spark, tmp_path):
    store = Store(spark, tmp_path)
    concurrent_store = Store(spark, tmp_path)

    def add_missing() -> Change:
        missing_df = spark.range(4).join(store.read(LEFT), "id", "left_anti")
        concurrent_store.seed(LEFT, spark.range(2))
        return Change(append={LEFT: missing_df})

    store.update(add_missing)
    assert ids(store.read(LEFT)) == [0, 1, 2, 3]


def test_concurrent_jobs_do_not_lose_updates(spark, tmp_path):
    def increment_counter(store: Store):
        for _ in range(20):
            store.update(
                lambda: Change(
                    positions={"n": (store.position("n") or 0) + 1}, counters={"n": 1}
                )
            )

    run_concurrently(
        spark, [partial(increment_counter, Store(spark, tmp_path)) for _ in range(4)]
    )
    store = Store(spark, tmp_path)
    assert store.position("n") == store.counters()["n"] == 80


def test_update_raises_commit_conflict_after_max_attempts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_ATTEMPTS", 3)
    store = Store(spark, tmp_path)
    concurrent_store = Store(spark, tmp_path)

    def plan_conflicting_change() -> Change:
        concurrent_store.update(
            lambda: Change(positions={"n": (concurrent_store.position("n") or 0) + 1})
        )
        return Change(positions={"n": 0})

    with pytest.raises(CommitConflictError):
        store.update(plan_conflicting_change)
    assert store.refresh().position("n") == 3


def test_object_storage_is_rejected(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Folder, "full_name", lambda _: "s3a://made-up/store")
    with pytest.raises(ValueError, match="atomically"):
        Store(spark, tmp_path).update(Change)


def test_opening_store_with_many_commits_needs_few_file_lookups(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path)
    for _ in range(200):
        store.update(lambda: Change(counters={"n": 1}))
    lookups, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: lookups.append(name) or original_has(folder, name),
    )
    assert Store(spark, tmp_path).counters()["n"] == 200 and len(lookups) < 30


def test_auto_compaction_limits_folder_count_and_preserves_columns(spark, tmp_path):
    extended_table = LEFT.extended(note="string")
    store = Store(spark, tmp_path).seed(
        extended_table, spark.sql("SELECT -1 AS id, 'kept' AS note")
    )
    for number in range(20):
        store.update(
            partial(
                Change, append={LEFT: spark.range(number, number + 1, numPartitions=1)}
            )
        )
        assert len(store.folders(LEFT)) < FOLDERS_PER_MERGE
    assert ids(store.read(LEFT)) == list(range(-1, 20)) and store.read(
        extended_table
    ).dropna().collect() == [(-1, "kept")]


def test_materialize_checkpoints_to_shared_dir_and_truncates_lineage(spark, tmp_path):
    (tmp_path / "lines").write_text("a\nb")
    materialized = materialize(
        spark.read.text(str(tmp_path / "lines")), last=F.max("value")
    )
    (tmp_path / "lines").write_text("")
    assert (materialized.rows.count(), materialized.count, materialized.measures) == (
        2,
        2,
        {"last": "b"},
    )
    assert any(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*/part-*"))


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "offender, complaint",
    [
        (listing(2, listing_id=None), "null listing_id"),
        (listing(1), "'1' comes 2 times"),
        (listing(2, scraped_at=None), "null scraped_at"),
    ],
)
def test_constraint_violation_rejects_entire_load(spark, tmp_path, offender, complaint):
    store = create_table(Store(spark, tmp_path))
    with pytest.raises(ConstraintViolation, match=complaint):
        load_listings(store, make_df(spark, LISTINGS, [listing(1), offender]))
    assert store.refresh().read(LISTINGS).isEmpty()


def test_create_and_load_are_idempotent_and_compaction_preserves_rows(spark, tmp_path):
    listings_df = make_df(spark, LISTINGS, edge_case_rows()[LISTINGS])
    loaded_counts = [
        load_listings(create_table(Store(spark, tmp_path)), listings_df)["loaded"]
        for _ in range(2)
    ]
    assert loaded_counts == [listings_df.count(), 0]

    store = Store(spark, tmp_path)
    compact_table(store)
    assert_same_rows(store.read(LISTINGS), listings_df)
    (folder,) = store.contents()["listings"]
    cities = pq.read_table(folder)["city"].drop_null().to_pylist()
    assert cities == sorted(cities)


@pytest.mark.parametrize(
    "write, read", [(write_csv_dump, read_csv_dump), (write_copy_text, read_copy_text)]
)
def test_dump_round_trip_preserves_all_values(spark, tmp_path, write, read):
    texts = [
        "\\N",
        "a\\nb",
        "a\\\nb\r\n\tc",
        "\\",
        "\b\f\v",
        "\r",
        "a\r",
        "\n",
        '"',
        '""',
        ' "a", b ',
    ]
    texts += [
        "#",
        "",
        " ",
        None,
        "\0",
        "a\0b",
        "\ufeff🙂\x85\u2028",
        '\\"',
        "x" * 100_000,
    ]
    escaping_rows = [
        listing(0, listing_id=f"{text}{n}", title=text, url=text)
        for n, text in enumerate(texts)
    ]
    escaping_rows += [listing(f"m{n}", misc_data=text) for n, text in enumerate(texts)]
    datetime_fields = {
        "building_year": date(1, 1, 1),
        "sell_date": date(1582, 10, 10),
        "scraped_at": at(31.0000001),
    }
    listings_df = make_df(
        spark,
        LISTINGS,
        [
            *edge_case_rows()[LISTINGS],
            *escaping_rows,
            listing("old", **datetime_fields),
        ],
    )
    write(listings_df, str(tmp_path / "dump"))
    assert_same_rows(read(spark, str(tmp_path / "dump")), listings_df)


def test_csv_dump_is_standard_csv_and_supersedes_previous_dump(spark, tmp_path):
    dump_dir = str(tmp_path / "dumps")
    store = Store(spark, tmp_path / "table")
    write_csv_dump(make_df(spark, LISTINGS, [listing(1)]), dump_dir)
    row = listing(
        2, title='a "b"\r', postcode="", neighborhood="\r", sell_duration_days=-3
    )
    (csv_path,) = Path(
        write_csv_dump(make_df(spark, LISTINGS, [row]).coalesce(1), dump_dir)
    ).glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        (csv_row,) = csv.DictReader(csv_file)
    assert (
        csv_row["title"],
        csv_row["neighborhood"],
        csv_row["sell_duration_days"],
    ) == ('a "b"\r', "\r", "-3 days")
    assert ",100,,4," in csv_path.read_text() and ',Tilburg,"",' in csv_path.read_text()
    assert [
        restore_listings(store, read_csv_dump(spark, dump_dir)) for _ in range(2)
    ] == [{"loaded": 1}, {}]


@pytest.mark.parametrize(
    "good, bad",
    [("300000", "duur"), ("29 days", "1 mon"), (",Villa,", ","), ("city", "town")],
)
def test_restoring_malformed_csv_dump_writes_nothing(spark, tmp_path, good, bad):
    (csv_path,) = Path(
        write_csv_dump(
            make_df(spark, LISTINGS, [listing(1), listing(2)]).coalesce(1), tmp_path
        )
    ).glob("*.csv")
    (tmp_path / "edited.csv").write_text(csv_path.read_text().replace(good, bad, 1))
    store = Store(spark, tmp_path / "table")
    with pytest.raises((PySparkException, Py4JJavaError)):
        restore_listings(store, read_csv_dump(spark, str(tmp_path / "edited.csv")))
    assert store.refresh().contents() == {}


def test_read_copy_text_accepts_leading_serial_id_and_rejects_malformed_rows(
    spark, tmp_path
):
    line = r"9|77|Dam\t1|1|84|\N|3|Villa|2024-03-01|2024-03-01|00:00:00|Den||Oost|A|\N|2025-01-02 03:04:05|u|{}"
    (tmp_path / "good").write_text(line.replace("|", "\t"))
    (row,) = collect_rows(read_copy_text(spark, str(tmp_path / "good")))
    assert (row["listing_id"], row["title"], row["bedrooms"], row["postcode"]) == (
        "77",
        "Dam\t1",
        None,
        "",
    )
    assert (row["sell_date"], row["sell_duration_days"]) == (date(2024, 3, 1), 0)
    assert row["scraped_at"] == datetime(2025, 1, 2, 3, 4, 5)

    (tmp_path / "bad").write_text("77\tDam 1")
    with pytest.raises(PySparkException, match="not a row"):
        read_copy_text(spark, str(tmp_path / "bad")).collect()
