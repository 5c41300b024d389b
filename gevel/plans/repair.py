"""Jobs that recover listings missed by the main pipeline, using the page archive, the quarantine or the seen links."""

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    localtimestamp,
    map_contains_key,
    monotonically_increasing_id,
    struct,
    transform_keys,
    when,
)

from gevel import site
from gevel.functions.columns import let, alias_columns
from gevel.functions.payloads import decode_object, encode_json_object
from gevel.functions.urls import link_of
from gevel.operators.evaluation import materialize, ensure_parallelism
from gevel.operators.joins import first_per_key, prefilter
from gevel.plans.pages import extract_records
from gevel.plans.records import (
    QUARANTINE,
    filter_valid_records,
    validate_messages,
    validate_records,
    rejected,
)
from gevel.plans.table import TRACED_LISTINGS, scratch_table
from gevel.plans.writer import insert_if_absent, build_listings_store
from gevel.sources.store import Change, Store
from gevel.sources.tables import (
    DATA_QUEUE,
    DETAIL_PAGES,
    FETCH_LOG,
    LINK_QUEUE,
    LISTINGS,
    SEEN_LINKS,
    Table,
)

# Pages whose extracted record failed validation.
REJECTED_PAGES = Table.declare(
    "rejected_pages",
    fetch_id="bigint",
    listing_id="string",
    url="string",
    reason="string",
    field="string",
)

# Quarantined messages that passed validation on replay, with outcome 'inserted' or 'ignored'.
RECOVERED = Table.declare(
    "recovered", seq="bigint", outcome="string", listing_id="string", surface_area="int"
)

# Maps labels that the site used temporarily to their canonical names.
LEGACY_LABEL_MAPPING = {"Woonoppervlak": "Gebruiksoppervlakten"}

# A scraper-compatible link queue, enriched with each link's attempt history from the fetch log.
RETRY_QUEUE = LINK_QUEUE.extended(
    url="string", attempts="bigint", last_attempt_at="timestamp_ntz", last_status="int"
)


def backfill(store: Store, detail_pages: DataFrame) -> Counter:
    """Insert each missing listing from its earliest valid page and quarantine the invalid pages.

    Every run reprocesses the full archive, because reruns are meant to pick up parser improvements.
    """
    records = extract_records(
        ensure_parallelism(detail_pages.drop("worker", "status"))
    ).select("fetch_id", "fetched_at", "record")
    validated = materialize(
        validate_records(records, col("record")).drop("record", "raw")
    )
    earliest_records = first_per_key(
        filter_valid_records(validated.rows), ["listing_id"], ["fetched_at", "fetch_id"]
    )

    def build_change_set() -> Change | None:
        existing_ids = prefilter(
            store.read(LISTINGS).select("listing_id"),
            validated.rows.select("listing_id"),
            validated.count,
        )
        new_listings = earliest_records.join(existing_ids, "listing_id", "left_anti")
        new_rejects = rejected(validated.rows).join(
            store.read(REJECTED_PAGES), "fetch_id", "left_anti"
        )
        new_records = materialize(
            new_listings.unionByName(new_rejects), rejected=count("reason")
        )
        if not new_records.count:
            return None
        inserts = filter_valid_records(new_records.rows).withColumn("seq", lit(None))
        rejected_count = new_records.measures["rejected"]
        return Change(
            append={
                TRACED_LISTINGS: inserts,
                REJECTED_PAGES: rejected(new_records.rows),
            },
            counters={
                "backfilled": new_records.count - rejected_count,
                "rejected_pages": rejected_count,
            },
        )

    return store.update(build_change_set)


def recover_quarantined(store: Store, label_mapping: dict[str, str]) -> Counter:
    """Revalidate quarantined messages with labels renamed, insert missing listings and keep invalid messages quarantined.

    A label is not renamed if the record already has the target label, even with a null value. Payloads are not modified.
    """

    def build_change_set() -> Change | None:
        validation_result = struct("listing_id", "reason", "field")
        quarantined = ensure_parallelism(store.read(QUARANTINE)).select(
            "seq", "payload", validation_result.alias("before")
        )
        revalidated = validate_records(
            quarantined, _rename_labels(decode_object(col("payload")), label_mapping)
        )
        validated = materialize(
            revalidated.drop("raw"),
            changed=count_if(col("before") != validation_result),
            rejected=count("reason"),
        )
        if not validated.measures["changed"]:
            return None
        recovered_count = validated.count - validated.measures["rejected"]
        change_set, outcomes = insert_if_absent(
            store, filter_valid_records(validated.rows), recovered_count
        )
        simplified_outcome = when(col("outcome") == "inserted", "inserted").otherwise(
            "ignored"
        )
        return Change(
            append=change_set.append
            | {RECOVERED: outcomes.withColumn("outcome", simplified_outcome)},
            replace={QUARANTINE: rejected(validated.rows)},
            counters={
                "recovered": recovered_count,
                "recovered_listings": change_set.counters["inserted"],
            },
        )

    return store.update(build_change_set)


def _rename_labels(record: Column, label_mapping: dict[str, str]) -> Column:
    def rename_label(acc: Column, old_label: str) -> Column:
        def rename_key(label_map: Column) -> Column:
            new_label = when(
                map_contains_key(label_map, label_mapping[old_label]), old_label
            ).otherwise(label_mapping[old_label])
            return transform_keys(
                label_map,
                lambda label, _: when(label == old_label, new_label).otherwise(label),
            )

        return let(acc, rename_key)

    return reduce(rename_label, label_mapping, record)


def find_lost_links(
    seen_links: DataFrame,
    listings: DataFrame,
    data_queue: DataFrame,
    fetch_log: DataFrame,
    host: str = site.HOST,
) -> DataFrame:
    """Return seen links that have neither a stored listing nor a valid queued record, with their fetch attempt stats."""
    link = link_of(col("url"), host).alias("url")
    scraped_links = (
        listings.select(link)
        .unionByName(filter_valid_records(validate_messages(data_queue)).select(link))
        .distinct()
    )
    requests = fetch_log.select(link, "fetched_at", "request_id", "status").distinct()
    attempt_stats = requests.groupBy("url").agg(
        *alias_columns(
            attempts=count("*"),
            last=F.max(struct("fetched_at", "request_id", "status")),
        )
    )
    return (
        seen_links.join(scraped_links, "url", "left_anti")
        .join(attempt_stats, "url", "left")
        .select(
            "url",
            "attempts",
            *alias_columns(last_attempt_at="last.fetched_at", last_status="last.status")
        )
        .fillna({"attempts": 0})
    )


def requeue(store: Store, lost_links: DataFrame) -> Counter:
    """Append lost links to the store's retry queue, skipping those that are already queued."""

    def build_change_set() -> Change | None:
        message_columns = {
            "seq": monotonically_increasing_id()
            + (store.position(RETRY_QUEUE.name) or 0)
            + 1,
            "pushed_at": localtimestamp(),
            "payload": encode_json_object(
                sender=lit("Requeue"), url=col("url"), area=lit(None).cast("string")
            ),
        }
        unqueued_links = lost_links.join(store.read(RETRY_QUEUE), "url", "left_anti")
        # Partition and sort deterministically so that a retried task assigns the same sequence numbers.
        messages = (
            unqueued_links.repartition("url")
            .sortWithinPartitions("url")
            .withColumns(message_columns)
        )
        batch = materialize(messages, last_seq=F.max("seq"))
        if not batch.count:
            return None
        positions = {RETRY_QUEUE.name: batch.measures["last_seq"]}
        return Change(
            append={RETRY_QUEUE: batch.rows},
            positions=positions,
            counters={"requeued": batch.count},
        )

    return store.update(build_change_set)


def backfill_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing listings from the full detail page archive and return the inserted rows."""
    store = scratch_table(spark, data_dir)
    backfill(store, DETAIL_PAGES.load(spark, data_dir))
    return store.read(TRACED_LISTINGS).filter("fetch_id IS NOT NULL").drop("seq")


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the writer, replay its quarantine with legacy labels renamed, and return each replayed message's outcome."""
    store = build_listings_store(spark, data_dir)
    recover_quarantined(store, LEGACY_LABEL_MAPPING)
    still_rejected = (
        store.read(QUARANTINE).drop("payload").withColumn("outcome", lit("rejected"))
    )
    return store.read(RECOVERED).unionByName(still_rejected, allowMissingColumns=True)


def requeue_lost_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue and return the links that were marked as seen but never produced a listing."""
    store = Store.scratch(spark, "retry-queue")
    inputs = (
        table.load(spark, data_dir)
        for table in (SEEN_LINKS, LISTINGS, DATA_QUEUE, FETCH_LOG)
    )
    requeue(store, find_lost_links(*inputs))
    return store.read(RETRY_QUEUE).drop(*LINK_QUEUE.columns)
