"""Writer stage: validate and cast queued records, and insert those whose listing isn't stored yet."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    md5,
    substring,
    when,
)

from gevel.functions.columns import exact_mean, alias_columns
from gevel.operators.evaluation import Materialized, materialize, materialize_with_size
from gevel.operators.joins import (
    broadcast_or_salted_join,
    broadcast_if_small,
    prefilter,
)
from gevel.plans.records import (
    QUARANTINE,
    REASONS,
    filter_valid_records,
    validate_messages,
    rejected,
)
from gevel.plans.sales import prepare_sales
from gevel.plans.stage import Stage
from gevel.plans.table import TRACED_LISTINGS, scratch_table
from gevel.sources.inputs import read_input
from gevel.sources.store import Change, StoreState, Store, run_concurrently
from gevel.sources.tables import DATA_QUEUE, LISTINGS, Table

# The outcome of every message: inserted, repeat (duplicate of an inserted message), already_stored or rejected.
LEDGER = Table.declare("ledger", seq="bigint", listing_id="string", outcome="string")

# One row per attempt to write a batch's valid messages, with their count, sequence range and the write's outcome.
WRITE_LOG = Table.declare(
    "write_log",
    writer="string",
    attempted_at="timestamp",
    first_seq="bigint",
    last_seq="bigint",
    size="bigint",
    outcome="string",
    error="string",
)


class Writer(Stage):
    """Maintains the listings, quarantine, ledger and write log tables in one store.

    The first valid message for a listing is inserted and never overwritten.
    """

    name = "writer"
    source = DATA_QUEUE

    def __init__(
        self, store: Store, name: str | None = None, share: int = 0, shares: int = 1
    ):
        """Create a writer for shard ``share`` of a queue that is hash-partitioned into ``shares`` shards.

        Writers with distinct names can run concurrently, in the same or separate Spark applications.
        """
        if not 0 <= share < shares:
            raise ValueError(f"share must be from 0 to {shares - 1}")
        super().__init__(store)
        self.name = name or (
            self.name if shares == 1 else f"{self.name}-{share}-of-{shares}"
        )
        self.share, self.shares = share, shares

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, listings: str | None = None, **kwargs
    ) -> "Writer":
        """Create a writer for the store at ``location``. A new store is seeded from ``listings``, if given."""
        store = Store(spark, location)
        return cls(
            (
                store.seed(LISTINGS, read_input(spark, listings, LISTINGS))
                if listings
                else store
            ),
            **kwargs,
        )

    def arrivals(self, location: str, batch_bytes: int | None) -> DataFrame:
        messages = super().arrivals(location, batch_bytes)
        seq_hash = conv(substring(md5(col("seq").cast("string")), 1, 7), 16, 10).cast(
            "int"
        )
        return (
            messages.filter(seq_hash % self.shares == self.share)
            if self.shares > 1
            else messages
        )

    def prepare(self, batch: DataFrame) -> Materialized:
        rejected_payload = when(isnotnull("reason"), col("payload")).alias("payload")
        validated = validate_messages(batch).select(
            "seq", "reason", "field", rejected_payload, *LISTINGS.columns
        )
        valid_seq = when(isnull("reason"), col("seq"))
        reason_counts = {
            reason: count_if(col("reason") == reason) for reason in REASONS
        }
        return materialize(
            validated,
            rejected=count("reason"),
            first=F.min(valid_seq),
            last=F.max(valid_seq),
            **reason_counts,
        )

    def plan(self, prepared: Materialized) -> Change:
        rejected_messages = rejected(prepared.rows)
        change, outcomes = insert_if_absent(
            self.store, filter_valid_records(prepared.rows), prepared.count
        )
        rejected_outcomes = rejected_messages.select(
            "seq", lit("rejected").alias("outcome")
        )
        change.append[LEDGER] = outcomes.unionByName(
            rejected_outcomes, allowMissingColumns=True
        )
        change.counters |= {
            name: prepared.measures[name] for name in ("rejected", *REASONS)
        }
        num_ignored = (
            prepared.count - change.counters["inserted"] - change.counters["rejected"]
        )
        change.counters |= {"messages": prepared.count, "ignored": num_ignored}
        if change.counters["rejected"]:
            change.append[QUARANTINE] = rejected_messages
        return change

    def with_attempt(
        self, change: Change, prepared: Materialized, error: Exception | None
    ) -> Change:
        """Log the write attempt. A batch without valid messages is only quarantined and doesn't count as a write."""
        if not (num_valid := prepared.count - prepared.measures["rejected"]):
            return change
        log_entry = {
            "writer": self.name,
            "first_seq": prepared.measures["first"],
            "last_seq": prepared.measures["last"],
            "size": num_valid,
            "outcome": "failure" if error else "success",
            "error": str(error or "").partition("\n")[0] or None,
        }
        columns = alias_columns(
            attempted_at=current_timestamp(),
            **{name: lit(value) for name, value in log_entry.items()},
        )
        change.append[WRITE_LOG] = self.store.spark.range(0, 1, numPartitions=1).select(
            columns
        )
        return super().with_attempt(change, prepared, error)


def insert_if_absent(
    store: Store, records: DataFrame, max_rows: int
) -> tuple[Change, DataFrame]:
    """Return a change set that inserts each new listing's first message, and all records with their ``outcome``."""
    existing_ids = listings_with_origin(store).select("listing_id", "from_queue")
    insert_seq = when(count("from_queue") == 0, F.min("seq"))
    duplicate_outcome = when(~F.max("from_queue"), "already_stored").otherwise("repeat")
    id_summary = materialize_with_size(
        records.select("listing_id", "seq")
        .unionByName(
            prefilter(existing_ids, records.select("listing_id"), max_rows),
            allowMissingColumns=True,
        )
        .groupBy("listing_id")
        .agg(
            *alias_columns(
                winner=insert_seq, others=duplicate_outcome, messages=count("seq")
            )
        )
        .filter("messages > 0"),
        inserted=count("winner"),
    )
    new_ids = id_summary.rows.filter("winner IS NOT NULL")
    num_inserted = id_summary.measures["inserted"]

    def has_no_conflicts(base_state: StoreState) -> bool:
        concurrent_inserts = store.read(
            LISTINGS, store.folders(LISTINGS, since=base_state)
        )
        return concurrent_inserts.join(new_ids, "listing_id", "left_semi").isEmpty()

    change = Change(counters={"inserted": num_inserted}, survives=has_no_conflicts)
    if num_inserted:
        first_messages = broadcast_if_small(
            new_ids.select(col("winner").alias("seq")), num_inserted
        )
        new_rows = records.join(first_messages, "seq", "left_semi")
        change.append[TRACED_LISTINGS] = new_rows.withColumn("fetch_id", lit(None))
    outcome = when(col("seq") == col("winner"), "inserted").otherwise(col("others"))
    return change, broadcast_or_salted_join(
        records, id_summary.rows, id_summary.weight, ["listing_id"]
    ).select(*records.columns, outcome.alias("outcome"))


def listings_with_origin(store: Store) -> DataFrame:
    """Return the stored listings with a ``from_queue`` flag, which is false for rows from the initial load."""
    return store.read(TRACED_LISTINGS).selectExpr(
        *LISTINGS.columns, "seq IS NOT NULL AS from_queue"
    )


def write_in_parallel(
    spark: SparkSession, queue_location: str, store_location: str, num_writers: int = 2
) -> list[Counter]:
    """Process a whole queue with several concurrent writers and return each writer's counters."""
    writers = (
        Writer.open(spark, store_location, share=shard, shares=num_writers)
        for shard in range(num_writers)
    )
    return run_concurrently(
        spark, [partial(writer.run, queue_location) for writer in writers]
    )


def build_listings_store(spark: SparkSession, data_dir: str) -> Store:
    """Copy the listings in ``data_dir`` to a scratch store, run the writer over the data queue and return the store."""
    writer = Writer(scratch_table(spark, data_dir))
    writer.run(DATA_QUEUE.inside(data_dir))
    return writer.store


def write_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the writer over the data queue and return the resulting table."""
    return build_listings_store(spark, data_dir).read(LISTINGS)


def queue_to_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the queued records to the listings table, then compute the mean asking price per sale month and city."""
    sales = prepare_sales(listings_with_origin(build_listings_store(spark, data_dir)))
    return sales.groupBy("sell_month", "city").agg(
        *alias_columns(
            sales=count("*"),
            new_sales=count_if("from_queue"),
            mean_price=exact_mean("last_asking_price"),
        )
    )


def concurrent_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two concurrent writers on the same data queue and table, and return each stored listing with its origin."""
    store = scratch_table(spark, data_dir)
    write_in_parallel(spark, DATA_QUEUE.inside(data_dir), store.location)
    origin = when(col("from_queue"), "queue").otherwise("stored").alias("origin")
    return listings_with_origin(store.refresh()).select(
        "listing_id", origin, "last_asking_price", "scraped_at"
    )
