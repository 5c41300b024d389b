"""The input tables and their declared schemas. No job infers a schema from data."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from gevel.sources.inputs import read_input

# Small Parquet pages let a key lookup skip most of a sorted file, and Bloom filters let it skip unsorted files.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}
_BLOOM_FILTER_OPTIONS = {
    "enabled": True,
    "adaptive.enabled": True,
    "candidates.number": 8,
    "fpp": 0.0001,
}


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Table:
    """A table name and schema. In queues and page archives, the first column is a sequence number in arrival order.

    Jobs write a table sorted by ``key``, with Bloom filters on the ``sought`` columns. For tables that store partial
    results, ``combine`` aggregates them on read and during compaction.
    """

    name: str
    fields: tuple[tuple[str, str], ...]
    key: str | None = None
    sought: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] = _identity

    @classmethod
    def declare(cls, name: str, /, **column_types: str) -> "Table":
        return cls(name, tuple(column_types.items()))

    def extended(self, **column_types: str) -> "Table":
        """Return a copy with additional columns, which readers of the base table ignore."""
        return replace(self, fields=self.fields + tuple(column_types.items()))

    def keyed(self, key: str, **options) -> "Table":
        """Return a copy with a sort ``key``, optionally also setting ``sought`` and ``combine``."""
        return replace(self, key=key, **options)

    @property
    def columns(self) -> list[str]:
        return [column for column, _ in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{column}` {dtype}" for column, dtype in self.fields)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns by name and cast them to their declared types."""
        return rows.selectExpr(
            *(
                f"CAST(`{column}` AS {dtype}) AS `{column}`"
                for column, dtype in self.fields
            )
        )

    def in_key_order(self, rows: DataFrame) -> DataFrame:
        """Sort each partition by the key, if there is one."""
        return rows.sortWithinPartitions(self.key) if self.key else rows

    def in_key_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition and sort by the key, if there is one, so that each key value is written to a single file."""
        return rows.orderBy(self.key) if self.key else rows

    def write(self, rows: DataFrame, location: str) -> None:
        """Write the declared columns as Parquet to a new directory."""
        bloom_options = {
            f"parquet.bloom.filter.{option}#{column}": value
            for column in self.sought
            for option, value in _BLOOM_FILTER_OPTIONS.items()
        }
        self.conform(rows).write.options(
            **bloom_options, **_SMALL_PAGE_OPTIONS if self.key else {}
        ).parquet(location)

    def inside(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``, where it may be plain Parquet files or a job's store."""
        return read_input(spark, self.inside(data_dir), self)


SEARCH_AREAS = Table.declare("search_areas", area_id="bigint", area="string")

SEARCH_PAGES = Table.declare(
    "search_pages",
    fetch_id="bigint",
    worker="string",
    area="string",
    page_number="int",
    url="string",
    fetched_at="timestamp_ntz",
    status="int",
    html="string",
)

DETAIL_PAGES = Table.declare(
    "detail_pages",
    fetch_id="bigint",
    worker="string",
    url="string",
    fetched_at="timestamp_ntz",
    status="int",
    html="string",
)

SEEN_LINKS = Table.declare("seen_links", url="string").keyed("url")

LINK_QUEUE = Table.declare(
    "link_queue", seq="bigint", pushed_at="timestamp_ntz", payload="string"
)

DATA_QUEUE = Table.declare(
    "data_queue", seq="bigint", pushed_at="timestamp_ntz", payload="string"
)

FETCH_LOG = Table.declare(
    "fetch_log",
    request_id="bigint",
    worker="string",
    url="string",
    fetched_at="timestamp_ntz",
    status="int",
    title="string",
)

# The request log of a continuously running deployment.
FLEET_LOG = Table("fleet_log", FETCH_LOG.fields)

WRITE_FAULTS = Table.declare(
    "write_faults",
    fault_id="bigint",
    writer="string",
    occurred_at="timestamp_ntz",
    error="string",
)

LISTINGS = Table.declare(
    "listings",
    listing_id="string",
    title="string",
    last_asking_price="int",
    surface_area="int",
    bedrooms="int",
    total_rooms="int",
    listing_type="string",
    sell_date="date",
    offer_since="date",
    sell_duration_days="int",
    city="string",
    postcode="string",
    neighborhood="string",
    energy_label="string",
    building_year="date",
    scraped_at="timestamp_ntz",
    url="string",
    misc_data="string",
).keyed("listing_id", sought=("listing_id", "url"))

INPUT_TABLES = (
    SEARCH_AREAS,
    SEARCH_PAGES,
    DETAIL_PAGES,
    SEEN_LINKS,
    LINK_QUEUE,
    DATA_QUEUE,
    FETCH_LOG,
    FLEET_LOG,
    WRITE_FAULTS,
    LISTINGS,
)
