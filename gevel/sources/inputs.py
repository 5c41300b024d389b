"""Read a table from a location that holds either plain Parquet files or another job's store."""

from __future__ import annotations

from collections.abc import Callable
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from gevel.session import apply_default_settings
from gevel.sources.files import Folder
from gevel.sources.store import COMMITS_DIR, Store

if TYPE_CHECKING:
    from gevel.sources.tables import Table


def initialize_store(spark: SparkSession, location: str) -> None:
    """Mark a location as a store, so that readers can start before the first commit."""
    Folder(spark, location).make(COMMITS_DIR)


def open_input(
    spark: SparkSession, location: str, table: Table, nested: bool = False
) -> Callable[[], DataFrame]:
    """Return a function that reads the latest snapshot of the table on each call.

    With ``nested``, files are listed recursively regardless of subdirectory name, as in the streaming reader.
    """
    if Folder(spark, location).has(COMMITS_DIR):
        store = Store(spark, location)
        return lambda: store.refresh().read(table)
    return lambda: spark.read.schema(table.schema).parquet(
        str(location), recursiveFileLookup=nested
    )


def read_input(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read the latest snapshot of the table at a location."""
    return open_input(spark, location, table)()


def stream_input(
    spark: SparkSession, location: str, table: Table, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table as a stream. Each micro-batch takes all pending files, or the oldest up to ``batch_bytes``."""
    folder = Folder(spark, location)
    # Cap the file listing parallelism: by default Spark launches one task per commit directory.
    listing_tasks = spark.sparkContext.defaultParallelism
    apply_default_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
    )
    # Raise maxFileAge: by default Spark skips files that are moved in with a modification time over a week old.
    reader = spark.readStream.schema(table.schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    reader = reader.options(maxBytesPerTrigger=batch_bytes) if batch_bytes else reader
    return reader.parquet(
        folder / f"{COMMITS_DIR}/[0-9]*/{table.name}"
        if folder.has(COMMITS_DIR)
        else folder.location
    )
