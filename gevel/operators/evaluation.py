"""Materialization and parallelism helpers for DataFrames that are expensive to compute."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from gevel.functions.columns import alias_columns
from gevel.sources.files import checkpoint_folder, scratch_location

# HTML pages and payloads compress so well that even a split this small justifies its own task.
_MIN_TASK_BYTES = 32 * 1024
_NARROW_ROW_BYTES = 128


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame with its row count and the metrics observed while computing it."""

    rows: DataFrame
    count: int
    measures: dict[str, Any]
    text_bytes: int = 0

    @property
    def weight(self) -> int:
        """The estimated size, expressed as an equivalent number of narrow rows."""
        return max(self.count, self.text_bytes // _NARROW_ROW_BYTES)


def materialize(rows: DataFrame, **metrics: Column) -> Materialized:
    """Checkpoint the DataFrame to shared storage, collecting its row count and ``metrics`` in the same pass."""
    checkpoint_folder(rows.sparkSession)
    return _save_with_metrics(
        rows, metrics, lambda observed_df: observed_df.checkpoint()
    )


def materialize_with_size(rows: DataFrame, **metrics: Column) -> Materialized:
    """Like ``materialize``, but also measure the byte size of string columns, for DataFrames that may be broadcast."""
    column_sizes = (
        coalesce(F.sum(octet_length(name)), lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    return materialize(rows, **metrics, _text_bytes=sum(column_sizes, lit(0)))


def materialize_as_table(rows: DataFrame, **metrics: Column) -> Materialized:
    """Like ``materialize``, but write to Parquet and read the result back.

    A checkpoint inherits the size estimate of its plan, and estimates multiply in joins. Iterative algorithms that join
    their own results need this variant, whose size estimate comes from its files.
    """
    location = scratch_location(rows.sparkSession, "settled")

    def write_and_read(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(location)
        return rows.sparkSession.read.schema(rows.schema).parquet(location)

    return _save_with_metrics(rows, metrics, write_and_read)


def _save_with_metrics(
    rows: DataFrame, metrics: dict[str, Column], save: Callable[[DataFrame], DataFrame]
) -> Materialized:
    observation = Observation()
    saved_df = save(
        _limit_partitions(rows).observe(
            observation, *alias_columns(_count=F.count("*"), **metrics)
        )
    )
    metric_values = dict(observation.get)
    return Materialized(
        saved_df,
        metric_values.pop("_count"),
        metric_values,
        metric_values.pop("_text_bytes", 0),
    )


def _limit_partitions(rows: DataFrame) -> DataFrame:
    """Keep a few input files from becoming hundreds of small partitions when AQE partition coalescing is disabled."""
    spark = rows.sparkSession
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        return rows
    num_partitions = max(spark.sparkContext.defaultParallelism, len(rows.inputFiles()))
    return (
        rows.repartition(num_partitions)
        if shuffle_tasks(spark) > 4 * num_partitions
        else rows
    )


def pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown past this point, without a shuffle.

    Spark pushes a filter towards the scan by inlining the expressions it depends on, which would parse each payload
    once per predicate. It can't push a filter through a generator.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the number of tasks that a hot key can usefully be distributed across."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ensure_parallelism(rows: DataFrame, splits_per_core: float = 0.75) -> DataFrame:
    """Repartition a scan with too few splits across as many cores as its size warrants, before costly per-row work."""
    scan_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_cores = min(
        rows.sparkSession.sparkContext.defaultParallelism, scan_bytes // _MIN_TASK_BYTES
    )
    if num_cores < 2 or rows.rdd.getNumPartitions() >= splits_per_core * num_cores:
        return rows
    return rows.repartition(num_cores)
