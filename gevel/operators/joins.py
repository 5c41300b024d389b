"""Skew-resistant joins and per-key deduplication. Broadcast decisions use actual row counts, not size estimates."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gevel.operators.evaluation import materialize_with_size, shuffle_tasks
from gevel.session import apply_default_settings

# This many narrow rows fit in a few tens of megabytes. Rows with text are sized by ``Materialized.weight``.
BROADCAST_ROWS = 250_000

# Up to this many keys are pushed down to the scan, in IN lists short enough for Parquet to test each key individually.
MAX_PUSHDOWN_KEYS = 1_000
_KEYS_PER_IN_LIST = 200

# Keys with at least this fraction of the rows are salted. Milder skew is left to adaptive query execution.
_HOT_KEY_FRACTION = 0.005
_SAMPLE_FRACTION = 0.02


def is_broadcastable(count: int) -> bool:
    """Return whether ``count`` narrow rows are within the broadcast threshold."""
    return count <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint if ``at_most``, an upper bound on the row count, is within the broadcast threshold."""
    return broadcast(rows) if is_broadcastable(at_most) else rows


def prefilter(rows: DataFrame, keys_df: DataFrame, at_most: int) -> DataFrame:
    """Drop rows that can't match ``keys_df`` before a join, if possible without a shuffle. Key types must be identical.

    A small set of single-column keys is pushed down to the Parquet scan, which then skips most of a table clustered by
    that key. For larger sets or composite keys, the key hashes are broadcast, so the table is scanned but not shuffled.
    Above the broadcast threshold, the input is returned unchanged.
    """
    key, *other_keys = keys_df.columns
    if not is_broadcastable(at_most):
        return rows
    if other_keys or at_most > MAX_PUSHDOWN_KEYS:
        key_hash = xxhash64(*keys_df.columns)
        return rows.join(
            broadcast(keys_df.select(key_hash.alias("_wanted"))),
            key_hash == col("_wanted"),
            "left_semi",
        )
    apply_default_settings(
        rows.sparkSession,
        {"spark.sql.parquet.pushdown.inFilterThreshold": _KEYS_PER_IN_LIST},
    )
    key_values = sorted({value for (value,) in keys_df.collect()} - {None})
    in_filters = (
        col(key).isin(key_values[i : i + _KEYS_PER_IN_LIST])
        for i in range(0, len(key_values), _KEYS_PER_IN_LIST)
    )
    return rows.filter(reduce(or_, in_filters, lit(False)))


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    at_most: int,
    keys: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed rows to a narrow lookup table with unique keys: by broadcast if it is small, else salted."""
    if is_broadcastable(at_most):
        return rows.join(broadcast(lookup_df), keys, how)
    return salted_join(rows, lookup_df, keys, how)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Materialize a lookup table of unknown size, then join it with ``broadcast_or_salted_join``."""
    lookup = materialize_with_size(lookup_df)
    return broadcast_or_salted_join(rows, lookup.rows, lookup.weight, keys, how)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join that salts hot keys across all tasks and replicates their matching lookup row.

    Hot keys are detected by sampling, so ``rows`` should be cheap to read. The salt is a hash of the whole row, so rows
    must differ in some column to be spread out.
    """
    key_hash = xxhash64(*keys)
    sample_df = rows.sample(_SAMPLE_FRACTION, seed=0).select(key_hash.alias("key"))
    hot_hashes = sample_df.freqItems(["key"], _HOT_KEY_FRACTION).first()[0]
    num_salts = when(
        key_hash.isin(hot_hashes), 2 * shuffle_tasks(rows.sparkSession)
    ).otherwise(1)
    salted_df = rows.withColumn("_salt", pmod(F.hash(*rows.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    # Force a sort-merge join. Otherwise Spark may broadcast either side based on its compressed file size.
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def first_per_key(rows: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Return the first row for each key. Partial aggregation before the shuffle makes duplicates cheap."""
    return _select_row_per_key(
        rows, keys, min_by(_non_key_struct(rows, keys), struct(*order_by))
    )


def last_per_key(rows: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Return the last row for each key."""
    return _select_row_per_key(
        rows, keys, max_by(_non_key_struct(rows, keys), struct(*order_by))
    )


def _non_key_struct(rows: DataFrame, keys: list[str]) -> Column:
    return struct(*(column for column in rows.columns if column not in keys))


def _select_row_per_key(
    rows: DataFrame, keys: list[str], agg_expr: Column
) -> DataFrame:
    return rows.groupBy(*keys).agg(agg_expr.alias("_row")).select(*keys, "_row.*")
