"""Running aggregates and as-of joins for skewed keys that are too large for one task.

A window function sends all rows of a key to one task. This module detects hot keys by sampling and range-partitions
them by sort order into ranges of similar size. Windows run within each range, and the contribution of the key's other
ranges is joined in from a table with one row per range. Sampling only affects load balancing: any range bounds give the
same result.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gevel.functions.columns import let, alias_columns
from gevel.operators.evaluation import Materialized, materialize, shuffle_tasks

# PIECE_ROWS is the minimum target size of a range. An input with fewer than MIN_PIECES ranges fits in one task.
PIECE_ROWS = 5_000
MIN_PIECES = 6
MAX_RANGES = 16_384
_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 16

# A row is assigned to its range in up to three lookups, each among this many progressively narrower ranges.
_FAN_OUT = 32


class MergeableAggregate(NamedTuple):
    """An aggregate that supports partial aggregation: its input, its function, and how to merge two partial results."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def min_of(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, least)


def max_of(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, greatest)


def with_earlier(
    source: Materialized,
    keys: list[str],
    order: list[str],
    **totals: MergeableAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same key, or null where there are none.

    Ties in ``order`` are broken arbitrarily and can't be split across ranges, so end it with a unique column.
    """
    return _with_running_aggregates(source, keys, order, asc, totals)


def with_later(
    source: Materialized,
    keys: list[str],
    order: list[str],
    **totals: MergeableAggregate,
) -> DataFrame:
    """Like ``with_earlier``, but aggregate over the following rows."""
    return _with_running_aggregates(source, keys, order, desc, totals)


def forward_asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    left_order: list[str],
    right_order: list[str],
) -> DataFrame:
    """Match each left row to the first right row with the same key at or after its time.

    The match is returned as an ``answer`` struct, which is null if there is none. Each order lists a time column and a
    unique id. Both sides are unioned into one timeline per key, so the cost is linear however many rows share a key.
    """
    right_columns = right_order + [
        column for column in right_df.columns if column not in (key, *right_order)
    ]

    def to_events(
        rows: DataFrame, order: list[str], side: int, payload: Column
    ) -> DataFrame:
        return rows.select(
            *alias_columns(_key=key, _time=order[0], _side=lit(side), _id=order[1]),
            payload,
        )

    timeline_df = to_events(
        left_df, left_order, 0, struct(*left_df.drop(key).columns).alias("_ask")
    ).unionByName(
        to_events(
            right_df.filter(col(key).isNotNull()),
            right_order,
            1,
            struct(*right_columns).alias("_answer"),
        ),
        allowMissingColumns=True,
    )
    matched_df = with_later(
        materialize(timeline_df),
        ["_key"],
        ["_time", "_side", "_id"],
        answer=min_of(col("_answer")),
    )
    return matched_df.filter(col("_side") == 0).select(
        col("_key").alias(key), "_ask.*", "answer"
    )


def _with_running_aggregates(
    source: Materialized,
    keys: list[str],
    order: list[str],
    direction: Callable,
    totals: dict[str, MergeableAggregate],
) -> DataFrame:
    def apply_window(
        rows: DataFrame, partition_by: list[str], order_by: list[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns(
            {
                name: agg.aggregate(name).over(preceding_rows)
                for name, agg in totals.items()
            }
        )

    input_columns = {name: agg.value for name, agg in totals.items()}
    split_df = split_hot_keys(source, keys, order)
    if split_df is None:
        return apply_window(source.rows.withColumns(input_columns), keys, order)

    rows = split_df.withColumns(input_columns)
    range_keys = ["_hot_key", "_piece"]
    partial_aggs = (agg.aggregate(name).alias(name) for name, agg in totals.items())
    carryover_df = apply_window(
        rows.dropna(subset="_hot_key").groupBy(*range_keys).agg(*partial_aggs),
        ["_hot_key"],
        ["_piece"],
    )
    # Safe to broadcast: there are at most MAX_RANGES bounds, and a hot key has one more range than it has bounds.
    carryover_df = broadcast(
        carryover_df.select(*range_keys, struct(*totals).alias("_carried"))
    )
    return (
        apply_window(rows, [*keys, "_piece"], order)
        .join(carryover_df, range_keys, "left")
        .withColumns(
            {
                name: agg.combine(col(name), col("_carried")[name])
                for name, agg in totals.items()
            }
        )
        .select(*source.rows.columns, *totals)
    )


def split_hot_keys(
    source: Materialized, keys: list[str], order: list[str]
) -> DataFrame | None:
    """Tag the rows of hot keys with ``_hot_key`` and a range index ``_piece`` that increases with ``order``.

    Return None if there are no hot keys.
    """
    num_ranges = min(
        source.count // PIECE_ROWS,
        _RANGES_PER_TASK * shuffle_tasks(source.rows.sparkSession),
        MAX_RANGES,
    )
    if num_ranges < MIN_PIECES:
        return None

    key = struct(lit(0), *keys)
    bounds = _sample_range_bounds(
        source, struct(xxhash64(key).alias("_hash"), *order), num_ranges
    )
    num_bounds = bounds.measures["cut_count"]
    if not num_bounds:
        return None

    hot_hashes = bounds.rows.select(
        explode(array_distinct("cuts._hash")).alias("_hash")
    )
    rows = source.rows.join(
        broadcast(hot_hashes), xxhash64(key) == col("_hash"), "left"
    )
    range_columns = {
        "_hot_key": key,
        "_place": struct("_hash", *order),
        "_piece": lit(0),
    }
    rows = rows.withColumns(
        {
            name: when(isnotnull("_hash"), column)
            for name, column in range_columns.items()
        }
    )
    for stride in (_FAN_OUT**2, _FAN_OUT, 1):
        if stride <= num_bounds:
            rows = _refine_range(rows, bounds.rows, stride)
    return rows


def _sample_range_bounds(
    source: Materialized, place: Column, pieces: int
) -> Materialized:
    """Return one row whose ``cuts`` array holds at most MAX_RANGES range bounds.

    The bounds are evenly spaced values from a sample of the sort key ``place``, kept only for keys with more than one.
    """

    def filter_hot_key_bounds(candidates: Column) -> Column:
        return F.filter(
            candidates,
            lambda bound, i: bound["_hash"].isin(
                *(get(candidates, i + offset)["_hash"] for offset in (-1, 1))
            ),
        )

    sample_df = source.rows.sample(
        min(1.0, pieces * _SAMPLES_PER_RANGE / source.count), seed=0
    )
    candidate_bounds = F.filter(
        sort_array(collect_list(place)), lambda _, i: i % _SAMPLES_PER_RANGE == 0
    )
    bounds = let(F.slice(candidate_bounds, 1, MAX_RANGES), filter_hot_key_bounds)
    return materialize(
        sample_df.agg(bounds.alias("cuts")), cut_count=F.max(array_size("cuts"))
    )


def _refine_range(rows: DataFrame, bounds_df: DataFrame, stride: int) -> DataFrame:
    """Advance ``_piece`` to whichever of the next _FAN_OUT groups of ``stride`` ranges contains the row."""
    start_index = col("_first")
    sort_key = col("_place")
    ranges_df = bounds_df.withColumn(
        "_first", explode(sequence(lit(0), array_size("cuts"), lit(stride)))
    ).select(
        start_index,
        *alias_columns(
            _from=get("cuts", start_index - 1),
            _until=get("cuts", start_index + stride - 1),
        ),
    )
    is_subrange = col("_piece") == start_index - start_index % (stride * _FAN_OUT)
    in_bounds = (isnull("_from") | (col("_from") <= sort_key)) & (
        isnull("_until") | (sort_key < col("_until"))
    )
    return (
        rows.join(broadcast(ranges_df), is_subrange & in_bounds, "left")
        .withColumn("_piece", start_index)
        .drop(*ranges_df.columns)
    )
