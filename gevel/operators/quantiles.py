"""Exact quantiles for groups of any size."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    log1p,
    percentile,
    signum,
    when,
)

from gevel.functions.columns import alias_columns
from gevel.operators.evaluation import materialize
from gevel.operators.joins import broadcast_if_small, is_broadcastable, prefilter
from gevel.operators.ordered import sum_of, with_earlier

# Each histogram bucket is about 3 percent wider than the previous one, which bounds the bucket count for any input.
_BUCKETS_PER_LOG_UNIT = 32


def exact_quantiles(
    rows: DataFrame, keys: list[str], value: Column, **fractions: float
) -> DataFrame:
    """Return the non-null count (``values``) and the named quantiles for each non-null key, using linear interpolation.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory, so it is used only when the total
    count is small. Otherwise a histogram identifies the buckets that contain the target ranks, and only the values in
    those buckets are shuffled and ranked. The input is scanned twice.
    """
    values_df = rows.select(*keys, value.cast("double").alias("_value")).dropna()
    log_scale = signum("_value") * log1p(F.abs("_value"))
    bucketed_df = values_df.withColumn(
        "_bucket", floor(log_scale * _BUCKETS_PER_LOG_UNIT)
    )
    bucket_keys = [*keys, "_bucket"]
    histogram = materialize(
        bucketed_df.groupBy(*bucket_keys).count(), values=F.sum("count")
    )
    if is_broadcastable(histogram.measures["values"] or 0):
        quantiles = {
            name: percentile("_value", fraction) for name, fraction in fractions.items()
        }
        return values_df.groupBy(*keys).agg(
            *alias_columns(values=count("*"), **quantiles)
        )

    key_window = Window.partitionBy(*keys)
    frequency = col("count")
    rank_offset = col("_below")
    cumulative_df = histogram.rows.withColumns(
        {
            "values": F.sum(frequency).over(key_window),
            "_below": F.sum(frequency).over(key_window.orderBy("_bucket")) - frequency,
        }
    )
    contains_rank = reduce(
        or_,
        (
            _quantile_position(fraction).between(
                rank_offset - 1, rank_offset + frequency
            )
            for fraction in fractions.values()
        ),
    )
    target_buckets = materialize(cumulative_df.filter(contains_rank).drop("count"))
    counts_df = (
        prefilter(
            bucketed_df, target_buckets.rows.select(*bucket_keys), target_buckets.count
        )
        .groupBy(*bucket_keys, "_value")
        .count()
    )
    distinct_values = materialize(
        counts_df.join(
            broadcast_if_small(target_buckets.rows, target_buckets.count), bucket_keys
        )
    )
    return (
        with_earlier(
            distinct_values, bucket_keys, ["_value"], _within=sum_of(frequency)
        )
        .withColumn("_below", rank_offset + coalesce("_within", lit(0)))
        .groupBy(*keys, "values")
        .agg(
            *(
                _interpolate(_quantile_position(fraction)).alias(name)
                for name, fraction in fractions.items()
            )
        )
    )


def _quantile_position(fraction: float) -> Column:
    return (col("values") - 1) * fraction


def _interpolate(position: Column) -> Column:
    low_rank = floor(position)
    high_rank = ceil(position)
    low_value, high_value = (
        F.max(when(col("_below") <= rank, col("_value")))
        for rank in (low_rank, high_rank)
    )
    return when(low_value == high_value, low_value).otherwise(
        (high_rank - position) * low_value + (position - low_rank) * high_value
    )
