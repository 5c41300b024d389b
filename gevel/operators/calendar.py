"""Gap filling for time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lead, lit, sequence, when


def fill_gaps(
    df: DataFrame, keys: list[str], period: str, until: int | None = None
) -> DataFrame:
    """Add a zero-filled row for each missing integer period between a key's first period and its last, or ``until``.

    The input has one row per key and period, so window size is bounded by the number of periods, not by data volume.
    """
    next_period = lead(period).over(Window.partitionBy(*keys).orderBy(period))
    spans_df = df.withColumn("_last", coalesce(next_period - 1, lit(until), period))
    filled_df = spans_df.withColumn("_period", explode(sequence(period, "_last")))
    is_original_row = col("_period") == col(period)
    measures = (column for column in df.columns if column not in (*keys, period))
    return filled_df.select(
        *keys,
        col("_period").alias(period),
        *(
            when(is_original_row, col(measure)).otherwise(0).alias(measure)
            for measure in measures
        ),
    )
