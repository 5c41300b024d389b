"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, transform, try_divide


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each expression or column to its keyword name."""
    return [
        (col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often the body references it."""
    return transform(array(value), body)[0]


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def exact_mean(column: str) -> Column:
    """Compute the mean of an integer column from its exact sum, so the result doesn't depend on partitioning."""
    return try_divide(F.sum(column), count(column))
