"""Import and export listings as relational database dumps, in CSV or PostgreSQL's COPY text format.

Both formats use the column order of the listings table, with the sell duration as an interval such as '29 days'. CSV
values may contain line breaks, so each file is read by a single task. COPY text is splittable and is read in parallel.
"""

from functools import reduce
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from gevel.sources.files import Folder
from gevel.sources.tables import LISTINGS

# COPY escape sequences for null, backslash and control characters.
_NULL_MARKER = r"\N"
_BACKSLASH = r"\\"
_ESCAPES = {
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
    "\v": r"\v",
}

# Standard CSV: quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_dump(listings: DataFrame, location: str) -> str:
    """Write the listings as CSV files with headers. Nulls are empty fields and empty strings are quoted.

    The dump is published atomically as the next numbered directory under ``location``, superseding earlier dumps
    without modifying them. Returns the path of the new dump.
    """
    dump_dir = Folder(listings.sparkSession, location)
    with dump_dir.draft() as staging_dir:
        _cast_to_strings(listings).write.options(**_CSV_OPTIONS).csv(
            dump_dir / f"{staging_dir}/{LISTINGS.name}"
        )
        names = (f"{version:08d}" for version in count(_count_dumps(dump_dir) + 1))
        return (
            dump_dir
            / f"{next(name for name in names if dump_dir.claim(staging_dir, name))}/{LISTINGS.name}"
        )


def read_csv_dump(spark: SparkSession, location: str) -> DataFrame:
    """Read typed listings from the latest dump at a location, or from plain CSV files. Malformed values fail the job."""
    dump_dir = Folder(spark, location)
    path = (
        dump_dir / f"{latest:08d}/{LISTINGS.name}"
        if (latest := _count_dumps(dump_dir))
        else location
    )
    # Spark also reads a quoted empty string as null, unless nullValue is a sentinel that never occurs in the data.
    read_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "multiLine": True,
        "nullValue": uuid4().hex,
    }
    schema = ", ".join(f"{name} string" for name in LISTINGS.columns)
    return _cast_to_schema(
        spark.read.schema(schema).options(**_CSV_OPTIONS, **read_options).csv(path)
    )


def _count_dumps(dump_dir: Folder) -> int:
    return next(
        version for version in count() if not dump_dir.has(f"{version + 1:08d}")
    )


def read_copy_text(spark: SparkSession, location: str) -> DataFrame:
    """Read typed listings from COPY text, dropping any leading serial id. Malformed lines fail the job."""
    num_cols = len(LISTINGS.columns)
    cells = split("value", "\t")
    error = raise_error(concat(lit("not a row of the listings table: "), "value"))
    data_cells = when(
        array_size(cells).between(num_cols, num_cols + 1),
        F.slice(cells, -num_cols, num_cols),
    ).otherwise(error)
    lines_df = spark.read.text(location).select(
        transform(data_cells, _unescape).alias("cells")
    )
    return _cast_to_schema(
        lines_df.select(
            *(col("cells")[i].alias(name) for i, name in enumerate(LISTINGS.columns))
        )
    )


def write_copy_text(listings: DataFrame, location: str) -> str:
    """Write the listings to a new directory for ``COPY listings (<its 18 columns>) FROM``, and return its path."""
    cells = transform(array(*LISTINGS.columns), _escape)
    _cast_to_strings(listings).select(array_join(cells, "\t", _NULL_MARKER)).write.text(
        location
    )
    return location


def _cast_to_strings(listings: DataFrame) -> DataFrame:
    formatted_df = listings.withColumn(
        "sell_duration_days", concat("sell_duration_days", lit(" days"))
    )
    return formatted_df.select(*(col(name).cast("string") for name in LISTINGS.columns))


def _cast_to_schema(raw_df: DataFrame) -> DataFrame:
    def cast_column(name: str, dtype: str) -> Column:
        value = (
            _interval_to_days(col(name)) if name == "sell_duration_days" else col(name)
        ).try_cast(dtype)
        cast_error = raise_error(concat(lit(f"unreadable {name}: "), name))
        return when(isnotnull(name), coalesce(value, cast_error)).alias(name)

    return raw_df.select(*(cast_column(name, dtype) for name, dtype in LISTINGS.fields))


def _escape(text: Column) -> Column:
    replacements = [("\\", _BACKSLASH), *_ESCAPES.items()]
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), replacements, text
    )


def _unescape(cell: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        return reduce(
            lambda acc, pair: replace(acc, lit(pair[1]), lit(pair[0])),
            _ESCAPES.items(),
            segment,
        )

    # Split on escaped backslashes first, so that the letter after one is not parsed as a control character.
    unescaped = array_join(
        transform(split(cell, _BACKSLASH * 2), unescape_segment), "\\"
    )
    return when(~cell.contains("\\"), cell).when(cell != _NULL_MARKER, unescaped)


def _interval_to_days(interval: Column) -> Column:
    return when(interval == "00:00:00", "0").otherwise(
        regexp_replace(interval, r" days?\z", "")
    )
