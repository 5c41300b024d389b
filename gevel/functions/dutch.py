"""Parsers for the Dutch-language fields on a listing page."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    concat,
    get,
    lit,
    lpad,
    make_date,
    nullif,
    regexp_extract,
    regexp_substr,
    when,
)

from gevel.functions.text import vocabulary_position, words

# Dutch month names in calendar order.
MONTHS = (
    "januari",
    "februari",
    "maart",
    "april",
    "mei",
    "juni",
    "juli",
    "augustus",
    "september",
    "oktober",
    "november",
    "december",
)

_POSITIVE_INT_PATTERN = r"\+?0*+([1-9][0-9]{0,3})"
_DATE_PATTERN = (
    rf"(?U)\A\s*{_POSITIVE_INT_PATTERN}\s+(\S+)\s+{_POSITIVE_INT_PATTERN}\s*\z"
)
_YEAR_PATTERN = rf"(?U)\A\s*{_POSITIVE_INT_PATTERN}\s*\z"


def written_date(text: Column) -> Column:
    """Parse a date like '6 april 2022' (day, full month name, year); null for other formats or invalid dates."""
    day, month, year = (
        regexp_extract(text, _DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month_number = vocabulary_position(MONTHS, month).cast("string")
    return concat(lpad(year, 4, "0"), lit("-"), month_number, lit("-"), day).try_cast(
        "date"
    )


def new_years_day(text: Column) -> Column:
    """Parse a plain year like '1985' as 1 January of that year; null for values like 'Voor 1906' or '1906-1930'."""
    year = nullif(regexp_extract(text, _YEAR_PATTERN, 1), lit("")).cast("int")
    return make_date(year, lit(1), lit(1))


def room_digits(text: Column) -> Column:
    """The '5' in '5 kamers (3 slaapkamers)'. It stays text, so that a missing count differs from an oversized one."""
    return regexp_substr(text, lit(r"(?U)(?<![0-9])[0-9]++(?=\s+kamer)"))


def bedroom_digits(text: Column) -> Column:
    """The '3' in '5 kamers (3 slaapkamers)', as text."""
    return regexp_substr(text, lit(r"(?U)(?<=\()[0-9]++(?=\s+slaapkamers?\))"))


def postcode(address_line: Column) -> Column:
    """The '1591 JR' in '1591 JR Den Haag'; null for a line of under three words."""
    parts = words(address_line)
    return when(array_size(parts) >= 3, array_join(F.slice(parts, 1, 2), " "))


def city(address_line: Column) -> Column:
    """The 'Den' in '1591 JR Den Haag': stored rows and reports know a place by its first word."""
    return get(words(address_line), 2)
