"""Home attributes derived from the listing columns, shared by several reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    lit,
    regexp_substr,
    substring_index,
    try_divide,
)

from gevel.functions.text import vocabulary_position, squash, strip

# Energy classes shown in reports, most efficient first.
ENERGY_CLASSES = ("a++++", "a+++", "a++", "a+", "a", "b", "c", "d", "e", "f", "g")


def energy_rank() -> Column:
    """Return the 1-based position of the listing's energy label in ``ENERGY_CLASSES``; null for any other label."""
    return vocabulary_position(ENERGY_CLASSES, col("energy_label"))


def energy_class_from_rank(rank: Column) -> Column:
    """Return the energy class for a 1-based rank."""
    return element_at(lit(list(ENERGY_CLASSES)), rank)


def home_type() -> Column:
    """The kind of home without its details: 'Eengezinswoning, tussenwoning' gives 'Eengezinswoning'."""
    return strip(substring_index(substring_index("listing_type", "(", 1), ",", 1))


def has_unit_price() -> Column:
    """Check that asking price and surface area are both positive."""
    return (col("last_asking_price") > 0) & (col("surface_area") > 0)


def unit_price() -> Column:
    """Compute the asking price in euros per square metre."""
    return try_divide("last_asking_price", "surface_area")


def address_key() -> Column:
    """Build a key from postcode and street address, ignoring case and whitespace; null if either part is blank."""
    return concat(squash(col("postcode")), lit(" "), squash(col("title")))


def postcode_area() -> Column:
    """Extract the postcode's four-digit prefix; null if it has none."""
    return regexp_substr("postcode", lit(r"\A[0-9]{4}"))
