"""Text helpers. Whitespace always means Unicode whitespace, since pages contain many no-break and thin spaces."""

import json
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
    try_element_at,
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def words(text: Column) -> Column:
    """Split the text on whitespace into an array of words."""
    return regexp_extract_all(text, lit(r"(?U)\S+"), 0)


def squash(text: Column) -> Column:
    """Normalize text for comparison by lowercasing it and removing all whitespace; null if the result is empty."""
    return nullif(regexp_replace(lower(text), r"(?U)\s+", ""), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. This is enough for ASCII vocabulary lookups and avoids loading Unicode case tables."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digits_as_int(text: Column) -> Column:
    """All ASCII digits as one number, so '€ 425.000 k.k.' gives 425000; null without digits or beyond int range."""
    return regexp_replace(text, "[^0-9]+", "").try_cast("int")


def vocabulary_position(vocabulary: tuple[str, ...], word: Column) -> Column:
    """Return the word's 1-based position in a lowercase ASCII vocabulary, ignoring case; null if not found."""
    lookup = {
        variant: i
        for i, entry in enumerate(vocabulary, 1)
        for variant in (entry, entry.capitalize())
    }
    positions = from_json(lit(json.dumps(lookup)), "map<string, int>")
    return coalesce(
        try_element_at(positions, word), try_element_at(positions, ascii_lower(word))
    )
