"""Encoding and decoding of queue payloads: JSON objects without a fixed schema."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_from_entries,
    struct,
    to_json,
    transform,
    when,
)

from gevel.functions.columns import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = secrets.token_hex(16)


def decode_object(text: Column, *members: str) -> Column:
    """Parse a JSON object as a map, or as a struct of ``members``; null unless the text is one strictly valid object.

    Spark stops parsing once the top-level value closes. To detect trailing content, the text is parsed as the first
    element of an array whose second element must be a random sentinel that no payload can predict. Anything else after
    the object then makes the payload invalid.
    """
    schema = (
        f"struct<{', '.join(f'`{name}`: string' for name in members)}>"
        if members
        else "map<string, string>"
    )
    sentinel_key = members[0] if members else "end"
    wrapped = concat(lit("["), text, lit(f',{{"{sentinel_key}":"{_END_SENTINEL}"}}]'))
    elements = from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    return get(
        F.filter(
            array(elements),
            lambda parsed: get(parsed, 1)[sentinel_key] == _END_SENTINEL,
        ),
        0,
    )[0]


def encode_json_object(**members: Column) -> Column:
    """Serialize the given fields as a JSON object, including null values."""
    return to_json(
        struct(*(value.alias(name) for name, value in members.items())),
        {"ignoreNullFields": "false"},
    )


def last_value_per_label(pairs: Column) -> Column:
    """Build a map from an array of (label, value) pairs, keeping the last value per label and skipping null labels."""

    def deduplicate(entries: Column) -> Column:
        labels = array_distinct(entries["label"])
        latest = transform(
            labels,
            lambda label: element_at(
                F.filter(entries, lambda p: p["label"] == label), -1
            ),
        )
        return when(array_size(labels) == array_size(entries), entries).otherwise(
            latest
        )

    return map_from_entries(
        let(F.filter(pairs, lambda pair: pair["label"].isNotNull()), deduplicate)
    )
