"""Content-defined chunking of an array of lines or sentences, in built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from gevel.functions.columns import let, alias_columns


def chunk_spans(units: Column, period: int, longest: int) -> Column:
    """Cut a non-empty array of texts into consecutive spans, each a ``start`` (from 0) and a ``size``.

    A hash rolls over the hashes of the last two units and marks one unit in ``period``. A span ends at a marked unit
    that follows an unmarked one, or else after ``longest`` units. Cuts thus depend on three neighboring units only, and
    a passage is cut at the same places wherever it stands.
    """
    marks = let(
        transform(units, lambda unit: xxhash64(unit)),
        lambda hashes: _boundary_flags(hashes, period),
    )
    return let(let(marks, _span_ends), lambda ends: _build_spans(ends, longest))


def span_text(units: Column, span: Column, separator: str) -> Column:
    """The text of one of the ``chunk_spans``."""
    return concat_ws(separator, F.slice(units, span["start"] + 1, span["size"]))


def overlapping_spans(lines: Column, long_words: int) -> Column:
    """A span from every non-blank line to the next one, and one for each line of at least ``long_words`` words.

    A span depends on its own lines only, so wherever a run of two or more non-blank lines stands, the same spans cover
    it from its first line to its last. White space separates words; over 32 characters without any count as several.
    """

    def where(pattern: str) -> Column:
        return array_compact(
            transform(lines, lambda line, at: when(line.rlike(pattern), at))
        )

    def span(first: Column, last: Column) -> Column:
        return struct(*alias_columns(start=first, size=last - first + 1))

    def pairs(filled: Column) -> Column:
        but_first = F.filter(filled, lambda _, number: number > 0)
        return transform(
            but_first, lambda last, number: span(get(filled, number), last)
        )

    long_lines = where(rf"^(?:\s*+\S{{1,32}}+){{{long_words}}}")
    return concat(
        let(where(r"\S"), pairs), transform(long_lines, lambda at: span(at, at))
    )


def _boundary_flags(hashes: Column, period: int) -> Column:
    def rolled(latest: Column, place: Column) -> Column:
        return latest.bitwiseXOR(shiftrightunsigned(get(hashes, place - 1), 1))

    return transform(
        hashes, lambda latest, place: pmod(rolled(latest, place), period).eqNullSafe(0)
    )


def _span_ends(marks: Column) -> Column:
    def is_end(end: Column) -> Column:
        return (end == size(marks)) | (get(marks, end - 1) & ~get(marks, end - 2))

    return F.filter(sequence(lit(1), size(marks)), is_end)


def _build_spans(ends: Column, longest: int) -> Column:
    def up_to(end: Column, place: Column) -> Column:
        starts = sequence(coalesce(get(ends, place - 1), lit(0)), end - 1, lit(longest))
        return transform(
            starts,
            lambda at: struct(
                *alias_columns(start=at, size=least(end - at, lit(longest)))
            ),
        )

    return flatten(transform(ends, up_to))
