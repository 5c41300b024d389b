"""Count tokens per field or section by tokenizing each whole document once.

Tokenizing sections separately gives wrong counts, because tokens can cross section boundaries. Instead, token character
spans are range-joined to section intervals. Both are sorted and come from the same row, so this is a merge join inside
the task that scans the document and needs no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    size,
    split,
    struct,
    transform,
    when,
)

from gevel.functions.columns import alias_columns
from gevel.llm.batches import (
    sizes_to_offsets,
    map_batches,
    sizes_to_indices,
    slice_text_batches,
)
from gevel.llm.corpus import DOCUMENTS, repartition_if_small, text_or_empty
from gevel.llm.tokenizing import TokenSpans, encoder_factory

ALLOCATION_RULES = ("most", "first", "last")

_TOKEN_COUNT_SCHEMA = "doc_id long, section int, name string, start long, end long, n_tokens long, n_crossing long, doc_tokens long"


def line_sections(column: str = "text") -> Column:
    """Split a text column into one section per line, keeping each trailing newline."""
    lines = split(text_or_empty(column), r"(?<=\n)(?!\z)")
    return transform(
        lines, lambda line: struct(*alias_columns(name=lit("line"), text=line))
    )


def field_sections(*columns: str, separator: str = "\n") -> Column:
    """Build one section per column. Each separator belongs to the preceding field."""
    *leading, last = map(text_or_empty, columns)
    texts = [*(concat(text, lit(separator)) for text in leading), last]
    return array(
        *(
            struct(*alias_columns(name=lit(name), text=text))
            for name, text in zip(columns, texts)
        )
    )


def attribute_tokens(
    documents: DataFrame,
    sections: Column | None = None,
    rule: str = "most",
    tokenizer: str | None = None,
) -> DataFrame:
    """Count tokens per section, so that the section counts sum exactly to the document's token count.

    ``sections`` is an array of ``name`` and ``text`` structs, by default ``line_sections("text")``; the document is the
    concatenation of their texts. ``rule`` assigns a token that crosses a boundary to the section holding ``most`` of
    its characters (ties go to the earlier section), or to the section holding its ``first`` or ``last`` character.

    Returns one row per section: ``doc_id``, ``section`` (zero-based), ``name``, ``start`` and ``end`` in code points,
    ``n_tokens``, ``n_crossing`` (how many of those cross a boundary) and ``doc_tokens``. Null texts are treated as
    empty, empty sections have no tokens, and a document without sections gets one unnamed empty section. Every row is
    treated as a document, even if its id is null or duplicated. Texts may have any length; empty input gives empty
    output.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")
    create_encoder = encoder_factory(tokenizer)

    def count_tokens(batches):
        encoder = create_encoder()
        for batch in slice_text_batches(batches):
            yield _count_per_section(batch, encoder.spans(batch["text"]), rule)

    sections_col = line_sections() if sections is None else sections
    sections_df = repartition_if_small(documents).select(
        col("doc_id").cast("long"), sections_col.alias("parts")
    )
    has_sections = size("parts") > 0
    texts = transform(
        "parts.text", lambda text: coalesce(make_valid_utf8(text), lit(""))
    )
    normalised_df = sections_df.select(
        "doc_id",
        when(has_sections, col("parts.name"))
        .otherwise(array(lit(None)))
        .alias("names"),
        when(has_sections, texts).otherwise(array(lit(""))).alias("texts"),
    )
    document_columns = alias_columns(
        text=concat_ws("", "texts"), sizes=transform("texts", lambda text: length(text))
    )
    return map_batches(
        normalised_df.select("doc_id", "names", *document_columns),
        count_tokens,
        _TOKEN_COUNT_SCHEMA,
    )


def _count_per_section(
    batch: pa.RecordBatch, tokens: TokenSpans, rule: str
) -> pa.RecordBatch:
    # Use offsets into the concatenated batch, so that a single merge covers all of its documents.
    sections_per_row = pc.list_value_length(batch["sizes"]).to_numpy()
    tokens_per_row = np.diff(tokens.bounds)
    boundaries = sizes_to_offsets(batch["sizes"].flatten().to_numpy())
    doc_starts = boundaries[sizes_to_offsets(sections_per_row)[:-1]]
    shift = np.repeat(doc_starts, tokens_per_row)
    token_sections, crossing_idx = _allocate_tokens(
        tokens.starts + shift, tokens.ends + shift, boundaries, rule
    )

    row_idx, section_idx = sizes_to_indices(sections_per_row)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "section": section_idx.astype(np.int32),
            "name": batch["names"].flatten(),
            "start": boundaries[:-1] - doc_starts[row_idx],
            "end": boundaries[1:] - doc_starts[row_idx],
            "n_tokens": np.bincount(token_sections, minlength=len(row_idx)),
            "n_crossing": np.bincount(
                token_sections[crossing_idx], minlength=len(row_idx)
            ),
            "doc_tokens": tokens_per_row[row_idx],
        }
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section and the indices of the tokens that cross one of the section ``boundaries``."""
    token_sections = np.searchsorted(boundaries[:-1], starts, "right") - 1
    crossing_idx = np.flatnonzero(ends > boundaries[token_sections + 1])
    first_section = token_sections[crossing_idx]
    last_section = np.searchsorted(boundaries, ends[crossing_idx], "left") - 1
    if rule == "last":
        token_sections[crossing_idx] = last_section
    elif rule == "most":
        token_idx, section_offset = sizes_to_indices(last_section - first_section + 1)
        candidates = first_section[token_idx] + section_offset
        overlap = np.minimum(
            ends[crossing_idx][token_idx], boundaries[candidates + 1]
        ) - np.maximum(starts[crossing_idx][token_idx], boundaries[candidates])
        token_sections[crossing_idx] = candidates[
            np.lexsort((candidates, -overlap, token_idx))[section_offset == 0]
        ]
    return token_sections, crossing_idx


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens attributed to each line of each document."""
    return attribute_tokens(DOCUMENTS.load(spark, data_dir))
