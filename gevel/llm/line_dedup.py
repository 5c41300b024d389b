"""Line-level deduplication with overlapping content-defined chunks, using only built-in Spark functions.

Chunks are first counted by hash. Only those with a duplicate hash are extracted again and compared byte for byte. The
comparison uses map-side aggregation, so even a passage found in a third of all documents shuffles one row per task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gevel.functions.columns import let, alias_columns
from gevel.llm.chunking import overlapping_spans
from gevel.llm.corpus import DOCUMENTS, repartition_if_small, text_or_empty
from gevel.operators.bloom import split_by_bloom_filter
from gevel.operators.evaluation import Materialized, materialize_as_table
from gevel.operators.joins import broadcast_if_small, lookup_join

LONG_LINE_WORDS = 50

# For size estimates: this many spans in a document's array take as much space as one narrow row.
_SPANS_PER_ROW = 4


def remove_repeated_chunks(documents: DataFrame, keep_first: bool = True) -> DataFrame:
    """Remove duplicate passages in full, both within and across documents.

    A passage is a run of two or more non-blank lines, including any blank lines between them, or a single line of at
    least 50 words. A shorter line repeated on its own, such as a heading, doesn't count. Lines are split on line feeds.

    With ``keep_first``, a line is removed only as part of a passage that also occurs earlier, ordered by ``doc_id`` and
    line number, so the first occurrence of every line is kept.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` before removal, ``removed_lines`` and the ``removed`` line
    spans for each row. Null text stays null and, like empty text, counts as one blank line. Rows with the same ID and
    text are treated as one document and get the same result; null IDs sort first. Texts may have any length; empty
    input produces empty output.
    """
    document_key = struct("doc_id", xxhash64("text").alias("version"))
    texts = repartition_if_small(documents).select(
        "doc_id", "text", document_key.alias("document")
    )
    candidate_spans = _find_candidate_spans(texts)
    candidate_texts, _ = _join_spans(texts, candidate_spans, "inner")

    chunks = candidate_texts.select(
        "document", inline(let(_split_lines(), _extract_chunks))
    )
    location = struct("document", "span")
    chunk_groups = chunks.groupBy("chunk").agg(
        *alias_columns(first=F.min(location), last=F.max(location))
    )
    retained_locations = (
        chunk_groups if keep_first else chunk_groups.filter("first = last")
    ).select("first.*")
    candidate_locations = candidate_spans.rows.select(
        "document", explode("spans").alias("span")
    )
    duplicate_spans = _collect_spans_per_document(
        candidate_locations.join(retained_locations, ["document", "span"], "left_anti")
    )
    joined_texts, unaffected_texts = _join_spans(
        texts,
        _counted(duplicate_spans.withColumn("spans", _merge_spans(col("spans")))),
        "left",
    )

    removed_spans = coalesce("spans", array())
    return joined_texts.unionByName(unaffected_texts, allowMissingColumns=True).select(
        "doc_id",
        *alias_columns(
            text=when(isnull("spans"), col("text")).otherwise(
                let(_split_lines(), _remove_spans)
            ),
            n_lines=size(_split_lines()).cast("long"),
            removed_lines=aggregate(
                removed_spans, lit(0).cast("long"), lambda acc, span: acc + span["size"]
            ),
            removed=removed_spans,
        ),
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash(chunk: Column) -> Column:
    return xxhash64(chunk)


def _chunk_text(lines: Column, span: Column) -> Column:
    # Avoid F.slice, which would copy all of the document's lines for each chunk.
    line_indices = sequence(span["start"], _end(span) - 1)
    return concat_ws("\n", transform(line_indices, lambda i: get(lines, i)))


def _end(span: Column) -> Column:
    return span["start"] + span["size"]


def _find_candidate_spans(texts: DataFrame) -> Materialized:
    """Find chunks whose hash occurs more than once, and return their ``spans`` grouped by ``document``."""

    def hash_chunks(lines: Column) -> Column:
        spans = overlapping_spans(lines, LONG_LINE_WORDS)
        return transform(
            spans,
            lambda span: struct(
                *alias_columns(span=span, hash=_hash(_chunk_text(lines, span)))
            ),
        )

    chunk_hashes = materialize_as_table(
        texts.select("document", inline(let(_split_lines(), hash_chunks)))
    ).rows
    duplicate_hashes = (
        chunk_hashes.groupBy("hash").count().filter("count > 1").select("hash")
    )
    return _counted(
        _collect_spans_per_document(
            lookup_join(chunk_hashes, duplicate_hashes, ["hash"])
        )
    )


def _collect_spans_per_document(locations: DataFrame) -> DataFrame:
    return locations.groupBy("document").agg(
        sort_array(collect_set("span")).alias("spans")
    )


def _counted(document_spans: DataFrame) -> Materialized:
    return materialize_as_table(document_spans, spans=F.sum(size("spans")))


def _join_spans(
    texts: DataFrame, document_spans: Materialized, how: str
) -> tuple[DataFrame, DataFrame]:
    """Split texts by Bloom filter, returning possible matches joined to their ``spans``, and definite non-matches."""
    estimated_rows = max(
        document_spans.count, (document_spans.measures["spans"] or 0) // _SPANS_PER_ROW
    )
    possible_matches, non_matches = split_by_bloom_filter(
        texts, document_spans.rows.select("document.doc_id"), estimated_rows
    )
    return (
        possible_matches.join(
            broadcast_if_small(document_spans.rows, estimated_rows), "document", how
        ),
        non_matches,
    )


def _extract_chunks(lines: Column) -> Column:
    return transform(
        "spans",
        lambda span: struct(*alias_columns(span=span, chunk=_chunk_text(lines, span))),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted, with non-decreasing end positions."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (_end(get(spans, i - 1)) < span["start"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1)
        | (_end(span) < get(spans, i + 1)["start"]),
    )

    def merge(first: Column, last: Column) -> Column:
        return struct(
            *alias_columns(start=first["start"], size=_end(last) - first["start"])
        )

    return zip_with(first_spans, last_spans, merge)


def _remove_spans(lines: Column) -> Column:
    """Drop the lines covered by the sorted ``spans`` and join the rest into one string."""

    def gap_before_span(span_index: Column) -> Column:
        start = coalesce(_end(get("spans", span_index - 1)), lit(0))
        return F.slice(
            lines,
            start + 1,
            coalesce(get("spans", span_index)["start"], size(lines)) - start,
        )

    return concat_ws(
        "\n", flatten(transform(sequence(lit(0), size("spans")), gap_before_span))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus and remove duplicate passages, keeping the first occurrence of each."""
    return remove_repeated_chunks(DOCUMENTS.load(spark, data_dir))
