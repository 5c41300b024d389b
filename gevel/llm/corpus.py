"""Table definitions for a text corpus, and helpers for filtering its rows by per-document decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
)

from gevel.operators.bloom import split_by_bloom_filter
from gevel.operators.evaluation import materialize
from gevel.operators.joins import broadcast_if_small
from gevel.sources.tables import Table

DOCUMENTS = Table.declare(
    "documents",
    doc_id="bigint",
    text="string",
    lang="string",
    source="string",
    n_chars="bigint",
)
LABELS = Table.declare("labels", doc_id="bigint", quality="int", toxic="int")
BENCHMARK = Table.declare("benchmark", item_id="bigint", text="string")
PAGES = Table.declare("pages", page_id="bigint", url="string", html="string")

# Spark's minimum file split size is _SPLIT_BYTES, but _TASK_BYTES of text is already enough work to justify a task.
_SPLIT_BYTES = 4 << 20
_TASK_BYTES = 256 << 10


def text_or_empty(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters, keeping the column name."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def split_words(column: str = "text") -> Column:
    """Tokenize text into lowercase alphanumeric words. Runs longer than 32 characters are split into several words."""
    return regexp_extract_all(
        lower(text_or_empty(column)), lit(r"[\p{L}\p{M}\p{N}]{1,32}+"), 0
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a table that is too small to give every core a file split. Larger tables are not shuffled."""
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(min(cores, size_bytes // _TASK_BYTES))
        if 2 * _TASK_BYTES <= size_bytes < cores * _SPLIT_BYTES
        else rows
    )


def with_ids(documents: DataFrame, ids: DataFrame, at_most: int) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``, using a null-safe semi join. ``at_most`` bounds the id count.

    A small id set is broadcast. For a larger one, a Bloom filter is applied first, so only the documents that pass it
    are shuffled.
    """
    candidates_df, _ = split_by_bloom_filter(documents, ids.select("doc_id"), at_most)
    return _join_on_ids(candidates_df, ids, at_most, "left_semi")


def without_ids(documents: DataFrame, ids: DataFrame, at_most: int) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``; the anti-join counterpart of ``with_ids``."""
    candidates_df, unmatched_df = split_by_bloom_filter(
        documents, ids.select("doc_id"), at_most
    )
    return _join_on_ids(candidates_df, ids, at_most, "left_anti").union(unmatched_df)


def _join_on_ids(
    documents: DataFrame, ids: DataFrame, at_most: int, how: str
) -> DataFrame:
    lookup_df = broadcast_if_small(
        ids.select(col("doc_id").alias("listed_id")), at_most
    )
    return documents.join(
        lookup_df, documents["doc_id"].eqNullSafe(lookup_df["listed_id"]), how
    )


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents that deduplication flagged as ``kept``, with all their columns.

    ``decisions`` has one row per document row. Rows that share an id are retained if any of them is kept, then
    deduplicated on id and text.
    """
    per_id_df = decisions.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    flagged_ids = materialize(
        per_id_df.filter("NOT kept OR rows > 1"), repeated=count_if("kept")
    )
    unique_df = without_ids(documents, flagged_ids.rows, flagged_ids.count)
    if not flagged_ids.measures["repeated"]:
        return unique_df
    duplicate_id_df = with_ids(
        documents, flagged_ids.rows.filter("kept"), flagged_ids.measures["repeated"]
    )
    return unique_df.union(duplicate_id_df.dropDuplicates(["doc_id", "text"]))
