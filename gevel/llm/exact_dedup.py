"""Exact deduplication by chunk signatures, using only built-in Spark functions.

Each text is split into content-defined chunks, and its *signature* is the ordered list of chunk IDs. A chunk ID is a
hash, checked for collisions by comparing the bytes of all chunks that share it, so equal signatures guarantee equal
texts. Chunks are shuffled once, after map-side deduplication. Full documents are never shuffled: aggregations and
joins move only signatures, which are about 1% of the size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from gevel.functions.columns import let, alias_columns
from gevel.llm.chunking import chunk_spans, span_text
from gevel.llm.corpus import (
    DOCUMENTS,
    filter_kept_documents,
    repartition_if_small,
    text_or_empty,
)
from gevel.operators.evaluation import Materialized, materialize, materialize_as_table
from gevel.operators.joins import broadcast_or_salted_join, salted_join

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"
# Chunks consist of sentences (or 512-character segments where there is no period) and average 17 sentences.
_SENTENCE_PATTERN = r"[^.]{0,512}+\.?"
_CHUNK_PERIOD = 16
_MAX_CHUNK_SENTENCES = 128


def find_exact_duplicates(documents: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns ``doc_id``, ``keep_id`` (the group's smallest ID), ``group_size``, ``kept`` and the normalized text's
    ``text_sha256`` for each row. Lowering ``hash_bits`` causes more collisions but doesn't change the result.

    Null text is treated as empty, and all empty texts form one group. Duplicate rows are each counted and returned. A
    row with a null ID is kept only if all IDs in its group are null. Texts may have any length; empty input produces
    empty output.
    """
    normalized_text = regexp_replace(
        text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "
    )
    texts = repartition_if_small(documents).select(
        "doc_id", normalized_text.alias("text")
    )
    chunked = texts.select(
        "doc_id",
        *alias_columns(text_sha256=sha2("text", 256), chunks=_split_chunks(col("text")))
    )
    signatures = materialize_as_table(_build_chunk_signatures(chunked, hash_bits)).rows

    groups = signatures.groupBy("hashes", "variants").agg(
        *alias_columns(keep_id=F.min("doc_id"), group_size=count("*"))
    )
    with_groups = salted_join(
        signatures, groups.filter("group_size > 1"), ["hashes", "variants"], "left"
    )
    keep_id = coalesce("keep_id", "doc_id")
    group_size = coalesce("group_size", lit(1))
    result_cols = alias_columns(
        keep_id=keep_id, group_size=group_size, kept=keep_id.eqNullSafe(col("doc_id"))
    )
    return with_groups.select("doc_id", *result_cols, "text_sha256")


def drop_copies(documents: DataFrame) -> DataFrame:
    """Keep one row per group found by ``find_exact_duplicates``, preserving all columns."""
    return filter_kept_documents(documents, find_exact_duplicates(documents))


def _split_chunks(text: Column) -> Column:
    def build_chunks(sentences: Column) -> Column:
        spans = chunk_spans(sentences, _CHUNK_PERIOD, _MAX_CHUNK_SENTENCES)
        return transform(spans, lambda span: span_text(sentences, span, ""))

    return let(regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0), build_chunks)


def _hash(chunk: Column | str, bits: int) -> Column:
    return shiftrightunsigned(xxhash64(chunk), 64 - bits)


def _build_chunk_signatures(chunked: DataFrame, hash_bits: int) -> DataFrame:
    """Return each row's ordered chunk ``hashes``, plus ``variants`` to disambiguate hash collisions."""
    # posexplode_outer stops Spark from chunking each text a second time to check for an empty array.
    occurrences = chunked.select(
        "doc_id", "text_sha256", posexplode_outer("chunks").alias("place", "chunk")
    )
    distinct_chunk_hashes = (
        occurrences.select("chunk")
        .distinct()
        .select(_hash("chunk", hash_bits).alias("hash"))
    )
    collisions = materialize(
        distinct_chunk_hashes.groupBy("hash").count().filter("count > 1").select("hash")
    )

    hashes = transform("chunks", lambda chunk: _hash(chunk, hash_bits))
    signatures = chunked.select("doc_id", "text_sha256", hashes.alias("hashes"))
    if not collisions.count:
        return signatures.withColumn("variants", lit(""))
    row_key = struct("doc_id", "text_sha256")
    variants = _resolve_hash_collisions(
        occurrences.withColumns({"row": row_key, "hash": _hash("chunk", hash_bits)}),
        collisions,
    )
    return (
        signatures.withColumn("row", row_key)
        .join(variants, "row", "left")
        .drop("row")
        .fillna({"variants": ""})
    )


def _resolve_hash_collisions(
    occurrences: DataFrame, collisions: Materialized
) -> DataFrame:
    """Number the distinct chunks of each colliding hash, and collect those variant numbers for each affected row."""
    colliding_chunks = materialize_as_table(
        broadcast_or_salted_join(
            occurrences, collisions.rows, collisions.count, ["hash"]
        )
    ).rows
    variant_number = row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    chunk_variants = (
        colliding_chunks.select("hash", "chunk")
        .distinct()
        .withColumn("variant", variant_number)
    )
    sorted_variants = sort_array(collect_set(struct("place", "variant")))
    return (
        salted_join(colliding_chunks, chunk_variants, ["hash", "chunk"])
        .groupBy("row")
        .agg(to_json(sorted_variants).alias("variants"))
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus and map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(DOCUMENTS.load(spark, data_dir))
