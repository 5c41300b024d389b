"""Benchmark decontamination with spaced seeds, using only built-in Spark functions.

A *seed* is a hash of the words at the 1 positions of a mask, so substituting a word at a 0 position doesn't change it
(Ma, Tromp and Li, 2002). Benchmark seeds are joined to the seeds at every position of every document, and each hit is
verified by comparing the surrounding words. Benchmark seeds are broadcast in blocks of bounded size, so the corpus is
never shuffled.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from gevel.functions.columns import let, alias_columns
from gevel.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    repartition_if_small,
    without_ids,
    split_words,
)
from gevel.operators.evaluation import Materialized, materialize_as_table
from gevel.operators.joins import broadcast_or_salted_join, broadcast_if_small

# An overlap requires EQUAL_WORDS matches within WINDOW_WORDS aligned words. Wherever the four mismatches fall, at least
# one mask avoids them all, so seeding has no false negatives.
EQUAL_WORDS, WINDOW_WORDS = 13, 17
SEED_MASKS = ("11101101", "11110001001", "10000011111", "1010001010011")
_MIN_MASK_LENGTH = min(map(len, SEED_MASKS))


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, block_words: int = 1_000_000
) -> Materialized:
    """Find spans where 13 of 17 consecutive document words match a benchmark item, ignoring case and punctuation.

    An item shorter than 13 words must match in full, anywhere in the document, so an item that is just a common word or
    phrase matches every document containing it. Returns ``doc_id``, ``item_id`` and the document word offsets ``start``
    (inclusive) and ``end`` (exclusive) for each alignment. The corpus is scanned once per ``block_words`` benchmark
    words, and each block is broadcast at about 250 bytes per word.

    Null and empty texts never match. IDs may be null, and duplicate rows count once. Texts may have any length, and
    either table may be empty.
    """
    tokenized_items = benchmark.select(
        "item_id", split_words().alias("words")
    ).distinct()
    word_count = size("words")
    metrics = {
        "words": F.sum(word_count + 1),
        "short": collect_set(
            when(word_count.between(1, _MIN_MASK_LENGTH - 1), word_count)
        ),
    }
    items = materialize_as_table(
        tokenized_items.withColumn("passage", xxhash64("words")), **metrics
    )
    total_words = items.measures["words"] or 0
    num_blocks = total_words // block_words + 1

    # Items shorter than every mask get one seed over all their words. Only seed documents for the lengths that occur.
    exact_masks = ["1" * length for length in sorted(items.measures["short"] or ())]
    short_item_seeds = (
        _explode_seeds(items.rows.filter(word_count == len(mask)), [mask])
        for mask in exact_masks
    )
    seeded_items = reduce(
        DataFrame.union, short_item_seeds, _explode_seeds(items.rows, SEED_MASKS)
    )
    item_seeds = seeded_items.select(
        "seed", "passage", col("place").alias("item_place")
    ).distinct()
    corpus_seeds = _explode_seeds(
        repartition_if_small(documents).select("doc_id", split_words().alias("words")),
        [*SEED_MASKS, *exact_masks],
    )

    def find_block_overlaps(block_id: int) -> DataFrame:
        block_seeds = item_seeds.filter(
            pmod(xxhash64("passage", "item_place"), num_blocks) == block_id
        )
        excerpt_start = greatest(col("place") - WINDOW_WORDS, lit(0))
        excerpt_cols = alias_columns(
            origin=excerpt_start,
            excerpt=F.slice("words", excerpt_start + 1, 2 * WINDOW_WORDS),
        )
        shift = (col("place") - col("item_place")).alias("shift")
        hits = corpus_seeds.join(broadcast(block_seeds), "seed").select(
            "doc_id", "passage", shift, *excerpt_cols
        )
        candidates = broadcast_or_salted_join(
            hits, items.rows, total_words, ["passage"]
        )
        return _merge_spans_by_alignment(
            candidates.select(
                "doc_id",
                "item_id",
                "shift",
                inline(let(_matching_positions(), _matching_windows)),
            )
        )

    overlaps = reduce(
        DataFrame.union,
        (
            materialize_as_table(find_block_overlaps(block_id)).rows
            for block_id in range(num_blocks)
        ),
    )
    return materialize_as_table(
        _merge_spans_by_alignment(overlaps).drop("shift").distinct()
    )


def _explode_seeds(texts: DataFrame, masks: Iterable[str]) -> DataFrame:
    """Emit one ``seed`` row per mask and position (``place``) in ``words``; null if the mask runs past the end.

    These rows exist only inside the codegen loop that feeds the join, so their arrays are not copied.
    """
    hashed = texts.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    positions = hashed.withColumn("place", explode(sequence(lit(0), size("hashes"))))

    def compute_seed(mask: str) -> Column:
        selected_hashes = (
            get("hashes", col("place") + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        return when(
            col("place") + len(mask) <= size("hashes"),
            xxhash64(lit(int(mask, 2)), *selected_hashes),
        )

    return positions.withColumn("seed", explode(array(*map(compute_seed, masks))))


def _matching_positions() -> Column:
    def position_if_match(word: Column, offset: Column) -> Column:
        position = col("origin") + offset
        return when(word == get("words", position - col("shift")), position)

    return array_compact(transform("excerpt", position_if_match))


def _matching_windows(equal: Column) -> Column:
    """Return spans of at most ``WINDOW_WORDS`` words that contain enough of the matching positions in ``equal``."""
    last_match_offset = least(size("words"), lit(EQUAL_WORDS)) - 1
    spans = transform(
        equal,
        lambda pos, i: struct(
            *alias_columns(start=pos, end=get(equal, i + last_match_offset) + 1)
        ),
    )
    return F.filter(spans, lambda span: span["end"] - span["start"] <= WINDOW_WORDS)


def _merge_spans_by_alignment(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id", "item_id", "shift").agg(
        *alias_columns(start=F.min("start"), end=F.max("end"))
    )


def flag_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, the matching ``item_ids`` and ``longest_overlap`` for each row.

    Rows with the same ID get the same result. See ``find_overlaps`` for matching rules and edge cases.
    """
    overlaps = find_overlaps(documents, benchmark)
    join_key = struct("doc_id").alias("document")
    agg_cols = alias_columns(
        item_ids=sort_array(collect_set("item_id")),
        longest=F.max(col("end") - col("start")),
    )
    overlap_stats = broadcast_if_small(
        overlaps.rows.groupBy(join_key).agg(*agg_cols), overlaps.count
    )
    result_cols = alias_columns(
        contaminated=isnotnull("longest"),
        item_ids=coalesce("item_ids", array()),
        longest_overlap=coalesce("longest", lit(0)),
    )
    return (
        documents.select("doc_id", join_key)
        .join(overlap_stats, "document", "left")
        .select("doc_id", *result_cols)
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    overlaps = find_overlaps(documents, benchmark)
    return without_ids(documents, overlaps.rows, overlaps.count)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus and report the benchmark items that each document overlaps."""
    return flag_contaminated(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )
