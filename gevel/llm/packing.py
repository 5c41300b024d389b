"""Pack documents into training sequences using best-fit decreasing, with lower bounds on the sequence counts.

Packing uses only keys and lengths, which are hash-partitioned into partitions of bounded size. Each partition is packed
by best-fit decreasing and compared with a lower bound from dual-feasible functions (Fekete and Schepers, 2001). A
partition that meets its bound is optimal and final. For the others, the pieces of underfilled sequences are reshuffled
across partitions and repacked, keeping whichever packing uses fewer sequences.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from gevel.functions.columns import alias_columns
from gevel.llm.batches import (
    sizes_to_offsets,
    split_bytes,
    map_batches,
    sizes_to_indices,
    slice_text_batches,
)
from gevel.llm.corpus import DOCUMENTS, repartition_if_small, text_or_empty
from gevel.llm.tokenizing import encoder_factory
from gevel.operators.evaluation import materialize_as_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

_ROUNDING_STEPS = 20
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "key long, length long, sequence_id long, offset long, open boolean, partition long, sequences long, bound long"


@dataclass(frozen=True)
class PackingResult:
    """The packed ``pieces`` and their optimality ``certificates``.

    Certificates give the sequence count (``sequences``) and its lower ``bound`` per round (``turn``) and ``partition``.
    """

    pieces: DataFrame
    certificates: DataFrame


def split_into_pieces(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity``; only the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (the offset into the document's token ids), ``length``, and
    ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only ``end_id``. Every row is treated
    as a document, even if its id is null or duplicated. Texts may have any length; empty input gives empty output.
    """
    create_encoder = encoder_factory(tokenizer)

    def tokenize_and_split(batches):
        encoder = create_encoder()
        for batch in slice_text_batches(batches):
            ids, doc_offsets = encoder.ids(batch["text"])
            doc_lengths = np.diff(doc_offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            row_idx, piece_idx = sizes_to_indices(piece_counts)
            ends = (
                doc_lengths[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            piece_token_ids = split_bytes(
                np.insert(ids, doc_offsets[1:], end_id).astype("<u4"),
                4 * sizes_to_offsets(ends - starts),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": piece_token_ids.cast(pa.binary()),
                }
            )

    return map_batches(
        repartition_if_small(documents).select(
            col("doc_id").cast("long"), text_or_empty()
        ),
        tokenize_and_split,
        _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = 50_000,
    exchanges: int = 2,
) -> PackingResult:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``, based on its ``length`` (1 to ``capacity``).

    Existing ``sequence_id`` and ``offset`` columns are overwritten; all others pass through. Each partition holds about
    ``partition_pieces`` lengths, and partitions that miss their lower bound are reshuffled and repacked up to
    ``exchanges`` times. Ties in length are broken by input order.
    """
    length = col("length").cast("long")
    payload_df = pieces.drop("sequence_id", "offset")
    keyed = materialize_as_table(
        payload_df.select(
            *alias_columns(
                key=monotonically_increasing_id(), length=length, row=struct("*")
            )
        ),
        short=count_if(length < capacity),
        fitting=count_if(length.between(1, capacity)),
    )
    if keyed.measures["fitting"] < keyed.count:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    singletons_df = keyed.rows.select(
        "*", *alias_columns(sequence_id="key", offset=lit(0).cast("long"))
    )
    full_df = singletons_df.filter(length == capacity)
    short_df = singletons_df.filter(length != capacity)
    pending_df = short_df.drop("row")
    pending_count = keyed.measures["short"]
    placement_dfs, certificate_dfs = [], []
    for round_idx in range(exchanges + 1):
        num_partitions = max(1, ceil(pending_count / partition_pieces))
        partitioned_df = pending_df.withColumn(
            "partition", pmod(xxhash64("sequence_id", lit(round_idx)), num_partitions)
        )
        repacked_df = partitioned_df.groupBy("partition").applyInArrow(
            lambda table: _repack(table, capacity), _PLACEMENT_SCHEMA
        )
        placements = materialize_as_table(repacked_df, open=count_if("open"))
        certificate_dfs.append(
            placements.rows.select(
                lit(round_idx).alias("turn"), "partition", "sequences", "bound"
            ).distinct()
        )
        placement_dfs.append(
            placements.rows.filter("NOT open").select(pending_df.columns)
        )
        pending_df = placements.rows.filter("open").select(pending_df.columns)
        pending_count = placements.measures["open"]
        if num_partitions == 1 or not pending_count:
            break

    packed_df = (
        short_df.select("key", "row")
        .join(reduce(DataFrame.union, placement_dfs, pending_df), "key")
        .unionByName(full_df)
    )
    payload_columns = (
        name if name == "length" else col("row")[name].alias(name)
        for name in payload_df.columns
    )
    return PackingResult(
        packed_df.select(*payload_columns, "sequence_id", "offset"),
        reduce(DataFrame.union, certificate_dfs),
    )


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack the pieces of a partition of whole sequences. A sequence's id is the key of its first piece."""
    partition = partition.sort_by([("length", "descending"), ("key", "ascending")])
    keys, lengths, sequence_ids, offsets, partition_ids = (
        column.to_numpy() for column in partition.columns
    )
    bin_ids, new_offsets = best_fit(lengths.tolist(), capacity)
    if new_offsets.count(0) < np.count_nonzero(offsets == 0):
        sequence_ids = keys[bin_ids]
        offsets = np.array(new_offsets)

    sequence_idx = np.unique(sequence_ids, return_inverse=True)[1]
    sequence_lengths = np.bincount(sequence_idx, lengths)
    bound = lower_bound(lengths, capacity)
    return pa.table(
        {
            "key": keys,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "open": (sequence_lengths[sequence_idx] < capacity)
            & (len(sequence_lengths) > bound),
            "partition": partition_ids,
            "sequences": np.full(len(keys), len(sequence_lengths)),
            "bound": np.full(len(keys), bound),
        }
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item, in order, in the bin where it leaves the least free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    bin_ids, offsets = [], []
    for item_idx, length in enumerate(lengths):
        bin_id, free_space = item_idx, capacity
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack these lengths.

    A dual-feasible function maps lengths to weights so that no bin's total weight exceeds that of a full-length item.
    This tries the identity and k-step rounding functions, each applied after dropping lengths below a threshold and
    rounding up to ``capacity`` those that leave less free space than that threshold.
    """
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    large_item_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    weight_tables = [sizes]
    for k in range(1, _ROUNDING_STEPS + 1):
        steps, remainder = np.divmod((k + 1) * sizes, capacity)
        weight_tables.append(np.where(remainder == 0, k * sizes, steps * capacity))

    def compute_bound(weights: np.ndarray) -> int:
        cumulative_weights = np.cumsum(counts * weights)
        medium_item_weights = (
            cumulative_weights[capacity - thresholds]
            - cumulative_weights[thresholds - 1]
        )
        return int(
            (large_item_counts - (-medium_item_weights // weights[capacity])).max()
        )

    return max(map(compute_bound, weight_tables))


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int | None = None
) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its ordered ``pieces`` for attention masks.

    If the packing ``capacity`` is given, pieces that fill a whole sequence skip the shuffle.
    """
    piece = struct("offset", "length", "doc_id", "piece", "ids")
    is_full = col("length").eqNullSafe(capacity)
    grouped_df = (
        placed_pieces.filter(~is_full)
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)).alias("parts"))
    )
    sequences_df = grouped_df.union(
        placed_pieces.filter(is_full).select("sequence_id", array(piece))
    )
    ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"]))
    return sequences_df.select(
        "sequence_id",
        *alias_columns(
            ids=ids, pieces=transform("parts", lambda p: p.dropFields("ids"))
        ),
    )


def build_sequences(documents: DataFrame) -> DataFrame:
    """Build training sequences from the documents, including their token ids."""
    return assemble_sequences(
        pack_pieces(split_into_pieces(documents)).pieces, SEQUENCE_TOKENS
    )


def plan_sequences(documents: DataFrame) -> DataFrame:
    """Return the placement of every document piece, with its token ids replaced by their CRC-32."""
    return pack_pieces(
        split_into_pieces(documents).withColumn("ids_crc32", crc32("ids")).drop("ids")
    ).pieces


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens, returning one row per piece."""
    return plan_sequences(DOCUMENTS.load(spark, data_dir))
