"""Near-duplicate detection using fast similarity sketches, LSH banding and verification on full shingle sets.

Documents whose sketches match on a band share a *bucket*. Buckets are never truncated or expanded into all pairs:

1. Compare each member with the bucket's smallest ID, its *pivot*. This links most duplicate clusters. All buckets with
   the same pivot form one *pivot group*, so documents that share many bands are compared only once.
2. In groups that still span multiple components, represent each member by its symmetric *difference* from the pivot's
   shingle set, which gives its exact distance to every other member. Prune members with too many differences that no
   other component shares, since they cannot match. This filters out texts that only quote a common passage.
3. Compare the members of each large group with a few of its most representative members, its *hubs*. This links
   clusters whose pivots were outliers. The work up to this point is linear.
4. Compare any members still outside a group's largest component with all other members.

The last two steps run in *tiles* of bounded size, each of which emits only edges that merge components.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from gevel.functions.columns import alias_columns
from gevel.llm.batches import map_batches, slice_text_batches
from gevel.llm.corpus import (
    DOCUMENTS,
    filter_kept_documents,
    repartition_if_small,
    text_or_empty,
    with_ids,
)
from gevel.llm.sketching import bins_per_band, compute_lsh_buckets, shingle_set
from gevel.operators.evaluation import Materialized, materialize, materialize_as_table
from gevel.operators.graph import connected_components
from gevel.operators.joins import broadcast_or_salted_join, lookup_join, salted_join

# Each side of a tile holds about TILE_MEMBERS members, or fewer if their shingles add up to _TILE_SHINGLES.
TILE_MEMBERS = 400
_TILE_SHINGLES = 100_000
_NUM_HUBS = 16
_SHINGLES_PER_PRODUCT = 2_048

_HASH_LIST_TYPE = pa.list_(pa.int64())
_TEXT_COLUMNS = ("text", "pivot_text")


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster documents linked, directly or transitively, by a Jaccard similarity of at least ``percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest ID) and ``kept`` for each row.
    Shingles come from ``shingle_set``. Every edge is verified on the full shingle sets of both texts. The LSH false
    negative rate is below 1 in 100,000 for pairs exactly at the threshold, and far lower for more similar pairs.

    Rows with null text, no words or a null ID never match and are always kept. Rows with the same ID are treated as one
    document, using the lexicographically greatest text. Texts may have any length; empty input produces empty output.
    """
    texts = repartition_if_small(documents).select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    sketches = materialize_as_table(
        _compute_sketches(texts, shingle_words, bins_per_band(percent / 100))
    ).rows
    pivot_pairs = materialize_as_table(_find_pivot_pairs(sketches)).rows
    comparisons = materialize_as_table(
        _compare_with_pivots(texts, pivot_pairs, shingle_words, percent)
    ).rows

    components = connected_components(
        comparisons.filter("linked").select(
            *alias_columns(source="doc_id", target="pivot")
        )
    )
    members = _find_unresolved_members(
        _relabel_components(
            comparisons.withColumn("component", col("doc_id")), components
        ),
        percent,
    )
    grids = _build_tile_grids(members)
    if grids.measures["large"]:
        merge_mapping = _find_tile_components(_tiles_with_hubs(members, grids), percent)
        components = _merge_components(components, merge_mapping)
        members = materialize_as_table(_relabel_components(members, merge_mapping)).rows
        grids = _build_tile_grids(members)
    if grids.count:
        components = _merge_components(
            components,
            _find_tile_components(_tiles_with_outsiders(members, grids), percent),
        )

    assignments = materialize_as_table(components.toDF("doc_id", "component"))
    canonical_ids = assignments.rows.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    doc_components = broadcast_or_salted_join(
        assignments.rows, canonical_ids, assignments.count, ["component"]
    )
    component_id = coalesce("component_id", "doc_id")
    result_cols = alias_columns(
        component_id=component_id, kept=component_id.eqNullSafe(col("doc_id"))
    )
    shingle_counts = sketches.select("doc_id", "n_shingles")
    return broadcast_or_salted_join(
        shingle_counts, doc_components, assignments.count, ["doc_id"], "left"
    ).select("doc_id", "n_shingles", *result_cols)


def drop_near_copies(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one document per cluster found by ``find_near_duplicates``, preserving all columns."""
    return filter_kept_documents(
        documents, find_near_duplicates(documents, shingle_words, percent)
    )


def _similarity_margin(diff_sizes, sizes, percent: int):
    """Return a margin that is non-negative when two sets meet the Jaccard threshold.

    ``diff_sizes`` is the size of their symmetric difference, and ``sizes`` is the sum of their sizes.
    """
    return (100 - percent) * sizes - (100 + percent) * diff_sizes


def _compute_sketches(
    texts: DataFrame, shingle_words: int, band_bins: int
) -> DataFrame:
    def sketch_batches(batches):
        for batch in slice_text_batches(batches):
            shingle_sets = [
                shingle_set(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            buckets = pa.array(
                [compute_lsh_buckets(shingles, band_bins) for shingles in shingle_sets],
                _HASH_LIST_TYPE,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [*map(len, shingle_sets)],
                    "buckets": buckets,
                }
            )

    return map_batches(
        texts, sketch_batches, "doc_id long, n_shingles long, buckets array<long>"
    )


def _find_pivot_pairs(sketches: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with every distinct ``pivot`` of its buckets, excluding self-pairs."""
    members = sketches.filter("doc_id IS NOT NULL").select(
        "doc_id", explode("buckets").alias("bucket")
    )
    bucket_bounds = members.groupBy("bucket").agg(
        *alias_columns(pivot=F.min("doc_id"), last=F.max("doc_id"))
    )
    members_with_pivot = salted_join(
        members, bucket_bounds.filter("pivot < last"), ["bucket"]
    )
    return (
        members_with_pivot.filter("doc_id != pivot")
        .select("doc_id", "pivot")
        .distinct()
    )


def _compare_with_pivots(
    texts: DataFrame, pairs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Compare the shingle sets of each ``doc_id`` and ``pivot`` pair.

    Returns whether they meet the threshold (``linked``), the document's set ``size`` and the symmetric ``difference``.
    """

    def compare_batches(batches):
        for batch in slice_text_batches(batches, _TEXT_COLUMNS):
            get_shingles = cache(lambda text: shingle_set(text, shingle_words))
            doc_sets, pivot_sets = (
                [*map(get_shingles, batch[column].to_pylist())]
                for column in _TEXT_COLUMNS
            )
            differences = [
                np.setxor1d(*sets, assume_unique=True).view(np.int64)
                for sets in zip(doc_sets, pivot_sets)
            ]
            doc_sizes, pivot_sizes, diff_sizes = (
                np.array([*map(len, sets)])
                for sets in (doc_sets, pivot_sets, differences)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "pivot": batch["pivot"],
                    "linked": _similarity_margin(
                        diff_sizes, doc_sizes + pivot_sizes, percent
                    )
                    >= 0,
                    "size": doc_sizes,
                    "difference": pa.array(differences, _HASH_LIST_TYPE),
                }
            )

    candidate_ids = materialize(
        pairs.select(explode(array("doc_id", "pivot")).alias("doc_id")).distinct()
    )
    candidate_texts = (
        with_ids(texts, candidate_ids.rows, candidate_ids.count)
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    pivot_ids = pairs.select(col("pivot").alias("doc_id")).distinct()
    pivot_texts = candidate_texts.join(pivot_ids.hint("merge"), "doc_id").toDF(
        "pivot", "pivot_text"
    )
    text_pairs = salted_join(pairs, pivot_texts, ["pivot"]).join(
        candidate_texts.hint("merge"), "doc_id"
    )
    schema = (
        "doc_id long, pivot long, linked boolean, size long, difference array<long>"
    )
    return map_batches(text_pairs, compare_batches, schema)


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Remap ``component`` using the node-to-component mapping in ``components``, leaving unmapped values unchanged."""
    joined = lookup_join(
        rows, components.toDF("component", "larger"), ["component"], "left"
    )
    return joined.withColumn("component", coalesce("larger", "component")).select(
        rows.columns
    )


def _merge_components(components: DataFrame, merge_mapping: DataFrame) -> DataFrame:
    """Apply ``merge_mapping`` to the component assignments, adding any newly linked singleton documents."""
    singletons = merge_mapping.join(components, "node", "left_anti").withColumn(
        "component", col("node")
    )
    return _relabel_components(components.union(singletons), merge_mapping)


def _find_unresolved_members(members: DataFrame, percent: int) -> DataFrame:
    """Return the members that could still match another component in their pivot group.

    Each row has the set ``size``, the number of shingles ``differing`` from the pivot, the subset of those ``shared``
    with another component's differences, and ``slack``, the similarity margin left after counting the unshared ones.
    """

    def filter_multi_component_groups(rows: DataFrame, *keys: str) -> DataFrame:
        group_flags = rows.groupBy(*keys).agg(
            (F.min("component") < F.max("component")).alias("several")
        )
        return salted_join(
            rows, group_flags.filter("several").drop("several"), list(keys)
        )

    candidates = materialize_as_table(
        filter_multi_component_groups(members, "pivot")
    ).rows
    diff_shingles = candidates.select(
        "doc_id", "pivot", "component", explode("difference").alias("shingle")
    )
    shingles_by_member = filter_multi_component_groups(
        diff_shingles, "pivot", "shingle"
    ).groupBy("doc_id", "pivot")
    shared_shingles = shingles_by_member.agg(collect_list("shingle").alias("shared"))
    scored_members = materialize_as_table(
        candidates.select(
            "doc_id",
            "pivot",
            "component",
            "size",
            size("difference").cast("long").alias("differing"),
        )
        .join(shared_shingles.hint("merge"), ["doc_id", "pivot"], "left")
        .withColumn("shared", coalesce("shared", array()))
        .withColumn(
            "slack",
            _similarity_margin(col("differing") - size("shared"), col("size"), percent),
        )
    ).rows
    # Two members can match only if their unshared shingles alone don't put them below the threshold, i.e. if their
    # combined slack is non-negative.
    max_slack_by_pivot = (
        scored_members.groupBy("pivot")
        .agg(F.max("slack").alias("most_slack"))
        .filter("most_slack >= 0")
    )
    return lookup_join(scored_members, max_slack_by_pivot, ["pivot"]).filter(
        "slack + most_slack >= 0"
    )


def _build_tile_grids(members: DataFrame) -> Materialized:
    """Compute the tile grid for each multi-component pivot group: its ``largest`` component, the number of ``rows``
    needed for the members outside that component, and the number of ``columns`` needed for all members.
    """
    member_load = greatest(size("shared") / _TILE_SHINGLES, lit(1 / TILE_MEMBERS))
    component_loads = members.groupBy("pivot", "component").agg(
        F.sum(member_load).alias("load")
    )
    agg_cols = alias_columns(
        largest=max_by("component", struct("load", "component")),
        rows=ceil(F.sum("load") - F.max("load")),
        columns=ceil(F.sum("load")),
        several=count("*") > 1,
    )
    return materialize(
        component_loads.groupBy("pivot").agg(*agg_cols).filter("several"),
        large=count_if(col("columns") > 1),
    )


def _tiles_with_hubs(members: DataFrame, grids: Materialized) -> DataFrame:
    members_with_grid = broadcast_or_salted_join(
        members,
        grids.rows.filter("columns > 1").withColumn("rows", lit(1)),
        grids.count,
        ["pivot"],
    )
    slack_window = Window.partitionBy("pivot").orderBy(
        desc("slack"), xxhash64("pivot", "doc_id")
    )
    hubs = members_with_grid.withColumn("rank", row_number().over(slack_window)).filter(
        col("rank") <= _NUM_HUBS
    )
    return _replicate_to_tiles(hubs, along_row=True).union(
        _replicate_to_tiles(members_with_grid, along_row=False)
    )


def _tiles_with_outsiders(members: DataFrame, grids: Materialized) -> DataFrame:
    members_with_grid = broadcast_or_salted_join(
        members, grids.rows, grids.count, ["pivot"]
    )
    return _replicate_to_tiles(
        members_with_grid.filter("component != largest"), along_row=True
    ).union(_replicate_to_tiles(members_with_grid, along_row=False))


def _replicate_to_tiles(members_with_grid: DataFrame, along_row: bool) -> DataFrame:
    """Hash each member to one row or column of its pivot group's grid, and replicate it to every tile along it."""
    hash_axis, replica_axis = ("row", "column") if along_row else ("column", "row")
    block_index = pmod(xxhash64("doc_id"), f"{hash_axis}s")
    replica_indices = sequence(lit(0), col(f"{replica_axis}s") - 1)
    replicated = members_with_grid.select(
        "*",
        block_index.alias(hash_axis),
        explode(replica_indices).alias(replica_axis),
        lit(along_row).alias("along_row"),
    )
    return replicated.select(
        "pivot",
        "row",
        "column",
        "along_row",
        "component",
        "size",
        "differing",
        "shared",
    )


def _find_tile_components(tiles: DataFrame, percent: int) -> DataFrame:
    grouped_tiles = tiles.groupBy("pivot", "row", "column")
    edges = grouped_tiles.applyInArrow(
        lambda tile: _link_tile(tile, percent), "source long, target long"
    )
    return connected_components(edges)


def _link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Compare a tile's row members with its column members, and return a spanning forest of the linked components."""
    components, sizes, diff_sizes = (
        tile[name].to_numpy() for name in ("component", "size", "differing")
    )
    along_row = tile["along_row"].to_numpy()
    left = np.flatnonzero(along_row)
    right = np.flatnonzero(~along_row)
    pairwise_diff_sizes = (
        diff_sizes[left, None]
        + diff_sizes[right]
        - 2 * _intersection_sizes(tile["shared"].combine_chunks(), left, right)
    )
    is_match = (
        _similarity_margin(
            pairwise_diff_sizes, sizes[left, None] + sizes[right], percent
        )
        >= 0
    )

    labels, edges = components.copy(), []
    for row in np.flatnonzero(is_match.any(axis=1)):
        source, targets = labels[left[row]], labels[right[is_match[row]]]
        if len(targets := targets[targets != source]):
            edges += [(source, target) for target in np.unique(targets)]
            labels[np.isin(labels, targets)] = source
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
    )


def _intersection_sizes(
    sets: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes between the left and right sets by multiplying incidence matrices."""
    set_indices = pc.list_parent_indices(sets).to_numpy()
    encoded = sets.flatten().dictionary_encode()
    sort_order = np.argsort(encoded.indices.to_numpy())
    block_indices, column_indices = np.divmod(
        encoded.indices.to_numpy(), _SHINGLES_PER_PRODUCT
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    for entries in np.split(
        sort_order, np.flatnonzero(np.diff(block_indices[sort_order])) + 1
    ):
        incidence = np.zeros(
            (len(sets), min(len(encoded.dictionary), _SHINGLES_PER_PRODUCT)), np.float32
        )
        incidence[set_indices[entries], column_indices[entries]] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus and cluster near duplicates using three-word shingles and an 85% similarity threshold."""
    return find_near_duplicates(
        DOCUMENTS.load(spark, data_dir), shingle_words=3, percent=85
    )
