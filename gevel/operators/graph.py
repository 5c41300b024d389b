"""Iterative join-based graph algorithms on ``source``/``target`` edge lists.

Each iteration is materialized to shared storage.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from gevel.functions.columns import alias_columns
from gevel.operators.evaluation import (
    Materialized,
    materialize_with_size,
    materialize_as_table,
)
from gevel.operators.joins import broadcast_or_salted_join

_TURNS_PER_MERGE = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has a neighbor with its connected ``component``, identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node with the lowest hash
    among itself and its neighbors, until no edges remain. The edge count never grows, and even a long chain converges
    in a logarithmic number of iterations.
    """
    remaining_edges = materialize_as_table(_deduplicate_edges(edges))
    mappings = []
    while remaining_edges.count:
        endpoints = array("source", "target")
        min_hash_node = array_min(
            transform(
                endpoints, lambda node: struct(xxhash64(node, lit(len(mappings))), node)
            )
        )
        candidates = remaining_edges.rows.select(
            explode(endpoints).alias("node"), min_hash_node.alias("choice")
        )
        representatives = (
            candidates.groupBy("node")
            .agg(F.min("choice").alias("choice"))
            .select("node", "choice.*")
        )
        mappings.append(
            materialize_with_size(
                representatives.toDF("node", "hash", "component").drop("hash")
            )
        )
        contracted = _relabel_nodes(
            _relabel_nodes(remaining_edges.rows, "source", mappings[-1]),
            "target",
            mappings[-1],
        )
        remaining_edges = materialize_as_table(_deduplicate_edges(contracted))

    if not mappings:
        return remaining_edges.rows.toDF("node", "component")
    # Compose the mappings in reverse, starting from the smallest, so each iteration's nodes are joined only once.
    components = mappings.pop()
    while mappings:
        components = materialize_with_size(
            _relabel_nodes(mappings.pop().rows, "component", components)
        )
    return components.rows


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = alias_columns(
        source=least("source", "target"), target=greatest("source", "target")
    )
    return edges.filter("source != target").select(*sorted_endpoints).distinct()


def _relabel_nodes(rows: DataFrame, column: str, mapping: Materialized) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    joined = broadcast_or_salted_join(
        rows, mapping.rows.toDF(column, "_into"), mapping.weight, [column], "left"
    )
    return joined.withColumn(column, coalesce("_into", column)).select(*rows.columns)


def shortest_depths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from the start nodes, with its shortest path length as ``depth``.

    Edges are weighted by hop count, and an edge with a null source represents a path from a start node. Each iteration
    finalizes the nearest nodes, as in breadth-first search, and drops their incoming edges. It also shortcuts every
    node with in-degree one, which halves all chains. The edge set therefore only shrinks, and there is no depth limit.
    """
    start_edges = start_nodes.select(col("node").alias("target"), lit(0).alias("steps"))
    weighted_edges = edges.filter("source != target").select(
        "source", "target", lit(1).alias("steps")
    )
    remaining_edges = _shortest_edges(
        weighted_edges.unionByName(start_edges, allowMissingColumns=True)
    )
    depth_dfs = [start_edges.limit(0).toDF("node", "depth")]
    while (nearest := remaining_edges.measures["nearest"]) is not None:
        incoming_paths = _summarize_incoming_paths(remaining_edges.rows, nearest)
        depth_dfs.append(
            incoming_paths.rows.filter("depth IS NOT NULL").select("node", "depth")
        )
        remaining_edges = _shortest_edges(
            _shortcut_edges(remaining_edges.rows, incoming_paths)
        )
        if len(depth_dfs) == _TURNS_PER_MERGE:
            depth_dfs = [
                materialize_as_table(
                    reduce(DataFrame.union, depth_dfs).hint("rebalance")
                ).rows
            ]
    return reduce(DataFrame.union, depth_dfs)


def _shortest_edges(edges: DataFrame) -> Materialized:
    shortest = (
        edges.filter("NOT source <=> target")
        .groupBy("source", "target")
        .agg(F.min("steps").alias("steps"))
    )
    return materialize_as_table(shortest, nearest=_min_steps_from_start())


def _min_steps_from_start() -> Column:
    return F.min(when(isnull("source"), col("steps")))


def _summarize_incoming_paths(edges: DataFrame, nearest: int) -> Materialized:
    """Return each ``node`` with its ``depth``, if already final, and an ``origin`` node ``lead`` hops upstream."""
    node_stats = edges.groupBy(col("target").alias("node")).agg(
        *alias_columns(
            ways=count("*"),
            source=F.min("source"),
            steps=F.min("steps"),
            direct=_min_steps_from_start(),
        )
    )
    has_single_parent = col("ways") == 1
    path_columns = alias_columns(
        depth=when(has_single_parent | (col("direct") <= nearest + 1), col("direct")),
        origin=when(has_single_parent, col("source")).otherwise(col("node")),
        lead=when(has_single_parent, col("steps")).otherwise(0),
    )
    return materialize_with_size(node_stats.select("node", *path_columns))


def _shortcut_edges(edges: DataFrame, ways: Materialized) -> DataFrame:
    """Return the edges into unresolved nodes, rewired to start at their source's origin.

    If the origin's depth is final, the edge becomes a path from a start node.
    """

    def join_incoming_paths(rows: DataFrame, join_key: str, *columns: str) -> DataFrame:
        return broadcast_or_salted_join(
            rows,
            ways.rows.select(col("node").alias(join_key), *columns),
            ways.weight,
            [join_key],
            "left",
        )

    unresolved_edges = (
        join_incoming_paths(edges, "target", "depth")
        .filter("depth IS NULL")
        .drop("depth")
    )
    # A source with no incoming edges is unreachable, so drop its outgoing edges.
    pruned_edges = join_incoming_paths(
        unresolved_edges, "source", "origin", "lead"
    ).filter("source IS NULL OR lead IS NOT NULL")
    return join_incoming_paths(pruned_edges, "origin", "depth").selectExpr(
        "if(depth IS NULL, origin, NULL) AS source",
        "target",
        "steps + nvl(lead, 0) + nvl(depth, 0) AS steps",
    )
