"""Tests that the operators match naive single-task reference implementations, including when hot keys are split."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, collect_set, count, desc, lit

from gevel.equivalent_sql import load_sql_statement
from gevel.operators import bloom, graph, ordered
from gevel.operators.calendar import fill_gaps
from gevel.operators.evaluation import materialize
from gevel.operators.graph import connected_components, shortest_depths
from gevel.operators.ordered import (
    split_hot_keys,
    forward_asof_join,
    max_of,
    min_of,
    sum_of,
    with_earlier,
    with_later,
)
from gevel.operators.quantiles import exact_quantiles
from gevel.plans.comparables import comparable_sales, find_comparables
from gevel.sources.tables import LISTINGS
from tests.compare import assert_same_rows, run_duckdb_query
from tests.made_up import make_df, listing, write_tables


def make_skewed_events(spark, num_rows: int):
    """Build events where a third share one key and time, simulating duplicates. Some keys and values are null."""
    return spark.range(num_rows).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN CAST(id % 50 AS string) END AS key",
        "CASE WHEN id % 3 = 0 THEN 0 ELSE pmod(hash(id), 20) END AS time",
        "nullif(pmod(hash(id, 1), 10), 0) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    "add_totals, direction", [(with_earlier, asc), (with_later, desc)]
)
def test_running_aggregates_match_native_window(
    spark, as_if_large, keys, add_totals, direction
):
    events_df = make_skewed_events(spark, 600)
    value = col("value")
    window = Window.partitionBy(*keys).orderBy(direction("time"), direction("id"))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = events_df.withColumns(
        {
            name: getattr(F, name)(value).over(preceding)
            for name in ("sum", "min", "max")
        }
    )
    aggregates = {"sum": sum_of(value), "min": min_of(value), "max": max_of(value)}
    assert_same_rows(
        add_totals(materialize(events_df), keys, ["time", "id"], **aggregates), expected
    )


def test_hot_key_is_split_into_small_buckets(spark):
    bucketed_df = split_hot_keys(
        materialize(make_skewed_events(spark, 300_000)), ["key"], ["time", "id"]
    )
    assert (
        bucketed_df.groupBy("key", "_piece").count().agg(F.max("count")).first()[0]
        < 25_000
    )


def test_running_aggregates_carry_across_buckets_at_maximum_bucket_count(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(ordered, "shuffle_tasks", lambda spark: 10_000)
    numbered_df = with_earlier(
        materialize(spark.range(300_000)), [], ["id"], before=sum_of(lit(1))
    )
    assert numbered_df.filter("before = id").count() == 299_999


def test_forward_asof_join_matches_first_right_row_at_or_after_left_row(
    spark, any_size
):
    schema = "k string, t int, id int"
    left = spark.createDataFrame(
        [("a", 5, 1), ("a", 6, 2), ("a", 10, 3), ("b", 0, 4), (None, 0, 5)], schema
    )
    right = spark.createDataFrame(
        [("a", 4, 1), ("a", 5, 3), ("a", 5, 2), ("a", 9, 0), (None, 1, 4)], left.schema
    )
    joined_df = forward_asof_join(left, right, "k", ["t", "id"], ["t", "id"]).select(
        "id", "answer.id"
    )
    assert dict(joined_df.collect()) == {1: 2, 2: 0, 3: None, 4: None, 5: None}


def test_quantiles_match_numpy(spark, any_size):
    rng = random.Random(5)
    random_values = [rng.gauss(0, 9) for _ in range(402)]
    groups = {
        "one": [3.0],
        "two": [-1.0, 2.0],
        "ties": [7.0] * 50 + [8.0],
        "many": random_values,
    }
    rows = [
        (key, value) for key, values in groups.items() for value in (*values, None)
    ] + [("none", None)]
    quantiles = {"low": 0.25, "mid": 0.5, "top": 1.0}
    actual = exact_quantiles(
        spark.createDataFrame(rows, "k string, v double"), ["k"], col("v"), **quantiles
    )
    expected = (
        {"k": key, "values": len(values)}
        | {name: float(np.quantile(values, q)) for name, q in quantiles.items()}
        for key, values in groups.items()
    )
    assert_same_rows(actual, expected)


def test_gaps_are_filled_per_key(spark):
    totals_df = spark.createDataFrame(
        [("a", 1, 5), ("a", 4, 7), ("b", 9, 1)], "key string, month int, sales int"
    )
    filled = sorted(map(tuple, fill_gaps(totals_df, ["key"], "month").collect()))
    assert filled == [("a", 1, 5), ("a", 2, 0), ("a", 3, 0), ("a", 4, 7), ("b", 9, 1)]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(300)]
    star = [("s", f"s{n}") for n in range(200)]
    cycles = [("x1", "x2"), ("x2", "x1"), ("y", "y")]
    edges_df = spark.createDataFrame(
        [*chain, *star, *cycles], "source string, target string"
    )
    node_prefixes = collect_set(F.left("node", lit(1)))
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(node_prefixes, count("*"))
    )
    assert sorted(row[1:] for row in components_df.collect()) == [
        (["c"], 301),
        (["s"], 201),
        (["x"], 2),
    ]


def test_depths_follow_shortest_directed_path(spark, any_size):
    path = [(n, n + 1) for n in range(12)]
    edges_df = spark.createDataFrame(
        [*path, (1, 4), (12, 0), (5, 5), (9, 6), (99, 1)], "source int, target int"
    )
    depths = dict(
        shortest_depths(
            spark.createDataFrame([(0,), (0,), (50,)], "node int"), edges_df
        ).collect()
    )
    assert depths == {50: 0} | {n: n if n < 4 else n - 2 for n in range(13)}


def test_long_chain_converges_in_few_iterations_with_decreasing_edge_count(
    spark, monkeypatch, any_size
):
    edge_sets, original = [], graph._shortest_edges
    monkeypatch.setattr(
        graph,
        "_shortest_edges",
        lambda edges: edge_sets.append(original(edges)) or edge_sets[-1],
    )
    hub_edges = [(n, -1) for n in range(200)]
    edges_df = spark.createDataFrame(
        [(n, n + 1) for n in range(200)] + hub_edges, "source int, target int"
    )
    depths = dict(
        shortest_depths(spark.createDataFrame([(0,)], "node int"), edges_df).collect()
    )
    assert depths == {-1: 1} | {n: n for n in range(201)}
    assert len(edge_sets) <= 12 and all(
        before.count > after.count for before, after in zip(edge_sets, edge_sets[1:])
    )


def test_depths_in_sparse_graph_match_breadth_first_search(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(480)]
    depths, bfs_queue = {0: 0, 1: 0}, [0, 1]
    for node in bfs_queue:
        for target in {
            target for source, target in edges if source == node
        } - depths.keys():
            depths[target] = depths[node] + 1
            bfs_queue.append(target)
    actual = shortest_depths(
        spark.range(2).toDF("node"),
        spark.createDataFrame(edges, "source long, target long"),
    )
    assert (
        sorted(actual.collect()) == sorted(depths.items()) and max(depths.values()) > 10
    )


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark):
    keys_df = spark.range(100_000).selectExpr(
        "id", "concat('/detail/', id, '/') AS url"
    )
    bloom_filter = materialize(
        bloom.build_bloom_filter(keys_df.filter("id < 50000"), "url")
    )
    assert bloom_filter.count * 64 <= 2.1 * 50_000
    min_id, num_absent = (
        bloom.filter_definitely_absent(keys_df, "url", bloom_filter.rows)
        .agg(F.min("id"), count("*"))
        .first()
    )
    assert min_id >= 50_000 and num_absent >= 0.997 * 50_000


def test_comparables_on_dense_skewed_data_match_all_pairs_join(
    spark, any_size, tmp_path
):
    rng = random.Random(8)

    def make_home(i: int) -> dict:
        area, day = (
            (80, 400)
            if i % 3 == 0
            else (round(rng.lognormvariate(4.4, 0.2)), rng.randrange(800))
        )
        area = area if i % 100 else rng.choice([1, 900, 2**31 - 1])
        return listing(
            i, surface_area=area, sell_date=date(1969, 1, 1) + timedelta(day)
        )

    data_dir = write_tables(tmp_path, {LISTINGS: [make_home(i) for i in range(1500)]})
    assert_same_rows(
        comparable_sales(spark, data_dir),
        run_duckdb_query(data_dir, load_sql_statement("comparable_sales")),
    )


@pytest.mark.parametrize("wanted, max_days", [(5, 365), (1, 30)])
def test_comparables_preserve_null_and_duplicate_ids_in_cells_of_any_size(
    spark, any_size, wanted, max_days
):
    rng, homes = random.Random(3), []
    for i in range(80):
        area = rng.choice([1, 35, 36, 40, 41, 76, 323, 324, 900])
        day = date(1969, 12, 1) + timedelta(
            rng.choice([0, 1, 30, 31, 365, 366, 396, 731])
        )
        cell = {
            "surface_area": area,
            "sell_date": day,
            "neighborhood": rng.choice(["Centrum", "Noord", "Zuid", ""]),
        }
        for _ in range(rng.choice([1, 1, 1, 1, 2, 5, 6, 9])):
            listing_id = rng.choice([None, "", "again", str(i)])
            homes.append(
                listing(
                    0,
                    **cell,
                    listing_id=listing_id,
                    last_asking_price=area + len(str(listing_id)),
                )
            )
    null_overrides = [
        {column: None}
        for column in (
            "city",
            "neighborhood",
            "listing_type",
            "sell_date",
            "surface_area",
        )
    ]
    invalid_homes = [
        homes[0] | override
        for override in (*null_overrides, {"surface_area": 0}, {"last_asking_price": 0})
    ]

    expected = []
    for home in homes:
        candidates = []
        for sale in homes:
            days = (home["sell_date"] - sale["sell_date"]).days
            listing_id = sale["listing_id"]
            if sale["neighborhood"] == home["neighborhood"] and 1 <= days <= max_days:
                area_diff = abs(home["surface_area"] - sale["surface_area"])
                candidates.append(
                    (
                        area_diff,
                        days,
                        listing_id is not None,
                        listing_id,
                        sale["last_asking_price"],
                    )
                )
        for rank, (area_diff, days, _, listing_id, price) in enumerate(
            sorted(candidates)[:wanted], 1
        ):
            expected.append(
                (home["listing_id"], rank, listing_id, area_diff, days, price)
            )
    actual = find_comparables(
        make_df(spark, LISTINGS, homes + invalid_homes), wanted, max_days
    )
    assert Counter(map(tuple, actual.collect())) == Counter(expected)
