"""Tests that near-duplicate clusters match an all-pairs comparison and that sketches estimate Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from gevel.llm import near_dedup
from gevel.llm.corpus import DOCUMENTS
from gevel.llm.near_dedup import drop_near_copies, find_near_duplicates, near_copies
from gevel.llm.sketching import NUM_BINS, bins_per_band, fast_sketch, shingle_set
from tests.compare import assert_same_rows, collect_rows, read_table_rows
from tests.llm.made_up import (
    edge_case_documents,
    prose,
    substitute_words,
    make_texts_df,
    with_clashing_columns,
)


def brute_force(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[dict]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
    components = {doc_id: {doc_id} for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingles.items(), key=lambda entry: len(entry[1])), 2
    ):
        if (
            left
            and 100 * len(left) >= threshold_pct * len(right)
            and right_id not in components[left_id]
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                merged = components[left_id] | components[right_id]
                components |= dict.fromkeys(merged, merged)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": min(component),
            "kept": doc_id == min(component),
        }
        for doc_id, component in components.items()
    ]


def assert_matches_brute_force(
    spark, texts: list[str], shingle_size: int = 5, threshold_pct: int = 80
) -> int:
    expected = brute_force(dict(enumerate(texts)), shingle_size, threshold_pct)
    assert_same_rows(
        find_near_duplicates(make_texts_df(spark, texts), shingle_size, threshold_pct),
        expected,
    )
    return sum(row["kept"] for row in expected)


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    estimates = []
    for seed in range(60):
        shingles = shingle_set(" ".join(f"{seed}-{n}" for n in range(size)).encode(), 1)
        union, left, right = map(
            fast_sketch, (shingles, shingles[: 2 * size // 3], shingles[size // 3 :])
        )
        assert (
            np.array_equal(union, np.minimum(left, right))
            and len(set(left)) == NUM_BINS
        )
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.015)
    assert np.std(estimates) < 1.25 * np.sqrt(2 / 9 / NUM_BINS)


def test_band_size_is_largest_allowed_by_threshold():
    assert [bins_per_band(similarity) for similarity in (0.01, 0.8, 0.85, 1)] == [
        1,
        6,
        7,
        NUM_BINS,
    ]


def test_query_matches_brute_force(spark, samples):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(samples / "sf0.01", DOCUMENTS)
    }
    assert_same_rows(
        near_copies(spark, str(samples / "sf0.01")), brute_force(texts, 3, 85)
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = prose(1, 22).split()
    chain_words = prose(2, 400).split()
    at_threshold = [
        " ".join(words),
        " ".join(words[:19]).upper(),
        " ".join(words[4:]),
        "A  b",
        "a\nB",
        "É b",
        "é b",
    ]
    sliding_windows = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)
    ]
    assert assert_matches_brute_force(spark, at_threshold + sliding_windows, 3, 85) == 6


def test_tiled_comparison_resolves_borderline_clusters(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(near_dedup, "TILE_MEMBERS", 16)
    rng, base_text = random.Random(4), prose(3, 150)
    variants = [
        substitute_words(
            base_text, *rng.sample(range(150), rng.choice([2, 2, 3, 4])), seed=n % 90
        )
        for n in range(120)
    ]
    shared_prefix_texts = [
        f"{prose(4, 90)} {prose(n, rng.randrange(8, 40))}" for n in range(100, 180)
    ]
    assert (
        20
        < assert_matches_brute_force(
            spark, rng.sample(variants + shared_prefix_texts, 200)
        )
        < 190
    )


def test_large_clusters_and_shared_passages_skip_tiled_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_link_tile", None)
    duplicates = [
        substitute_words(prose(5, 200), n % 200, seed=n) for n in range(600)
    ] + [prose(6, 50)] * 300
    shared_prefix_texts = [f"{prose(7, 100)} {prose(n, 45)}" for n in range(100, 400)]
    assert (
        find_near_duplicates(make_texts_df(spark, duplicates + shared_prefix_texts))
        .filter("kept")
        .count()
        == 302
    )


def test_star_shaped_cluster_needs_only_hub_comparisons(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_MEMBERS", 16)
    monkeypatch.setattr(near_dedup, "_tiles_with_outsiders", None)
    original = prose(8, 200)
    variants = [
        substitute_words(original, n % 60, 60 + n % 67, 130 + n % 70, seed=n)
        for n in range(400)
    ]
    assert assert_matches_brute_force(spark, [*variants, original]) == 1


def test_handles_edge_case_rows(spark):
    duplicate_text = prose("twice", 40)
    rows = edge_case_documents() + [
        (None, duplicate_text),
        (20, f"{duplicate_text} more"),
        (21, substitute_words(prose("long", 30_000), 9)),
    ]
    documents_df = with_clashing_columns(make_texts_df(spark, rows))
    result = collect_rows(find_near_duplicates(documents_df))
    assert len(result) == len(rows)
    assert {
        row["doc_id"]: row["component_id"] for row in result if not row["kept"]
    } == {20: 7, 21: 5}
    assert {row["doc_id"] for row in result if not row["n_shingles"]} == {1, 2, 3, None}
    deduplicated_df = drop_near_copies(documents_df)
    assert (
        deduplicated_df.columns == documents_df.columns
        and deduplicated_df.count() == len(rows) - 3
    )
    assert drop_near_copies(make_texts_df(spark, [])).isEmpty()
