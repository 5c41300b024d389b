"""Test that spaced-seed matching finds exactly the same overlaps as a brute-force comparison of all alignments."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from gevel.llm.corpus import BENCHMARK, DOCUMENTS
from gevel.llm.decontamination import (
    EQUAL_WORDS,
    SEED_MASKS,
    WINDOW_WORDS,
    benchmark_contamination,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.compare import collect_rows, read_table_rows
from tests.llm.made_up import (
    edge_case_documents,
    prose,
    substitute_words,
    make_texts_df,
    with_clashing_columns,
)


def brute_force(documents: list[tuple], items: list[tuple]) -> set[tuple]:
    def split_words(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]{1,32}", (text or "").lower())

    inverted_index = defaultdict(list)
    item_lengths = {item_id: len(split_words(text)) for item_id, text in items}
    overlaps = set()
    for item_id, text in items:
        for position, word in enumerate(split_words(text)):
            inverted_index[word].append((item_id, position))
    for doc_id, text in documents:
        alignments = defaultdict(list)
        for position, word in enumerate(split_words(text)):
            for item_id, item_position in inverted_index[word]:
                alignments[item_id, position - item_position].append(position)
        for (item_id, _), match_positions in alignments.items():
            if len(match_positions) >= min(EQUAL_WORDS, item_lengths[item_id]):
                bounds = zip(
                    match_positions,
                    match_positions[min(EQUAL_WORDS, item_lengths[item_id]) - 1 :],
                )
                if windows := [
                    (first, last + 1)
                    for first, last in bounds
                    if last - first < WINDOW_WORDS
                ]:
                    overlaps.add((doc_id, item_id, windows[0][0], windows[-1][1]))
    return overlaps


def test_seed_masks_cover_all_allowed_substitution_patterns():
    mask_offsets = [
        [offset for offset, bit in enumerate(mask) if bit == "1"] for mask in SEED_MASKS
    ]
    placements = [
        {start + offset for offset in offsets}
        for offsets in mask_offsets
        for start in range(WINDOW_WORDS - offsets[-1])
    ]
    for substituted in combinations(range(WINDOW_WORDS), WINDOW_WORDS - EQUAL_WORDS):
        assert any(positions.isdisjoint(substituted) for positions in placements)


@pytest.mark.parametrize("block_words", [1_000_000, 150])
def test_overlaps_with_substitutions_match_brute_force(spark, block_words, any_size):
    rng = random.Random(2)
    items = [
        (item_id, prose(f"item {item_id}", size))
        for item_id, size in enumerate([7, 8, 12, 13, 17, 40, 300])
    ]
    documents = []
    for doc_id in range(200):
        words = rng.choice(items)[1].split()
        substitution_rate = rng.choice([0, 0.1, 0.25, 0.4])
        quote = substitute_words(
            " ".join(words[rng.choice([0, 0, 5]) :]),
            *(i for i in range(300) if rng.random() < substitution_rate),
        )
        documents.append(
            (
                doc_id,
                f"{prose(doc_id, doc_id % 4 * 9)} {rng.choice([quote, quote.upper()])}",
            )
        )
    overlaps = find_overlaps(
        make_texts_df(spark, documents),
        make_texts_df(spark, items, "item_id"),
        block_words,
    )
    expected = brute_force(documents, items)
    assert 60 < len(expected) < 160 and {row[1] for row in expected} == {
        0,
        1,
        2,
        3,
        4,
        5,
        6,
    }
    assert set(overlaps.rows.collect()) == expected


def test_items_shorter_than_masks_require_full_match(spark, any_size):
    items = [(size, prose(f"short {size}", size)) for size in range(1, 9)]
    documents, expected = [], set()
    for size, item in items:
        prefix = prose(f"before {size}", 20)
        suffix = prose(f"after {size}", 20)
        quotes = [
            (item, 0),
            (f"{prefix}\n{item}\n{suffix}", 20),
            (f"{prefix} {item.upper()}, {suffix}", 20),
        ]
        for text, start in [*quotes, (f"{prefix} {item}", 20)]:
            expected.add((len(documents), size, start, start + size))
            documents.append(text)
        documents += [
            f"{prefix} {substitute_words(item, size // 2)} {suffix}",
            " ".join(item.split()[:-1]),
        ]
    benchmark_df = make_texts_df(
        spark, [*items, (9, "?!"), (10, prose("unquoted", 30))], "item_id"
    )
    documents.append(prose("unquoted", 7))
    assert (
        set(find_overlaps(make_texts_df(spark, documents), benchmark_df).rows.collect())
        == expected
    )


def test_query_flags_contaminated_sample_documents(spark, samples):
    documents, items = (
        [
            (row[table.columns[0]], row["text"])
            for row in read_table_rows(samples / "sf0.001", table)
        ]
        for table in (DOCUMENTS, BENCHMARK)
    )
    results = collect_rows(benchmark_contamination(spark, str(samples / "sf0.001")))
    matched_pairs = {
        (row["doc_id"], item_id) for row in results for item_id in row["item_ids"]
    }
    assert matched_pairs == {row[:2] for row in brute_force(documents, items)} != set()
    assert len(results) == len(documents) and all(
        row["contaminated"] == bool(row["item_ids"]) for row in results
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = prose("item", 20)
    every_fourth_changed = substitute_words(item, 3, 7, 11, 15, 19).replace(" ", " | ")
    rows = edge_case_documents() + [
        (20, f"{prose('long', 30_000)} {every_fourth_changed}"),
        (21, item),
        (21, item),
    ]
    documents_df = with_clashing_columns(make_texts_df(spark, rows))
    items = [(1, item), (1, item), (2, None), (3, ""), (None, prose("nameless", 30))]
    benchmark_df = with_clashing_columns(make_texts_df(spark, items, "item_id"))

    flagged_df = (
        flag_contaminated(documents_df, benchmark_df)
        .filter("contaminated")
        .select("doc_id", "item_ids")
    )
    assert flagged_df.orderBy("doc_id").collect() == [
        (None, []),
        (None, []),
        (20, [1]),
        (21, [1]),
        (21, [1]),
    ]
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert (
        clean_df.columns == documents_df.columns and clean_df.count() == len(rows) - 5
    )
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == len(rows)
    assert flag_contaminated(make_texts_df(spark, []), benchmark_df).isEmpty()
