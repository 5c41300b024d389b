"""Tests that line deduplication removes repeated runs of lines at any offset and preserves all other text."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from gevel.llm import line_dedup
from gevel.llm.corpus import DOCUMENTS
from gevel.llm.line_dedup import deduplicated_lines, remove_repeated_chunks
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import (
    edge_case_documents,
    prose,
    make_texts_df,
    with_clashing_columns,
)


def lines(seed, count: int) -> list[str]:
    return [prose(f"{seed}-{i}", 4) for i in range(count)]


def run_line_dedup(spark, texts: list[list[str]], **options) -> list[list[str]]:
    result_df = remove_repeated_chunks(
        make_texts_df(spark, map("\n".join, texts)), **options
    )
    return [
        row["text"].split("\n") for row in collect_rows(result_df.orderBy("doc_id"))
    ]


def brute_force(texts: list[list[str]], keep_first: bool = True) -> list[list[str]]:
    """Return the deduplicated lines of each text, extending every pair of equal lines to its longest match."""
    positions_by_line = defaultdict(list)
    removed = set()
    for doc_id, text in enumerate(texts):
        for pos, line in enumerate(text):
            if line.strip():
                positions_by_line[line].append((doc_id, pos))
    for line, positions in positions_by_line.items():
        is_long = len(re.findall(r"\S{1,32}", line)) >= 50
        for (earlier_doc, start), (later_doc, pos) in combinations(positions, 2):
            match_length = 0
            for step, (left, right) in enumerate(
                zip(texts[earlier_doc][start:], texts[later_doc][pos:]), 1
            ):
                if left != right:
                    break
                match_length = step if left.strip() else match_length
            if match_length > 1 or is_long:
                removed.update((later_doc, pos + step) for step in range(match_length))
                removed.update(
                    (earlier_doc, start + step)
                    for step in range(match_length)
                    if not keep_first
                )
    return [
        [line for pos, line in enumerate(text) if (doc_id, pos) not in removed]
        for doc_id, text in enumerate(texts)
    ]


def test_query_matches_brute_force(spark, samples):
    documents = collect_rows(
        DOCUMENTS.load(spark, str(samples / "sf0.01")).orderBy("doc_id")
    )
    texts = {row["doc_id"]: row["text"].split("\n") for row in documents}
    expected = dict(zip(texts, brute_force(list(texts.values()))))
    actual = collect_rows(deduplicated_lines(spark, str(samples / "sf0.01")))
    assert {row["doc_id"]: row["text"] for row in actual} == {
        doc_id: "\n".join(kept_lines) for doc_id, kept_lines in expected.items()
    }
    assert all(
        row["n_lines"] - row["removed_lines"] == len(expected[row["doc_id"]])
        for row in actual
    )
    assert sum(row["removed_lines"] for row in actual) > 100


def test_detects_passage_at_any_offset_and_keeps_first_occurrence(spark, any_size):
    passage = lines("shared", 80)
    texts = [
        lines(("before", offset), offset) + passage + lines(("after", offset), 3)
        for offset in range(12)
    ]
    first, *rest = run_line_dedup(spark, texts)
    assert first == texts[0]
    for text, deduplicated in zip(texts[1:], rest):
        assert [line for line in deduplicated if line not in passage] == [
            line for line in text if line not in passage
        ]
        assert not set(deduplicated) & set(passage[15:-15])


def test_fully_removes_passages_of_one_to_eight_lines(spark, any_size):
    texts, expected = [], []
    for size in range(1, 9):
        passage = [prose(f"shared {size}-{i}", 50 // size + 1) for i in range(size)]
        for occurrence, (n_before, n_after) in enumerate(
            [(2, 2), (0, 3), (1, 1), (4, 0), (7, 5), (0, 0)]
        ):
            before = lines(("before", size, occurrence), n_before)
            after = lines(("after", size, occurrence), n_after)
            texts.append("\n".join(before + passage + after))
            expected.append(
                ("\n".join(before + after), size, [(n_before, size)])
                if occurrence
                else (texts[-1], 0, [])
            )
    result_df = remove_repeated_chunks(make_texts_df(spark, texts)).orderBy("doc_id")
    assert result_df.select("text", "removed_lines", "removed").collect() == expected


@pytest.mark.parametrize("keep_first", [True, False])
def test_overlapping_passages_and_blank_lines_match_brute_force(spark, keep_first):
    rng = random.Random(1)
    line_pool = [
        *lines("short", 14),
        prose("nearly long", 49),
        prose("long", 50),
        "",
        "",
        " ",
    ]
    texts = [rng.choices(line_pool, k=rng.randint(1, 12)) for _ in range(80)] + [
        ["again"] * 5
    ]
    expected = [kept_lines or [""] for kept_lines in brute_force(texts, keep_first)]
    assert run_line_dedup(spark, texts, keep_first=keep_first) == expected != texts


def test_keep_first_applies_within_a_single_document(spark):
    passage = lines("shared", 80)
    (first_kept,), (all_removed,) = (
        run_line_dedup(spark, [passage * 3], keep_first=keep) for keep in (True, False)
    )
    assert (first_kept.count(passage[40]), all_removed.count(passage[40])) == (1, 0)


def test_keeps_single_short_lines_and_blank_lines(spark):
    texts = [
        ["", "common line", " "],
        ["", "common line", " "],
        ["common line"],
        ["common line"],
    ]
    assert run_line_dedup(spark, texts) == texts


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_hash", lambda chunk: lit(0))
    texts = [lines(seed, 30) for seed in (1, 2, 1)]
    assert (
        run_line_dedup(spark, texts)[:2] == texts[:2]
        and len(run_line_dedup(spark, texts)[2]) == 1
    )


def test_edge_case_rows_are_unchanged(spark):
    rows = (
        edge_case_documents()
        + [(9, "\n".join(lines("twice", 20)))] * 2
        + [(10, "\n" * 20_000)]
    )
    result_df = remove_repeated_chunks(
        with_clashing_columns(make_texts_df(spark, rows))
    )
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )
    assert remove_repeated_chunks(make_texts_df(spark, [])).isEmpty()
