"""Test that exact deduplication groups all equal texts and no others, even when hashes collide."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import col

from gevel.equivalent_sql import get_equivalent_sql
from gevel.llm.chunking import chunk_spans
from gevel.llm.corpus import DOCUMENTS
from gevel.llm.exact_dedup import drop_copies, exact_copies, find_exact_duplicates
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import (
    edge_case_documents,
    prose,
    substitute_words,
    make_texts_df,
    with_clashing_columns,
)


def brute_force(rows: list[tuple]) -> list[dict]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    results = []
    for text, ids in ids_by_text.items():
        keep_id = min(set(ids) - {None}, default=None)
        group_fields = {
            "keep_id": keep_id,
            "group_size": len(ids),
            "text_sha256": sha256(text.encode()).hexdigest(),
        }
        results += [
            {"doc_id": doc_id, "kept": doc_id == keep_id} | group_fields
            for doc_id in ids
        ]
    return results


def test_query_matches_equivalent_sql(spark, samples):
    connection = duckdb.connect()
    connection.read_parquet(DOCUMENTS.inside(samples / "sf0.01")).create_view(
        "documents"
    )
    expected = connection.sql(get_equivalent_sql(exact_copies)).to_arrow_table()
    actual = exact_copies(spark, str(samples / "sf0.01"))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_groups_only_texts_equal_after_whitespace_normalization(spark, hash_bits):
    text = prose(1, 900)
    whitespace_variants = [
        text,
        text.replace(" ", "\n"),
        text.replace(". ", ". \r\x0b\x0c\t "),
        f" {text}",
        f"\n\n{text}",
    ]
    distinct_texts = [
        text.upper(),
        text.replace(" ", "\xa0"),
        substitute_words(text, 899),
        text[:-1],
        "a.b.",
        "b.a.",
        "a",
        "b",
    ]
    rows = edge_case_documents() + list(
        enumerate(whitespace_variants + distinct_texts + ["a"], 100)
    )
    assert_same_rows(
        find_exact_duplicates(
            with_clashing_columns(make_texts_df(spark, rows)), hash_bits
        ),
        brute_force(rows),
    )


def test_keeps_one_full_row_per_duplicate_group(spark, any_size):
    documents_df = with_clashing_columns(
        make_texts_df(
            spark, edge_case_documents() + [(n, "same") for n in range(100, 400)]
        )
    )
    deduplicated_df = drop_copies(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    ids = [row["doc_id"] for row in collect_rows(deduplicated_df)]
    duplicate_ids_with_distinct_texts = [None, None, 8, 8]
    assert Counter(ids) == Counter(
        [1, 3, 4, 5, 6, -(2**63), 7, 100, *duplicate_ids_with_distinct_texts]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_copies(make_texts_df(spark, [])).isEmpty()


def test_chunks_cover_all_units_and_are_shift_resistant(spark):
    units = prose(2, 400).split()
    units_df = spark.createDataFrame(
        [(units,), (["new", "start", *units],), (["same"] * 100,)],
        "units array<string>",
    )
    original, shifted, uniform = (
        row[0] for row in units_df.select(chunk_spans(col("units"), 4, 32)).collect()
    )
    assert [
        i for span in original for i in range(span.start, span.start + span.size)
    ] == list(range(400))
    assert {span.start + 2 for span in original if span.start > 2} == {
        span.start for span in shifted if span.start > 4
    }
    assert len(original) > 40 and [span.size for span in uniform] == [32, 32, 32, 4]
