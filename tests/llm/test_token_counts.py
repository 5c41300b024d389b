"""Tests that each token in a document is attributed to exactly one section according to the allocation rule."""

import json
import os
from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, struct, transform
from tokenizers import Tokenizer

from gevel.llm.corpus import DOCUMENTS
from gevel.llm.token_counts import (
    ALLOCATION_RULES,
    attribute_tokens,
    field_sections,
    tokens_per_line,
)
from gevel.llm.tokenizing import DEFAULT_TOKENIZER
from tests.compare import assert_same_rows, collect_rows, read_table_rows
from tests.llm.made_up import edge_case_documents, make_texts_df, with_clashing_columns


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    """Load a tokenizer without its post-processor, which would trim spaces from the offsets."""
    return Tokenizer.from_str(
        json.dumps(
            json.loads(tokenizer_path(name).read_bytes()) | {"post_processor": None}
        )
    )


def brute_force(
    doc_id, sections: list[str], rule: str = "most", name: str = DEFAULT_TOKENIZER
) -> list[dict]:
    char_to_section = [index for index, text in enumerate(sections) for _ in text]
    offsets = (
        plain_tokenizer(name)
        .encode("".join(sections), add_special_tokens=False)
        .offsets
    )
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in offsets:
        spanned = char_to_section[start:end]
        assigned_section = {
            "first": spanned[0],
            "last": spanned[-1],
            "most": max(spanned, key=spanned.count),
        }[rule]
        token_counts[assigned_section] += 1
        crossing_counts[assigned_section] += spanned[0] != spanned[-1]
    rows, start = [], 0
    for index, text in enumerate(sections):
        counts = {
            "n_tokens": token_counts[index],
            "n_crossing": crossing_counts[index],
            "doc_tokens": len(offsets),
        }
        rows.append(
            {
                "doc_id": doc_id,
                "section": index,
                "start": start,
                "end": (start := start + len(text)),
            }
            | counts
        )
    return rows


def brute_force_by_line(rows) -> list[dict]:
    def split_lines(text: str) -> list[str]:
        *terminated, last = text.split("\n")
        return [f"{line}\n" for line in terminated] + [last] * (
            bool(last) or not terminated
        )

    return [
        row | {"name": "line"}
        for doc_id, text in rows
        for row in brute_force(doc_id, split_lines(text or ""))
    ]


def test_query_matches_tokenizer_offsets(spark, samples):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(samples / "sf0.001", DOCUMENTS)
    ]
    assert_same_rows(
        tokens_per_line(spark, str(samples / "sf0.001")), brute_force_by_line(rows)
    )


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_boundary_crossing_tokens_follow_allocation_rule(spark, rule, name):
    documents = [
        ["the inter", "nation", "", "al tr", "ade"],
        ["th", "at"],
        ["é🙂", "字 w", "o", "rd"],
        ["", "a", ""],
    ]
    sections_col = transform(
        "texts", lambda text: struct(lit("part").alias("name"), text.alias("text"))
    )
    df = spark.createDataFrame(
        list(enumerate(documents)), "doc_id int, texts array<string>"
    )
    expected = [
        row
        for doc_id, texts in enumerate(documents)
        for row in brute_force(doc_id, texts, rule, name)
    ]
    assert sum(row["n_crossing"] for row in expected) >= 3
    assert_same_rows(
        attribute_tokens(df, sections_col, rule, str(tokenizer_path(name))).drop(
            "name"
        ),
        expected,
    )


def test_supports_columns_as_sections(spark):
    df = spark.createDataFrame(
        [(1, "Why?", None, "Just so.")],
        "doc_id int, title string, lead string, body string",
    )
    result = collect_rows(attribute_tokens(df, field_sections("title", "lead", "body")))
    assert [(row["name"], row["end"]) for row in result] == [
        ("title", 5),
        ("lead", 6),
        ("body", 14),
    ]
    assert sum(row["n_tokens"] for row in result) == result[0]["doc_tokens"]


def test_edge_case_rows_are_counted_independently(spark):
    rows = edge_case_documents() + [(20, "a\n\n\nb\n"), (21, "\n")]
    documents_df = with_clashing_columns(make_texts_df(spark, rows))
    assert_same_rows(attribute_tokens(documents_df), brute_force_by_line(rows))
    null_sections = lit(None).cast("array<struct<name: string, text: string>>")
    assert [
        row["n_tokens"]
        for row in collect_rows(attribute_tokens(documents_df, null_sections))
    ] == [0] * len(rows)
    assert attribute_tokens(make_texts_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="rule"):
        attribute_tokens(documents_df, rule="split")
