"""Tests that the Bloom filter split preserves all rows, with no false negatives and few false positives."""

import pytest
from pyspark.sql.functions import lit, nullif

from gevel.operators import joins
from gevel.operators.bloom import split_by_bloom_filter


@pytest.fixture
def rows(spark, monkeypatch):
    """Rows with a narrower key type than the lookup keys, one null key, and columns that clash with the filter's."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    return spark.range(20_000).selectExpr(
        "CAST(nullif(id, 0) AS int) AS key", "'x' AS block", "'y' AS word_0"
    )


def test_has_no_false_negatives_and_few_false_positives(spark, rows):
    keys_df = spark.range(0, 20_000, 20).select(nullif("id", lit(0)).alias("key"))
    candidates_df, unmatched_df = split_by_bloom_filter(rows, keys_df, 1_000)
    candidate_keys, unmatched_keys = (
        [row.key for row in df.collect()] for df in (candidates_df, unmatched_df)
    )
    assert candidates_df.columns == unmatched_df.columns == rows.columns
    assert (
        len(candidate_keys + unmatched_keys)
        == len({*candidate_keys, *unmatched_keys})
        == 20_000
    )
    assert {None, *range(20, 20_000, 20)} <= set(candidate_keys) and len(
        candidate_keys
    ) < 1_100


@pytest.mark.parametrize("count", [0, 100, 4_000])
def test_skips_filtering_when_keys_are_few_or_filter_is_too_large(spark, rows, count):
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows, spark.range(count).toDF("key"), count
    )
    assert candidates_df is rows and unmatched_df.isEmpty()
