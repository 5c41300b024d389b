"""Test that per-document results too large to broadcast are joined back without shuffling unaffected texts."""

import pytest
from pyspark.sql.functions import col, concat_ws, when

from gevel.llm import corpus
from gevel.llm.corpus import with_ids, without_ids
from gevel.llm.line_dedup import remove_repeated_chunks
from gevel.llm.warc import write_archives
from gevel.operators import joins
from tests.events import count_shuffle_bytes
from tests.llm.made_up import prose, with_clashing_columns

DOCUMENTS, TEXT_BYTES = 4_000, 64 * 64
SMALL_SHARE_BYTES = DOCUMENTS * TEXT_BYTES / 8


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    """Return synthetic documents of pseudorandom hex digits, so shuffle compression can't hide their size."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    text_expr = "concat_ws('', transform(sequence(1, 64), n -> sha2(concat(id, '-', n), 256))) AS text"
    spark.range(DOCUMENTS).selectExpr("id AS doc_id", text_expr).write.parquet(path)
    return with_clashing_columns(spark.read.parquet(path))


@pytest.fixture(autouse=True)
def beyond_broadcasting(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(corpus, "_SPLIT_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("choose", [with_ids, without_ids])
def test_filtering_by_ids_shuffles_only_listed_documents(spark, documents, choose):
    filtered_df = choose(
        documents, spark.range(0, DOCUMENTS, 20).toDF("doc_id"), DOCUMENTS // 20
    )
    rows = []
    assert (
        count_shuffle_bytes(spark, lambda: rows.extend(filtered_df.collect()))
        < SMALL_SHARE_BYTES
    )
    assert sorted(row.doc_id for row in rows) == [
        n for n in range(DOCUMENTS) if (n % 20 == 0) == (choose is with_ids)
    ]
    assert filtered_df.columns == documents.columns


def test_line_dedup_shuffles_only_documents_with_duplicate_lines(spark, documents):
    passage = "".join(f"\n{prose(seed, 4)}" for seed in range(24))
    input_df = documents.withColumn(
        "text", concat_ws("", "text", when(col("doc_id") % 20 == 0, passage))
    )
    rows = []
    assert (
        count_shuffle_bytes(
            spark, lambda: rows.extend(remove_repeated_chunks(input_df).collect())
        )
        < SMALL_SHARE_BYTES
    )
    assert sorted(row.doc_id for row in rows) == list(range(DOCUMENTS))
    assert sorted(row.doc_id for row in rows if row.removed_lines) == list(
        range(20, DOCUMENTS, 20)
    )


def test_archiving_shuffles_only_duplicate_pages(spark, documents, tmp_path):
    pages_df = documents.selectExpr(
        "doc_id AS page_id", "'http://a.example/' AS url", "text AS html"
    )
    duplicates_df = pages_df.filter("page_id % 30 = 1").withColumn(
        "page_id", -col("page_id")
    )
    assert (
        count_shuffle_bytes(
            spark,
            lambda: write_archives(
                pages_df.union(duplicates_df), str(tmp_path / "out")
            ),
        )
        < SMALL_SHARE_BYTES
    )
