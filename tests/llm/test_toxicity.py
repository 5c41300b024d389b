"""Tests that the compression-based classifier is accurate on held-out labels and uses only the full document text."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gevel.llm.corpus import DOCUMENTS, LABELS
from gevel.llm.toxicity import (
    fit_corpus_model,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    toxicity_scores,
)
from tests.compare import collect_rows, read_table_rows
from tests.llm.made_up import (
    edge_case_documents,
    prose,
    make_texts_df,
    with_clashing_columns,
)

# Nonsense words that stand in for real insults.
INSULTS = ["grobsnark", "plonkwit", "zurgleby", "quaffnox"]


def insulting(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(INSULTS) if n % 25 == 7 else word
        for n, word in enumerate(prose(seed, words).split())
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (insulting if n % 5 == 0 else prose)(n, 60 + n % 7 * 70) for n in range(200)
    ]
    return with_clashing_columns(
        make_texts_df(spark, [*texts, None, (None, insulting(0, 99))])
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    edge_case_labels = [(0, 1), (0, 0), (1, None), (None, 1), (200, 0), (999, 1)]
    return fit_toxicity(
        examples,
        make_labels_df(
            spark, [(n, int(n % 5 == 0)) for n in range(200)] + edge_case_labels
        ),
    )


def test_precision_and_recall_on_held_out_labels(spark, samples):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(samples / "sf0.1", LABELS)
    }
    scores = collect_rows(toxicity_scores(spark, str(samples / "sf0.1")))
    assert len(scores) == 10_000
    for row in scores:
        assert row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    outcomes = [
        (true_labels[row["doc_id"]], row["predicted"])
        for row in scores
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    tp, fn, fp = (outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1)))
    assert tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.97


def test_held_out_labels_and_metadata_do_not_leak_into_model(spark, samples, tmp_path):
    documents, labels = (
        read_table_rows(samples / "sf0.001", table) for table in (DOCUMENTS, LABELS)
    )
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)}
        for row in labels
    ]
    modified_documents = [
        row | {"lang": "x", "source": "y"} for row in reversed(documents)
    ]
    for table, rows in ((LABELS, flipped_labels), (DOCUMENTS, modified_documents)):
        schema = pq.read_schema(table.inside(samples / "sf0.001"))
        pq.write_table(pa.Table.from_pylist(rows, schema), table.inside(tmp_path))
    assert fit_corpus_model(spark, str(tmp_path)) == fit_corpus_model(
        spark, str(samples / "sf0.001")
    )


def test_detects_insults_late_in_text_and_in_unseen_inflections(spark, model):
    late_insults = f"{prose(1, 20_000)} {insulting(2, 200)}"
    inflected_insults = f"{prose(3, 40)} GROBSNARKS! plonkwitted, zurglebys"
    scores_df = score_toxicity(
        make_texts_df(spark, [late_insults, inflected_insults, prose(4, 20_000)]), model
    )
    assert [row["predicted"] for row in collect_rows(scores_df.orderBy("doc_id"))] == [
        1,
        1,
        0,
    ]


def test_edge_case_rows_are_not_toxic(spark, model, any_size):
    documents_df = with_clashing_columns(
        make_texts_df(spark, edge_case_documents() + [(20, insulting(1, 90))] * 2)
    )
    scores = {
        row["doc_id"]: row["score"]
        for row in collect_rows(score_toxicity(documents_df, model))
    }
    assert 0 < scores[1] == scores[2] == min(scores.values())
    clean_df = drop_toxic(documents_df, model)
    assert clean_df.columns == documents_df.columns and clean_df.count() == len(
        edge_case_documents()
    )
    assert drop_toxic(make_texts_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, examples, labels):
    model = fit_toxicity(examples, make_labels_df(spark, labels))
    assert score_toxicity(examples, model).filter("predicted = 1").isEmpty()


def test_max_examples_limits_training_set_size(spark):
    documents_df = make_texts_df(spark, map("word{}".format, range(300)))
    labels = [(n, 0) for n in range(300)]
    model = fit_toxicity(documents_df, make_labels_df(spark, labels), max_examples=40)
    assert 20 < len(model.dictionaries.ordinary.split()) <= 40
