"""End-to-end CLI tests in which each command reads the output of the previous one."""

from itertools import count

import pytest

from gevel.llm import cli
from gevel.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from tests.compare import read_table_rows
from tests.llm.made_up import make_pages_df, prose, substitute_words, make_texts_df


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command on an input directory and returns its output directory."""
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    output_ids = count()

    def run_command(name: str, input_path, *options: str) -> str:
        output_path = str(tmp_path / f"output-{next(output_ids)}")
        cli.main([name, str(input_path), output_path, *options])
        return output_path

    return run_command


def test_pipeline_from_pages_to_packed_sequences(spark, samples, tmp_path, command):
    benchmark_text = read_table_rows(samples / "sf0.001", BENCHMARK)[0]["text"]
    texts = [
        prose(1, 99),
        f"{prose(1, 99)} ",
        substitute_words(prose(1, 99), 20, 40, 60),
        benchmark_text,
        prose(2, 30),
    ]
    pages = [
        (page_id, f"http://a.example/{page_id}", f"<article>{text}</article>")
        for page_id, text in enumerate(texts)
    ]
    make_pages_df(spark, pages).write.parquet(str(tmp_path / "pages"))

    documents_path = command(
        "extract", command("unarchive", command("archive", tmp_path / "pages"))
    )
    deduplicated_path = command(
        "drop-near-copies", command("drop-copies", documents_path), "--percent=60"
    )
    clean_path = command(
        "decontaminate",
        deduplicated_path,
        f"--benchmark={BENCHMARK.inside(samples / 'sf0.001')}",
    )
    (sequence,) = spark.read.parquet(
        command("pack", command("remove-repeated-lines", clean_path))
    ).collect()
    token_counts = spark.read.parquet(
        command("count-tokens", clean_path, "--rule=first")
    ).collect()
    assert {row.doc_id for row in token_counts} == {0, 4}
    assert {piece.doc_id: piece.length - 1 for piece in sequence.pieces} == {
        row.doc_id: row.n_tokens for row in token_counts
    }


def test_models_train_on_one_table_and_predict_on_another(
    spark, samples, tmp_path, command
):
    sample_dir = samples / "sf0.001"
    clean_ids = {
        row["doc_id"]
        for row in read_table_rows(sample_dir, LABELS)
        if row["quality"] and not row["toxic"]
    }
    clean_document = next(
        row
        for row in read_table_rows(sample_dir, DOCUMENTS)
        if row["doc_id"] in clean_ids
    )
    make_texts_df(spark, [clean_document["text"]]).write.parquet(str(tmp_path / "new"))

    examples_option = f"--examples={DOCUMENTS.inside(sample_dir)}"
    non_toxic_path = command(
        "drop-toxic",
        tmp_path / "new",
        examples_option,
        f"--labels={LABELS.inside(sample_dir)}",
    )
    (prediction,) = spark.read.parquet(
        command("identify-languages", non_toxic_path, examples_option)
    ).collect()
    assert prediction.lang_pred == clean_document["lang"]
