"""CLI for the operators; each command reads a shared directory and writes a new one: ``python -m gevel.llm --help``."""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame

from gevel.llm.decontamination import drop_contaminated
from gevel.llm.exact_dedup import drop_copies
from gevel.llm.html_extraction import extract_main_text
from gevel.llm.language_id import fit_profiles, identify_languages
from gevel.llm.line_dedup import remove_repeated_chunks
from gevel.llm.near_dedup import drop_near_copies
from gevel.llm.packing import build_sequences
from gevel.llm.token_counts import ALLOCATION_RULES, attribute_tokens
from gevel.llm.toxicity import drop_toxic, fit_toxicity
from gevel.llm.warc import pages_of, read_archives, write_archives
from gevel.session import start_session


def _extract(pages: DataFrame) -> DataFrame:
    return extract_main_text(pages).withColumnRenamed("page_id", "doc_id")


def _identify_languages(documents: DataFrame, examples: str) -> DataFrame:
    return identify_languages(
        documents, fit_profiles(documents.sparkSession.read.parquet(examples))
    )


def _drop_toxic(documents: DataFrame, examples: str, labels: str) -> DataFrame:
    spark = documents.sparkSession
    return drop_toxic(
        documents,
        fit_toxicity(spark.read.parquet(examples), spark.read.parquet(labels)),
    )


def _decontaminate(documents: DataFrame, benchmark: str) -> DataFrame:
    return drop_contaminated(documents, documents.sparkSession.read.parquet(benchmark))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m gevel.llm", description="Prepare text for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, operator: Callable, help_text: str) -> Callable:
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("input", help="folder or file to read")
        subparser.add_argument("output", help="new folder to write")
        subparser.set_defaults(operator=operator)
        return subparser.add_argument

    add_command("archive", write_archives, "write pages as WARC files")
    add_command("unarchive", pages_of, "read the responses in WARC files as pages")
    add_command("extract", _extract, "turn pages into documents of their main text")
    add_option = add_command(
        "identify-languages", _identify_languages, "predict each document's language"
    )
    add_option("--examples", required=True, help="documents whose lang is known")
    add_option = add_command(
        "drop-toxic", _drop_toxic, "keep the documents that are not toxic"
    )
    add_option(
        "--examples", required=True, help="the documents that the labels are about"
    )
    add_option("--labels", required=True, help="table of doc_id and toxic")
    add_command(
        "drop-copies", drop_copies, "keep one of the documents with the same text"
    )
    add_option = add_command(
        "drop-near-copies",
        drop_near_copies,
        "keep one of each group of similar documents",
    )
    add_option("--shingle-words", type=int, help="words in a shingle")
    add_option("--percent", type=int, help="least similarity of two linked documents")
    add_command(
        "remove-repeated-lines",
        remove_repeated_chunks,
        "remove the runs of lines that occurred before",
    )
    add_option = add_command(
        "decontaminate",
        _decontaminate,
        "keep the documents that overlap no benchmark item",
    )
    add_option("--benchmark", required=True, help="table of item_id and text")
    add_option = add_command(
        "count-tokens", attribute_tokens, "count the tokens of each line"
    )
    add_option(
        "--rule",
        choices=ALLOCATION_RULES,
        help="which line gets a token that crosses lines",
    )
    add_option("--tokenizer", help="a tokenizers file")
    add_command(
        "pack", build_sequences, "pack the documents' tokens into training sequences"
    )
    return parser


def main(arguments: list[str] | None = None) -> None:
    """Run one command. All input and output is Parquet, except for the WARC archives."""
    options = vars(_build_parser().parse_args(arguments))
    operator, input_path, output_path = (
        options.pop(name) for name in ("operator", "input", "output")
    )
    spark = start_session()
    input_df = (
        read_archives(spark, input_path)
        if operator is pages_of
        else spark.read.parquet(input_path)
    )
    if operator is write_archives:
        write_archives(input_df, output_path)
    else:
        operator(input_df, **options).write.parquet(output_path)
