"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)``. All stages but the last are filters that return the retained rows
unchanged, with all their columns; the last returns one row per packed chunk. Nulls, duplicate rows, texts of any length
and empty tables are handled as each stage's operator defines: null texts are treated as empty, so one of them survives
deduplication and is packed as a single end token. When run as a script, it writes the sequences themselves::

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT [--work-dir FOLDER]
"""

import argparse
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from gevel.llm.corpus import BENCHMARK, DOCUMENTS
from gevel.llm.decontamination import drop_contaminated
from gevel.llm.exact_dedup import drop_copies
from gevel.llm.near_dedup import drop_near_copies
from gevel.llm.packing import build_sequences, plan_sequences
from gevel.llm.toxicity import fit_corpus_model, drop_toxic
from gevel.session import start_session
from gevel.sources.files import Folder, scratch_location


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, fit_corpus_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, 80% similarity threshold)."""
    return drop_near_copies(docs, shingle_words=5, percent=80)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item."""
    return drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 1024 tokens."""
    return plan_sequences(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    stages: Iterable[tuple[str, Callable]] = STAGES,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result as Parquet for the next stage to read.

    Results go to ``work_dir``, by default a new scratch location in the shared directory. Each completed stage writes a
    ``<name>.json`` manifest there with its input and output, so an interrupted run resumes after the last completed
    stage. The input tables must not change between runs. A ``work_dir`` created for different tables or a different
    stage order raises ``ValueError``.
    """
    work_folder = Folder(spark, work_dir or scratch_location(spark, "pipeline"))
    docs = DOCUMENTS.load(spark, sf_dir)
    source = Folder(spark, sf_dir).full_name()
    for name, stage in stages:
        if not work_folder.has(f"{name}.json"):
            output = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(work_folder / output)
            work_folder.write_json(f"{name}.json", {"input": source, "output": output})
        manifest = work_folder.read_json(f"{name}.json")
        if manifest["input"] != source:
            raise ValueError(
                f"{work_folder.location} holds the stage {name} of {manifest['input']}, not of {source}"
            )
        source = manifest["output"]
        docs = spark.read.parquet(work_folder / source)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new folder for the sequences with their token ids"
    )
    parser.add_argument(
        "--work-dir",
        help="shared folder for the stages' results; give it again to resume a run",
    )
    arguments = parser.parse_args()
    kept = run(start_session(), arguments.tables, STAGES[:-1], arguments.work_dir)
    build_sequences(kept).write.parquet(arguments.output)
