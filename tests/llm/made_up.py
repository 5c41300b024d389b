"""Synthetic text data for tests. All words, insults, addresses and malformed texts here are fictitious."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

# Internal and output column names used by the operators, which could collide with input columns.
CLASHING_COLUMNS = (
    "kept score predicted words document chunk chunks hash hashes spans bucket pivot component component_id keep_id "
    "key length offset start sequence_id ids row toxic fold training host path payload content listed_id parts"
).split()


def prose(seed, words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate seeded random text in ten-word sentences, with very few repeated words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=4)) + "." * (i % 10 == 9) for i in range(words)
    )


def substitute_words(text: str, *positions: int, seed=0) -> str:
    """Replace the words at the given positions with new tokens."""
    return " ".join(
        f"x{seed}y{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, null and duplicate ids, and one exact duplicate."""
    duplicate_row = (7, prose("twice", 40))
    blank_rows = [(1, None), (2, ""), (3, " \t\n"), (None, None)]
    unusual_rows = [
        (4, "🙂 İß\x00\xa0字"),
        (5, prose("long", 30_000)),
        (6, "a" * 70_000),
        (-(2**63), "one"),
    ]
    return [
        *blank_rows,
        *unusual_rows,
        duplicate_row,
        duplicate_row,
        (None, prose("nameless", 30)),
        (8, "first text"),
        (8, "second text"),
    ]


def make_texts_df(spark: SparkSession, rows, id_column: str = "doc_id") -> DataFrame:
    """Create a DataFrame from (id, text) pairs, or from plain texts using their zero-based index as the id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids = pa.array([row[0] for row in pairs], pa.int64())
    texts = pa.array([row[1] for row in pairs], pa.string())
    return spark.createDataFrame(pa.table({id_column: ids, "text": texts}))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def make_pages_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
