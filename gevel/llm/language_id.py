"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams. Each document is assigned the language whose profile is nearest to
its own by out-of-place distance: the sum of rank differences over the document's n-grams. Training shuffles only
counts per language and n-gram, and prediction requires no shuffle.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, row_number

from gevel.llm.batches import sizes_to_offsets, map_batches, slice_text_batches
from gevel.llm.corpus import DOCUMENTS, in_fold, repartition_if_small, text_or_empty
from gevel.operators.evaluation import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# An n-gram of up to three code points is packed into a single integer.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """All language profiles, stored as parallel arrays sorted by ``gram``. ``language`` indexes into ``names``."""

    names: list[str]
    size: int
    gram: np.ndarray
    language: np.ndarray
    rank: np.ndarray

    def nearest(self, ranked_ngrams: np.ndarray) -> tuple[str, float]:
        """Return the language nearest to a document's profile and its relative margin over the second nearest."""
        if not len(ranked_ngrams) or not self.names:
            return UNDETERMINED, 0.0
        starts, ends = (
            np.searchsorted(self.gram, ranked_ngrams, side)
            for side in ("left", "right")
        )
        doc_ranks = np.repeat(np.arange(len(ranked_ngrams)), ends - starts)
        entry_indices = (
            np.arange(len(doc_ranks)) + (ends - np.cumsum(ends - starts))[doc_ranks]
        )
        # An n-gram missing from a profile gets the maximum penalty, which is the profile size.
        max_distance = self.size * len(ranked_ngrams)
        similarities = np.bincount(
            self.language[entry_indices],
            self.size - np.abs(self.rank[entry_indices] - doc_ranks),
            len(self.names),
        )
        best_distance, second_distance = np.sort(
            np.append(max_distance - similarities, max_distance)
        )[:2]
        return self.names[similarities.argmax()], (
            1 - best_distance / second_distance if second_distance else 0.0
        )


def fit_profiles(documents: DataFrame, size: int = 1_000) -> LanguageProfiles:
    """Fit a profile per ``lang`` from the ``size`` most frequent character 1- to 3-grams, using each text in full.

    Rows with a null language or no letters are ignored, and duplicate rows are each counted. Frequency ties are broken
    by n-gram length, then code point. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """

    def count_ngrams_by_language(batches):
        for batch in slice_text_batches(batches):
            for language in pc.unique(batch["lang"]):
                code_points, _ = _to_code_points(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                ngrams, counts = _count_ngrams(code_points)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    labeled = (
        repartition_if_small(documents)
        .filter("lang IS NOT NULL")
        .select("lang", text_or_empty())
    )
    partial_counts = map_batches(
        labeled, count_ngrams_by_language, "lang string, gram long, count long"
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    top_ngrams = materialize(
        total_counts.withColumn("place", rank).filter(col("place") <= size),
        names=count_if(col("place") == 1),
    )
    if top_ngrams.measures["names"] > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {top_ngrams.measures['names']} values, but at most {MAX_LANGUAGES} can be learned"
        )

    entries = top_ngrams.rows.toArrow().sort_by("gram")
    names, language_indices = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    return LanguageProfiles(
        names.tolist(),
        size,
        entries["gram"].to_numpy(),
        language_indices,
        entries["place"].to_numpy() - 1,
    )


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, size: int = 400
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based on its ``size`` most frequent n-grams.

    The score ranges from 0 (a tie, broken alphabetically) to 1. Null texts and texts without letters get 'und' with
    score 0, as do all texts if ``profiles`` is empty. Each row is classified independently, even if its ID is null or
    duplicated. Texts may have any length; empty input produces empty output.
    """
    size = min(size, profiles.size)

    def predict(code_points: np.ndarray) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(code_points)
        return profiles.nearest(ngrams[np.argsort(-counts, kind="stable")[:size]])

    def predict_batches(batches):
        for batch in slice_text_batches(batches):
            code_points, offsets = _to_code_points(batch["text"])
            languages, scores = zip(
                *(predict(code_points[start:end]) for start, end in pairwise(offsets))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    texts = repartition_if_small(documents).select(
        col("doc_id").cast("long"), text_or_empty()
    )
    return map_batches(
        texts, predict_batches, "doc_id long, lang_pred string, score double"
    )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and text offsets. Each text is space-padded, and non-letters become spaces."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lookup_table = np.bincount(code_points)
    unique_code_points = np.flatnonzero(lookup_table)
    lookup_table[unique_code_points] = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, unique_code_points)
    ]
    return lookup_table[code_points], sizes_to_offsets([len(text) for text in padded])


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts, with each word padded by a space on both sides."""
    is_letter = code_points != _SPACE
    bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    ngrams = [
        code_points[is_letter],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus, predict each document's language and flag the 25% held out from training."""
    documents = DOCUMENTS.load(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_profiles(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
