"""Classify toxicity by compression distance, comparing how well text compresses with toxic and ordinary dictionaries.

Labels apply to whole documents, but nearly all of a toxic document is ordinary text. Windows are therefore one word
long, and the toxic Zstandard dictionary is trained on only the most informative windows of each toxic document; the
ordinary dictionary holds the most frequent windows of the other documents. A window's *gain* is the number of bytes the
toxic dictionary saves over the ordinary one. The share of windows whose gain reaches each of several thresholds, over
the whole text or its worst passage, is converted to a probability that is calibrated on out-of-fold documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from gevel.functions.columns import alias_columns
from gevel.llm.batches import (
    WordCache,
    sizes_to_offsets,
    map_batches,
    release_memory_after,
)
from gevel.llm.corpus import (
    DOCUMENTS,
    LABELS,
    in_fold,
    repartition_if_small,
    split_words,
)
from gevel.operators.evaluation import Materialized, materialize, materialize_as_table
from gevel.operators.joins import lookup_join
from gevel.session import use_small_arrow_batches

# Dictionaries are trained once per held-out fold for calibration, and then once on all folds.
_NUM_FOLDS = 3
_TRAINING_SPLITS = range(_NUM_FOLDS + 1)
_CLASSES = ("toxic", "ordinary")

# An informative window occurs in at least two toxic documents and is at least this many times as likely there as in
# ordinary ones. The per-document cap keeps the rare words of a heavily duplicated document out of the dictionary.
_INFORMATIVE_ODDS_RATIO = 8
_INFORMATIVE_WINDOWS_PER_DOCUMENT = 3
_DICTIONARY_WINDOWS = 40_000

_GAIN_THRESHOLDS = (2, 3, 4, 5)
_PASSAGE_WINDOWS = 200
# Smoothing term added to the window count, so that one unusual word cannot determine the score of a short text.
_PRIOR_WINDOWS = 40
_RIDGE_PENALTY = 0.1

# Zstandard stores very short input uncompressed, so windows are padded with bytes that always compress.
_PADDING = bytes(32)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw content of the toxic and ordinary Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and a logistic regression on the share of windows that reach each gain threshold."""

    dictionaries: CompressionDictionaries
    intercept: float
    weights: tuple[float, ...]


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` hash-sampled documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Labels with a null id or value are ignored. For duplicate ids, the toxic label takes precedence and the
    lexicographically greatest text is used. Without any toxic examples, the model predicts nothing as toxic.
    """
    valid_labels_df = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    hash_bucket = pmod(xxhash64("doc_id"), max(valid_labels_df.count(), 1))
    candidates_df = (
        valid_labels_df.filter(hash_bucket < max_examples)
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("boolean").alias("toxic"))
    )
    sample_df = (
        candidates_df.orderBy(hash_bucket, "doc_id")
        .limit(max_examples)
        .withColumn("fold", pmod(F.hash("doc_id"), _NUM_FOLDS))
    )
    labelled_df = documents.select("doc_id", "text").join(
        broadcast(sample_df), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("doc_id", "toxic", "fold").agg(
        F.max("text").alias("text")
    )
    examples = materialize_as_table(deduplicated_df, **_document_counts_per_split())

    *fold_dictionaries, dictionaries = _train_dictionaries(examples)
    calibration_table = _compute_out_of_fold_shares(
        examples.rows, fold_dictionaries
    ).toArrow()
    shares = (
        pc.list_flatten(calibration_table["shares"])
        .to_numpy()
        .reshape(-1, len(_GAIN_THRESHOLDS))
    )
    intercept, *weights = _calibrate(
        shares, calibration_table["toxic"].to_numpy()
    ).tolist()
    return ToxicityModel(dictionaries, intercept, tuple(weights))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1 over its full text, and ``predicted`` (1 if score >= 0.5).

    Null and empty texts get the lowest score. Every row is scored independently, even if its id is null or duplicated.
    Texts may have any length; empty input gives empty output. Scoring needs no shuffle.
    """
    scored_df = repartition_if_small(documents).select(
        "doc_id", _build_score_column(documents.sparkSession, model).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, keeping all columns. Filtering needs no shuffle."""
    return repartition_if_small(documents).filter(
        _build_score_column(documents.sparkSession, model) < 0.5
    )


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    use_small_arrow_batches(spark)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def score_batches() -> Iterator[pa.Array]:
            gain_cache = _build_gain_cache(model.dictionaries)
            for words in batches:
                yield pa.array(
                    _logistic(
                        model.intercept
                        + _compute_threshold_shares(words, gain_cache) @ model.weights
                    )
                )

        return release_memory_after(score_batches())

    return score(split_words())


def _document_counts_per_split() -> dict[str, Column]:
    return {
        f"{label}_{split}": count_if(
            (col("toxic") == (label == "toxic")) & (col("fold") != split)
        )
        for label in _CLASSES
        for split in _TRAINING_SPLITS
    }


def _train_dictionaries(examples: Materialized) -> list[CompressionDictionaries]:
    window_col = explode(array_distinct(split_words())).alias("window")
    windows_df = repartition_if_small(examples.rows).select(
        "doc_id", "toxic", "fold", window_col
    )
    counts_df = materialize_as_table(
        windows_df.groupBy("window").agg(*alias_columns(**_document_counts_per_split()))
    ).rows

    def compute_split_weights(weight_fn) -> DataFrame:
        structs = (
            struct(*alias_columns(training=lit(split), weight=weight_fn(split)))
            for split in _TRAINING_SPLITS
        )
        return counts_df.select("window", inline(array(*structs))).filter("weight > 0")

    informative_df = lookup_join(
        windows_df.filter("toxic"),
        compute_split_weights(
            lambda split: _log_likelihood_ratio(split, examples.measures)
        ),
        ["window"],
    )
    rank = row_number().over(
        Window.partitionBy("doc_id", "training").orderBy(desc("weight"), "window")
    )
    top_per_doc_df = (
        informative_df.filter("fold != training")
        .withColumn("rank", rank)
        .filter(col("rank") <= _INFORMATIVE_WINDOWS_PER_DOCUMENT)
    )
    toxic_by_split = _select_top_windows(
        materialize(
            top_per_doc_df.groupBy("training", "window").agg(count("*").alias("weight"))
        ).rows
    )
    ordinary_by_split = _select_top_windows(
        compute_split_weights(lambda split: col(f"ordinary_{split}"))
    )
    return [
        CompressionDictionaries(
            _build_dictionary_content(toxic, set()),
            _build_dictionary_content(ordinary, set(toxic)),
        )
        for toxic, ordinary in zip(toxic_by_split, ordinary_by_split)
    ]


def _log_likelihood_ratio(split: int, totals: dict[str, int]) -> Column:
    """Return the log-likelihood ratio of a window's per-class document counts against equal rates.

    The result is null for windows that are not informative.
    """
    counts = [col(f"{label}_{split}") for label in _CLASSES]
    class_sizes = [totals[f"{label}_{split}"] + 1 for label in _CLASSES]
    pooled_rate = sum(counts) / sum(class_sizes)
    llr = sum(
        when(n > 0, n * log(n / (size * pooled_rate))).otherwise(0)
        for n, size in zip(counts, class_sizes)
    )
    return when(
        (counts[0] > 1)
        & (
            counts[0] * class_sizes[1]
            >= _INFORMATIVE_ODDS_RATIO * counts[1] * class_sizes[0]
        ),
        llr,
    )


def _select_top_windows(weighted_df: DataFrame) -> list[list[str]]:
    """Return the top ``_DICTIONARY_WINDOWS`` windows of each training split, by descending weight."""
    split_dfs = (
        weighted_df.filter(col("training") == split).orderBy(desc("weight"), "window")
        for split in _TRAINING_SPLITS
    )
    return [
        df.limit(_DICTIONARY_WINDOWS).toArrow()["window"].to_pylist()
        for df in split_dfs
    ]


def _build_dictionary_content(windows: list[str], excluded: set[str]) -> bytes:
    """Join windows into dictionary content with the highest-weighted last, where back-references are cheapest."""
    return f" {' '.join(window for window in reversed(windows) if window not in excluded)}{' ' * 8}".encode()


def _compute_out_of_fold_shares(
    examples: DataFrame, dictionaries: list[CompressionDictionaries]
) -> DataFrame:
    """Return each example's label and its ``shares``, computed with the dictionaries trained without its fold."""

    def compute_shares(batches):
        # Rows are sorted by fold, so only one fold's dictionaries and gains are cached at a time.
        get_gain_cache = lru_cache(1)(
            lambda fold: _build_gain_cache(dictionaries[fold])
        )
        for batch in batches:
            for fold in pc.unique(batch["fold"]).to_pylist():
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                yield pa.record_batch(
                    {
                        "toxic": fold_batch["toxic"],
                        "shares": list(
                            _compute_threshold_shares(
                                fold_batch["words"], get_gain_cache(fold)
                            )
                        ),
                    }
                )

    words_df = (
        repartition_if_small(examples)
        .sortWithinPartitions("fold")
        .select("toxic", "fold", split_words().alias("words"))
    )
    return map_batches(words_df, compute_shares, "toxic boolean, shares array<double>")


def _build_gain_cache(dictionaries: CompressionDictionaries) -> WordCache:
    compress_toxic = _build_compressor(dictionaries.toxic).compress
    compress_ordinary = _build_compressor(dictionaries.ordinary).compress

    def compute_gains(words: pa.Array) -> pa.Array:
        windows = (b" %b %b" % (word, _PADDING) for word in words.to_pylist())
        return pa.array(
            [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ],
            pa.int16(),
        )

    return WordCache(compute_gains)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=23,
        hash_log=19,
        chain_log=19,
        search_log=6,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compute_threshold_shares(words: pa.Array, gain_cache: WordCache) -> np.ndarray:
    """Return, per document and gain threshold, the square root of the percentage of windows that reach the threshold.

    The percentage is the higher of the whole text's and the worst passage's. A long text will contain a bad passage by
    chance, so a passage counts only the hits in excess of what chance would give at the text's overall rate.
    """
    gains = gain_cache(words.flatten()).to_numpy()
    word_counts = pc.list_value_length(words).to_numpy()
    doc_offsets = sizes_to_offsets(word_counts)
    columns = []
    log_passages = np.log(np.maximum(word_counts / _PASSAGE_WINDOWS, 1))
    for threshold in _GAIN_THRESHOLDS:
        hits = np.flatnonzero(gains >= threshold)
        doc_idx = np.searchsorted(doc_offsets, hits, "right") - 1
        overall_rate = np.bincount(doc_idx, minlength=len(word_counts)) / (
            word_counts + _PRIOR_WINDOWS
        )

        passage_ends = np.minimum(hits + _PASSAGE_WINDOWS, doc_offsets[doc_idx + 1])
        max_passage_hits = np.zeros(len(word_counts))
        np.maximum.at(
            max_passage_hits,
            doc_idx,
            np.searchsorted(hits, passage_ends) - np.arange(len(hits)),
        )
        expected_hits = overall_rate * _PASSAGE_WINDOWS
        expected_max_hits = (
            expected_hits + np.sqrt(2 * expected_hits * log_passages) + log_passages / 3
        )
        columns.append(
            np.maximum(
                overall_rate, (max_passage_hits - expected_max_hits) / _PASSAGE_WINDOWS
            )
        )
    return np.sqrt(100 * np.column_stack(columns))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _calibrate(shares: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression with non-negative feature weights, and return its intercept and weights."""
    # Add the empty text as an extra ordinary example. Sorting the rows makes the sums independent of input order.
    rows = np.vstack([np.column_stack([labels, shares]), np.zeros(shares.shape[1] + 1)])
    rows, row_counts = np.unique(rows, axis=0, return_counts=True)
    targets = rows[:, 0]
    features = np.column_stack([np.ones(len(rows)), rows[:, 1:]])
    while True:
        weights = np.zeros(features.shape[1])
        for _ in range(30):
            probs = _logistic(features @ weights)
            hessian = (
                features.T * (row_counts * probs * (1 - probs))
            ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
            weights -= np.linalg.solve(
                hessian,
                features.T @ (row_counts * (probs - targets))
                + _RIDGE_PENALTY * weights,
            )
        if weights[1:].min() >= 0:
            return weights
        features[:, 1 + weights[1:].argmin()] = 0


def held_out() -> Column:
    """Return a predicate for the fifth of the documents whose labels are held out for testing."""
    return in_fold(0, 5)


def fit_corpus_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on a corpus, excluding the held-out labels."""
    return fit_toxicity(
        DOCUMENTS.load(spark, data_dir),
        LABELS.load(spark, data_dir).filter(~held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag whether its label was held out from training."""
    scores_df = score_toxicity(
        DOCUMENTS.load(spark, data_dir), fit_corpus_model(spark, data_dir)
    )
    return scores_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )
