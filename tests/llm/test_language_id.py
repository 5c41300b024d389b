"""Tests for language identification by out-of-place n-gram distance, including accuracy on held-out documents."""

import re
import zlib
from collections import Counter

import pytest

from gevel.llm import language_id
from gevel.llm.corpus import DOCUMENTS
from gevel.llm.language_id import document_languages, fit_profiles, identify_languages
from tests.compare import assert_same_rows, collect_rows, read_table_rows
from tests.llm.made_up import (
    edge_case_documents,
    prose,
    make_texts_df,
    with_clashing_columns,
)

# Syllables for three synthetic languages.
LANGUAGES = {
    "aa": "ba de fi go hu".split(),
    "bb": "ba ré ço ßu xi".split(),
    "cc": "да ни 字 go ку".split(),
}


def make_labelled_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


def build_ngram_profile(text: str, size: int) -> dict[str, int]:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_predicts_language_of_held_out_documents(spark, samples):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(samples / "sf0.01", DOCUMENTS)
    }
    predictions = collect_rows(document_languages(spark, str(samples / "sf0.01")))
    assert sorted(row["doc_id"] for row in predictions) == sorted(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_distances_match_reference_implementation(spark):
    corpus = [
        (lang, prose(seed, 80, syllables))
        for lang, syllables in LANGUAGES.items()
        for seed in range(3)
    ]
    profiles = {
        lang: build_ngram_profile(
            " ".join(text for label, text in corpus if label == lang), 60
        )
        for lang in LANGUAGES
    }
    texts = [
        prose(n, n + 1, [*LANGUAGES.values()][n % 3] + ["ba", "Fi", "ni9"])
        for n in range(30)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        doc_profile = build_ngram_profile(text, 25).items()
        (best_distance, lang), (second_distance, _), _ = sorted(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else 60
                    for ngram, rank in doc_profile
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        expected.append(
            {
                "doc_id": doc_id,
                "lang_pred": lang,
                "score": 1 - best_distance / second_distance,
            }
        )
    fitted_profiles = fit_profiles(make_labelled_df(spark, corpus), size=60)
    assert_same_rows(
        identify_languages(make_texts_df(spark, texts), fitted_profiles, size=25),
        expected,
    )


def test_handles_edge_cases_ties_and_long_texts(spark):
    aa_text = prose(1, 300, LANGUAGES["aa"])
    cc_text = prose(2, 300, LANGUAGES["cc"])
    rows = [
        ("twin", aa_text),
        ("aa", aa_text),
        ("cc", cc_text),
        (None, "qqq"),
        ("mute", None),
        ("mute", "12 !"),
    ]
    profiles = fit_profiles(make_labelled_df(spark, rows))
    assert profiles.names == ["aa", "cc", "twin"]

    texts = edge_case_documents() + [
        (20, "12 … 🙂"),
        (21, aa_text),
        (22, f"{aa_text} {cc_text * 40}"),
        (23, "qqq"),
    ]
    result = collect_rows(
        identify_languages(with_clashing_columns(make_texts_df(spark, texts)), profiles)
    )
    predictions = {row["doc_id"]: (row["lang_pred"], row["score"]) for row in result}
    assert len(result) == len(texts) and all(0 <= row["score"] <= 1 for row in result)
    assert [predictions[doc_id] for doc_id in (1, 2, 3, 20, 21, 23)] == [
        ("und", 0)
    ] * 4 + [("aa", 0)] * 2
    assert predictions[22][0] == "cc"
    assert identify_languages(make_texts_df(spark, []), profiles).isEmpty()


def test_handles_no_languages_and_rejects_too_many(spark, monkeypatch):
    assert identify_languages(
        make_texts_df(spark, ["ba"]), fit_profiles(make_labelled_df(spark, []))
    ).first() == (0, "und", 0)
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="lang has 2 values"):
        fit_profiles(make_labelled_df(spark, [("aa", "ba"), ("bb", "ré")]))
