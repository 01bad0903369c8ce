"""Tests for language identification: held-out accuracy and agreement with exact n-gram sets."""

import zlib
from collections import Counter

import numpy as np
import pytest

from footfall.llm.jobs import document_languages
from footfall.llm.language import (
    FilterShape,
    identify_languages,
    train_language_filters,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_records,
    random_text,
    load_sample_documents,
)
from tests.support import rows

# Synthetic languages, enough that each slot's bitmask needs more than one byte.
SYLLABLES_BY_LANGUAGE = {
    f"l{first}": [first + vowel for vowel in "aeiou"] for first in "bcdfghjklmn"
}


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in load_sample_documents(sample_dir)}
    predictions = rows(
        document_languages(spark, sample_dir),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    )
    assert [row[:2] for row in predictions] == [
        (i, zlib.crc32(b"%d" % i) % 4 == 2) for i in labels
    ]
    assert (
        np.mean([labels[i] == lang for i, held_out, lang, _ in predictions if held_out])
        > 0.97
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_supports_many_languages_and_scores_long_texts_in_full(spark):
    train_records = [
        (0, random_text(0, 400, syllables), lang, "")
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    ]
    filters = train_language_filters(make_documents_df(spark, train_records))
    test_records = [
        (1, random_text(1, 12, syllables).upper(), lang, "")
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    ]
    mixed_text = (
        random_text(2, 15_000, SYLLABLES_BY_LANGUAGE["lb"])
        + " "
        + random_text(3, 30_000, SYLLABLES_BY_LANGUAGE["ln"])
    )
    predictions_df = identify_languages(
        make_documents_df(spark, [*test_records, (2, mixed_text, "ln", "")]), filters
    )
    assert all(
        lang == lang_pred
        for lang, lang_pred in rows(predictions_df, "lang", "lang_pred")
    )


def test_two_thousand_languages_fit_the_memory_budget(spark):
    alphabets = {
        f"l{n}": [chr(0x4E00 + 4 * n + offset) for offset in range(4)]
        for n in range(2000)
    }
    train_records, test_records = (
        [
            (0, random_text(seed, 20, letters), lang, "")
            for lang, letters in alphabets.items()
        ]
        for seed in (0, 1)
    )
    filters = train_language_filters(
        make_documents_df(spark, train_records), FilterShape(max_bytes=1 << 22)
    )
    assert len(filters.languages) == 2000 and filters.slices.nbytes <= 1 << 22
    predictions_df = identify_languages(
        make_documents_df(spark, test_records[::10]), filters
    )
    assert all(
        lang == lang_pred
        for lang, lang_pred in rows(predictions_df, "lang", "lang_pred")
    )


def test_predictions_match_exact_sets_of_typical_ngrams(spark):
    def extract_ngrams(text):
        padded = f" {text} "
        return [
            padded[i : i + n] for n in (1, 3, 4) for i in range(len(padded) - n + 1)
        ]

    syllables = [
        *SYLLABLES_BY_LANGUAGE["lb"],
        *SYLLABLES_BY_LANGUAGE["lc"],
        *SYLLABLES_BY_LANGUAGE["ld"],
    ]
    texts = {
        f"l{n}": random_text(n, 400 - n, syllables[3 * n : 3 * n + 7]) for n in range(4)
    }
    counts_by_lang = {
        lang: Counter(extract_ngrams(text)) for lang, text in texts.items()
    }

    def is_typical(ngram, lang):
        frequencies = {
            name: counts[ngram] / counts.total()
            for name, counts in counts_by_lang.items()
        }
        return frequencies[lang] > 0 and frequencies[lang] >= 0.25 * max(
            frequencies.values()
        )

    filters = train_language_filters(
        make_documents_df(spark, [(0, t, lang) for lang, t in texts.items()])
    )
    test_df = make_documents_df(
        spark, [(n, random_text(n, 15, syllables[n : n + 6])) for n in range(10)]
    )
    predictions_df = identify_languages(test_df, filters)
    for text, lang, score in rows(predictions_df, "text", "lang_pred", "score"):
        exact_scores = {
            name: np.mean([is_typical(ngram, name) for ngram in extract_ngrams(text)])
            for name in texts
        }
        assert score == pytest.approx(exact_scores[lang]) == max(exact_scores.values())


def test_scores_correct_for_false_positives_in_overloaded_filter(spark):
    large_vocab_text = random_text(
        0, 2500, [a + b for a in "pqrstvwxyz" for b in "pqrstvwxyz"]
    )
    small_vocab_text = random_text(1, 30, SYLLABLES_BY_LANGUAGE["lb"])
    shape = FilterShape(orders=(4,), slot_bits=14, probes=2)
    docs_df = make_documents_df(
        spark, [(0, large_vocab_text, "rich", ""), (1, small_vocab_text, "poor", "")]
    )
    filters = train_language_filters(docs_df, shape)
    assert (
        filters.languages == ("rich", "poor") and filters.false_positive_rates[0] > 0.25
    )

    def extract_ngrams(text):
        return [f" {text} "[i : i + 4] for i in range(len(text) - 1)]

    text = (
        random_text(2, 300, SYLLABLES_BY_LANGUAGE["lb"])
        + " "
        + random_text(3, 2000, "cdfghjklmnaeiou")
    )
    exact_scores = [
        np.isin(extract_ngrams(text), extract_ngrams(train_text)).mean()
        for train_text in (large_vocab_text, small_vocab_text)
    ]
    assert filters.shares(text) == pytest.approx(exact_scores, abs=0.05)
    assert 0.1 < exact_scores[1] < filters.false_positive_rates[0]


def test_every_edge_case_row_gets_a_prediction(odd):
    predictions_df = identify_languages(odd, train_language_filters(odd))
    predictions = rows(predictions_df, "text", "lang_pred", "score", "verdict")
    assert len(predictions) == len(edge_case_records())
    for text, lang, score, passthrough_value in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert lang in ("en", "de") if has_letter else (lang, score) == ("und", 0)
        assert passthrough_value == "my verdict"


def test_empty_training_set_predicts_undetermined_language(odd, empty):
    filters = train_language_filters(empty)
    assert set(rows(identify_languages(odd, filters), "lang_pred", "score")) == {
        ("und", 0)
    }
    assert rows(identify_languages(empty, filters)) == []
