"""Tests for text metrics against a Python reference, and for rule ordering and short-circuiting."""

from collections import Counter
from unicodedata import category

from pyspark.sql import functions as F

from footfall.llm.corpus import read_corpus
from footfall.llm.jobs import REPORTED_MEASURES, rule_verdicts
from footfall.llm.quality_rules import (
    RULES,
    QualityRule,
    first_failed_rule,
    evaluate_documents,
    filter_by_quality,
    order_rules,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_records,
    random_text,
    load_sample_documents,
)
from tests.support import assert_same_rows, rows


def reference_text_stats(text: str | None) -> tuple[int, ...]:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def passes_every_rule(text: str) -> bool:
    n_words, n_chars, n_symbols, n_repeated_lines, n_repeated_words = (
        reference_text_stats(text)
    )
    category_counts = Counter(map(category, b"".join(text.encode().split()).decode()))
    n_non_letters = sum(
        count for code, count in category_counts.items() if code[0] not in "LM"
    )
    n_lines = sum(bool(line.split()) for line in text.encode().split(b"\n"))
    has_low_repetition = (
        5 * n_repeated_words <= n_words and 2 * n_repeated_lines <= n_lines
    )
    return (
        n_words >= 10
        and has_low_repetition
        and max(20 * n_symbols, 2 * category_counts["Lu"], 2 * n_non_letters) <= n_chars
    )


def test_sample_metrics_match_reference_and_low_quality_text_is_rejected(
    spark, sample_dir, capsys
):
    results_df = rule_verdicts(spark, sample_dir)
    docs = load_sample_documents(sample_dir)
    expected_stats = [
        (doc["doc_id"], *reference_text_stats(doc["text"])) for doc in docs
    ]
    assert rows(results_df.drop("kept")) == [
        (*m, m[1] < 10 or 5 * m[5] > m[1]) for m in expected_stats
    ]
    expected_flags = [(doc["doc_id"], passes_every_rule(doc["text"])) for doc in docs]
    assert rows(results_df, "doc_id", "kept") == expected_flags
    labelled_df = results_df.join(read_corpus(spark, sample_dir, "labels"), "doc_id")
    outcomes = Counter(rows(labelled_df, "quality", "base_failed", "kept"))
    assert not any(failed and kept for _, failed, kept in outcomes)
    assert outcomes[1, False, False] <= 0.01 * outcomes[1, False, True]
    assert outcomes[0, False, True] < outcomes[0, False, False]
    results_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_metrics_match_reference_for_edge_cases_and_repetition_patterns(spark, odd):
    texts = ["a " * n for n in range(4, 8)] + [
        random_text(i, 60, "ab") for i in range(20)
    ]
    texts += [
        "a b c d e x a b c d e",
        "a b\n\n \n \na b\na b \na b\r",
        "ab c d e f a bc d e f",
    ]
    texts += [" ".join(random_text(i, 80, "ab").replace(" ", "")) for i in range(20)]
    records = list(enumerate(texts))
    for docs_df, input_records in (
        (make_documents_df(spark, records), records),
        (odd, edge_case_records()),
    ):
        metrics_df = evaluate_documents(docs_df, REPORTED_MEASURES).drop(
            "rejected_by", "kept"
        )
        assert_same_rows(
            metrics_df,
            [(record[0], *reference_text_stats(record[1])) for record in input_records],
        )


def test_each_rule_rejects_text_that_violates_it(spark):
    # One valid text, plus a synthetic violation of each rule.
    text = random_text(1, 100)
    text_by_rule = {
        None: text,
        "too_short": random_text(1, 9),
        "repeated_words": f"{text} {text[:150]}",
        "symbols": text.replace(" ", " | "),
        "capitals": text.upper(),
        "few_letters": " ".join(map(str, range(100))),
        "repeated_lines": "".join(
            f"{random_text(i, 5)}\nmenu\nhome\n" for i in range(9)
        ),
    }
    results_df = evaluate_documents(
        make_documents_df(spark, enumerate(text_by_rule.values()))
    )
    assert rows(results_df, "doc_id", "rejected_by") == list(enumerate(text_by_rule))
    assert set(text_by_rule) - {None} == {rule.name for rule in RULES}


def test_rules_are_ordered_by_new_rejections_per_cost(spark):
    def expensive_predicate(text):
        return F.length(F.sha2(F.repeat(text, 30_000), 256)) > 0

    rules = [
        QualityRule(
            "dear", lambda text, n_words: expensive_predicate(text) & (n_words <= 24)
        ),
        QualityRule("useless", lambda n_words: n_words < 0),
        QualityRule("cheap", lambda n_words: n_words <= 20),
    ]
    docs_df = make_documents_df(
        spark, [(i, random_text(i, i % 40 + 1)) for i in range(80)]
    )
    steps = [(step.rule.name, step.rejections) for step in order_rules(docs_df, rules)]
    assert steps == [("cheap", 40), ("dear", 8), ("useless", 0)]


def test_evaluation_short_circuits_after_first_failed_rule(spark):
    asserting_rule = QualityRule(
        "tripwire", lambda n_words: F.assert_true(n_words >= 10).isNotNull()
    )
    failed_rule = first_failed_rule(
        [RULES[0], asserting_rule], {"text": F.col("text")}
    ).alias("verdict")
    docs_df = make_documents_df(spark, [(1, "short"), (2, random_text(2, 20))])
    assert rows(docs_df.select("doc_id", failed_rule)) == [(1, "too_short"), (2, None)]


def test_filter_preserves_all_columns(odd, empty):
    assert rows(filter_by_quality(odd)) == rows(odd.filter("length(text) > 100"))
    assert rows(filter_by_quality(odd, [])) == rows(odd)
    assert rows(filter_by_quality(empty)) == []
