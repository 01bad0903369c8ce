"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from footfall.llm import near_duplicates
from footfall.llm.jobs import near_duplicate_groups
from footfall.llm.minhash import ParityTable, SimilarityConfig
from footfall.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from footfall.operators import joins
from footfall.session import session_option
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    random_text,
    load_sample_documents,
)
from tests.support import rows


def make_shingle_set(text: str | None, shingle_words: int) -> set[bytes]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    return {b" ".join(words[start : start + shingle_words]) for start in starts}


def brute_force_groups(records: list[tuple], shingle_words: int) -> list[tuple]:
    shingle_sets = {
        doc_id: make_shingle_set(text, shingle_words) for doc_id, text in records
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        sizes = len(shingles_a), len(shingles_b)
        if min(sizes) >= 0.7 * max(sizes) > 0 and 9 * len(
            shingles_a & shingles_b
        ) >= 4 * sum(sizes):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (i, len(shingle_sets[i]), min(group), i == min(group))
        for i, group in groups.items()
    )


def test_sample_groups_match_brute_force(spark, sample_dir):
    records = [
        (doc["doc_id"], doc["text"]) for doc in load_sample_documents(sample_dir)
    ]
    assert rows(near_duplicate_groups(spark, sample_dir)) == brute_force_groups(
        records, 2
    )


def test_handles_threshold_boundary_letter_case_and_short_texts(spark):
    texts = [
        *("a b c d e", "a b c d e f", "g h i j", "g h i j k"),
        *(
            "One",
            " oNE\n",
            "one one",
            "É x",
            "é x",
            "p q r",
            "p q r",
            "",
            " ",
            None,
            None,
        ),
    ]
    records = list(enumerate(texts))
    actual = rows(
        group_near_duplicates(
            make_documents_df(spark, records), SimilarityConfig(shingle_words=2)
        )
    )
    assert actual == brute_force_groups(records, 2)
    assert [
        (doc_id, component_id) for doc_id, _, component_id, kept in actual if not kept
    ] == [(1, 0), (5, 4)]


def test_chains_and_dense_clusters_near_threshold_match_brute_force(spark):
    base_text = random_text(1, 200)
    chain = [random_text(2, 200)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 4))
    variants = [
        replace_random_words(replace_random_words(base_text, i % 12, 3), 100 + i, i % 5)
        for i in range(150)
    ]
    records = list(enumerate([*variants, *reversed(chain), *[random_text(3, 50)] * 40]))
    actual = rows(
        group_near_duplicates(make_documents_df(spark, records), block_members=8)
    )
    assert actual == brute_force_groups(records, 5)
    assert 5 < sum(kept for *_, kept in actual) < 100


def make_templated_page(page_id: int, n_body_words: int = 26, borrowed: int = 0) -> str:
    """Return a fixed template plus a body whose first `borrowed` words match an adjacent page."""
    body_words = (
        f"w{page_id // 2 * 2 if i < borrowed else page_id}x{i}"
        for i in range(n_body_words)
    )
    return " ".join([*(f"t{i}" for i in range(200)), *body_words])


def test_shared_template_does_not_cause_quadratic_candidate_pairs(spark, monkeypatch):
    original_confirmed = near_duplicates._confirmed
    candidate_counts = []

    def count_and_confirm(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    docs_df = make_documents_df(
        spark,
        [(i, make_templated_page(i, borrowed=5 * (i < 100))) for i in range(1000)],
    )
    groups_df = group_near_duplicates(docs_df, SimilarityConfig(shingle_words=2))
    expected = [(i, i - i % 2 if i < 100 else i) for i in range(1000)]
    assert rows(groups_df, "doc_id", "component_id") == expected
    assert sum(candidate_counts) < 10 * 1000


@pytest.mark.parametrize("block_members", [16, 128])
def test_templated_pages_around_threshold_match_brute_force(spark, block_members):
    records = [
        (i, make_templated_page(i, 24 + i * 7 % 19, i // 2 % 12)) for i in range(300)
    ]
    docs_df = make_documents_df(spark, records)
    similarity = SimilarityConfig(shingle_words=2)
    actual = rows(group_near_duplicates(docs_df, similarity, block_members))
    assert actual == brute_force_groups(records, 2)
    assert 100 < sum(kept for *_, kept in actual) < 280


def test_deduplicates_with_broadcast_joins_disabled(spark, monkeypatch):
    docs_df = make_documents_df(
        spark,
        [
            (i, replace_random_words(random_text(i % 20, 200), i, i // 20))
            for i in range(60)
        ],
    )
    monkeypatch.setattr(joins, "_BROADCAST_IDS", 0)
    with session_option(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert rows(drop_near_duplicates(docs_df), "doc_id") == list(zip(range(20)))


def test_signatures_estimate_the_jaccard_similarity():
    similarity = SimilarityConfig(shingle_words=2)
    text = random_text(1, 3000)
    for n_edits in (0, 100, 300, 1000):
        pair = text, replace_random_words(text, n_edits, n_edits)
        shingles_a, shingles_b = (make_shingle_set(doc, 2) for doc in pair)
        signature_a, signature_b = (
            similarity.signature(similarity.hashes(doc.encode())) for doc in pair
        )
        jaccard = len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        assert np.mean(signature_a == signature_b) == pytest.approx(jaccard, abs=0.08)


def test_parity_bitmaps_of_different_lengths_have_no_false_negatives():
    similarity = SimilarityConfig(shingle_words=2)
    words = random_text(1, 300).split()
    texts = [
        replace_random_words(" ".join(words[: 220 + i]), i, i % 25).encode()
        for i in range(80)
    ]
    sizes, bitmaps = zip(*map(similarity.parity, texts))
    assert len(set(map(len, bitmaps))) > 1
    table = ParityTable(similarity, sizes, bitmaps)
    shingle_sets = list(map(similarity.shingles, texts))
    true_pairs = {
        (a, b)
        for a, b in np.ndindex(80, 80)
        if similarity.are_linked(shingle_sets[a], shingle_sets[b])
    }
    candidate_pairs = {
        (a, b) for a in range(80) for b in table.possible_partners(a, np.arange(80))
    }
    assert true_pairs <= candidate_pairs and len(candidate_pairs) < 1.5 * len(
        true_pairs
    )


def test_keeps_edge_case_rows_except_exact_duplicate(odd):
    actual = rows(group_near_duplicates(odd), "doc_id", "component_id", "kept")
    assert actual == [(doc_id, doc_id, True) for (doc_id,) in rows(odd, "doc_id")]
    assert rows(drop_near_duplicates(odd)) == rows(odd.distinct())


def test_empty_input_returns_no_rows(empty):
    assert rows(drop_near_duplicates(empty)) == []
