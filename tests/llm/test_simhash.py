"""Tests for SimHash grouping against a brute-force pairwise comparison.

All texts and fingerprints are synthetic.
"""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from footfall.llm import golay
from footfall.llm.jobs import simhash_groups
from footfall.llm.simhash import (
    HOT_BUCKET_THRESHOLDS,
    SimHashConfig,
    find_near_duplicate_edges,
    group_by_simhash,
    drop_near_duplicates,
)
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    edge_case_records,
    random_text,
    load_sample_documents,
)
from tests.support import assert_same_rows, make_df, rows


def reference_fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + shingle_words]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges) -> dict[int, frozenset]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {node: frozenset(group) for node, group in groups.items()}


def find_close_pairs(fingerprints, max_distance=4):
    pairs = combinations(set(fingerprints), 2)
    return (
        pair
        for pair in pairs
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    )


def brute_force_groups(records, shingle_words):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text, shingle_words))
        for doc_id, text, *_ in records
    ]
    groups = components(
        fingerprints := [fp for _, fp in doc_fingerprints],
        find_close_pairs(fingerprints),
    )
    for doc_id, fp in doc_fingerprints:
        member_ids = (
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in groups[fp] and other_id is not None
        )
        component_id = min(member_ids, default=None)
        yield doc_id, f"{fp:016x}", component_id, doc_id == component_id


def to_signed_int64(values) -> np.ndarray:
    return np.array(list(values), np.uint64).view(np.int64)


def test_every_word_decodes_to_a_codeword_within_three_bits():
    words = np.arange(1 << 23)
    indices, syndromes = golay.decode(words)
    codewords = words[syndromes == 0]
    assert len(codewords) == 4096 and np.bitwise_count(codewords[1:]).min() == 7
    assert np.bitwise_count(words ^ codewords[indices]).max() == 3


def test_close_fingerprints_share_a_key_after_bucket_splits():
    rng = random.Random(0)
    for _ in range(400):
        fingerprint, distance = rng.getrandbits(64), rng.choice([1, 3, 4, 4])
        perturbed = fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(64), distance)
        )
        first, second = (
            golay.codeword_keys(to_signed_int64([fp]))
            for fp in (fingerprint, perturbed)
        )
        assert len(first[1]) <= 33
        for split in (golay.split_by_syndromes, golay.split_by_third_segment):
            first, second = split(*first), split(*second)
        assert np.intersect1d(first[1], second[1]).size


@pytest.mark.parametrize("crowded", [HOT_BUCKET_THRESHOLDS, (8, 10_000), (8, 40)])
def test_dense_cluster_groups_are_independent_of_hot_bucket_thresholds(spark, crowded):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    fingerprints = {rng.getrandbits(64) for _ in range(100)}
    for bit_positions in (range(64), range(0, 64, 3), range(43, 64)):
        for _ in range(250):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 11)))
            )
    fingerprints = to_signed_int64(fingerprints).tolist()
    edges = rows(
        find_near_duplicate_edges(
            make_df(spark, "fingerprint long", zip(fingerprints)), 4, crowded
        )
    )
    expected = components(fingerprints, find_close_pairs(fingerprints))
    assert components(fingerprints, edges) == expected
    assert max(map(len, expected.values())) > 200 and len(set(expected.values())) > 200


def test_large_component_is_connected_by_few_edges(spark):
    edges_df = find_near_duplicate_edges(spark.range(4096).toDF("fingerprint"), 4)
    assert len(set(components(range(4096), rows(edges_df)).values())) == 1
    assert edges_df.count() < 20 * 4096


@pytest.mark.parametrize(
    "text", [random_text(1, 90_000), "a" + " " * 600_000 + "B c", "=" * 600_000]
)
def test_fingerprints_long_texts_without_truncation(text):
    assert SimHashConfig(4).fingerprint(
        text.encode()
    ) % 2**64 == reference_fingerprint(text, 4)


def test_groups_exact_and_near_duplicates(spark):
    original = random_text(1, 900)
    records = [(n, replace_random_words(original, n, n % 4)) for n in range(60)]
    records += [(100 + n, random_text(100 + n, 50)) for n in range(20)] + [
        (200, original.upper())
    ]
    assert_same_rows(
        group_by_simhash(make_documents_df(spark, records)),
        brute_force_groups(records, 5),
    )


def test_incremental_batch_merges_into_existing_groups_without_their_texts(spark):
    old_records = [(n, random_text(n, 900)) for n in range(10, 30)] + [(30, None)]
    new_records = [
        (1, old_records[0][1]),
        (40, replace_random_words(old_records[1][1], 0, 1)),
        (41, random_text(41, 50)),
        (42, ""),
    ]
    schema = "doc_id long, fingerprint string, component_id long, kept boolean"
    docs_df = make_documents_df(spark, new_records)
    groups_df = group_by_simhash(
        docs_df, earlier=make_df(spark, schema, brute_force_groups(old_records, 5))
    )
    assert_same_rows(groups_df, brute_force_groups(old_records + new_records, 5))
    assert rows(drop_near_duplicates(docs_df, groups_df), "doc_id", "text") == [
        new_records[0],
        new_records[2],
    ]


def test_sample_groups_match_brute_force(spark, sample_dir):
    records = [
        (doc["doc_id"], doc["text"]) for doc in load_sample_documents(sample_dir)
    ]
    expected = list(brute_force_groups(records, 4))
    assert_same_rows(simhash_groups(spark, sample_dir), expected)
    assert not all(kept for *_, kept in expected)


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    groups_df = group_by_simhash(odd)
    assert_same_rows(groups_df, brute_force_groups(edge_case_records(), 5))
    assert rows(drop_near_duplicates(odd, groups_df)) == rows(
        odd.filter("(doc_id IN (4, 5)) IS NOT TRUE")
    )
    assert rows(group_by_simhash(empty)) == []


def test_rejects_unsupported_max_distance():
    with pytest.raises(ValueError, match="distances end at 4"):
        SimHashConfig(max_distance=5)
