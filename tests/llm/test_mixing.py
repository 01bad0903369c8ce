"""Tests for source mixing against a reference that iteratively reallocates the word budget."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from footfall.llm import mixing
from footfall.llm.jobs import source_mix, training_mix
from footfall.llm.mixing import MixConfig, mix_documents, named_weights, plan_mix
from footfall.llm.ordering import with_prefix_sums
from footfall.session import staged
from tests.llm.support import (
    make_documents_df,
    edge_case_records,
    random_text,
    load_sample_documents,
)
from tests.support import make_df, rows


def reference_allocation(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_words = 1.5 * sum(source_sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_words * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped_weights
            if targets[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_on_target(plan_df, records):
    sizes_by_source = defaultdict(list)
    for text, source in records:
        sizes_by_source[source].append(len((text or "").encode().split()))
    targets = reference_allocation(
        {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    )
    sampled_words = Counter()
    plan_rows = rows(
        plan_df, "source", "size", "source_size", "target", "taken", "copies"
    )
    assert len(plan_rows) == len(records)
    for source, size, source_size, target, n_words, copies in plan_rows:
        assert (source_size, target) == (
            sum(sizes_by_source[source]),
            pytest.approx(targets[source]),
        )
        epochs = int(target // source_size) if source_size else 0
        assert n_words == size * copies and epochs <= copies <= min(epochs + 1, 2)
        sampled_words[source] += n_words
    for source, target in targets.items():
        assert (
            abs(sampled_words[source] - target)
            <= max(sizes_by_source[source]) / 2 + 1e-6
        )


def test_sample_mix_meets_targets_without_python_udfs(
    spark, sample_dir, capsys, monkeypatch
):
    def explain_and_stage(df, label):
        df.explain()
        return staged(df, label)

    monkeypatch.setattr(mixing, "staged", explain_and_stage)
    plan_df = source_mix(spark, sample_dir)
    assert_on_target(
        plan_df,
        [(doc["text"], doc["source"]) for doc in load_sample_documents(sample_dir)],
    )
    plan_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_edge_case_mix_matches_plan_regardless_of_row_order(odd):
    plan_df = plan_mix(odd, training_mix())
    assert_on_target(
        plan_df, [(text, source) for _, text, _, source in edge_case_records()]
    )
    assert rows(plan_df) == rows(plan_mix(odd.repartition(5), training_mix()))
    mixed_df = mix_documents(odd, training_mix())
    plan_rows = rows(plan_df, "doc_id", "source", "copies")
    expected = Counter(
        (i, source, "my key") for i, source, n in plan_rows for _ in range(n)
    )
    assert mixed_df.columns == odd.columns
    assert Counter(rows(mixed_df, "doc_id", "source", "key")) == expected


def test_selected_documents_match_reference_weighted_sampling(spark):
    texts = {i: random_text(i, 5 + i % 30) for i in range(300)}

    def sampling_key(i):
        hash_value = 42
        for part in (bytes(4), i.to_bytes(8, "little"), texts[i].encode()):
            hash_value = xxh64_intdigest(part, hash_value)
        return -math.log(((hash_value >> 12) + 0.5) / 2**52) / len(texts[i])

    remaining_words = 0.4 * sum(len(text.split()) for text in texts.values())
    expected = {}
    for i in sorted(texts, key=sampling_key):
        expected[i] = 1 + (len(texts[i].split()) / 2 < remaining_words)
        remaining_words -= len(texts[i].split())
    plan_df = plan_mix(
        make_documents_df(spark, texts.items()),
        MixConfig(F.lit(1), scale=1.4, quality=F.length),
    )
    assert dict(rows(plan_df, "doc_id", "copies")) == expected


def test_budget_cutoff_can_fall_between_identical_rows(spark):
    docs_df = make_documents_df(spark, [(1, random_text(1, 10))] * 1000)
    taken_counts = Counter(rows(plan_mix(docs_df, training_mix()), "taken"))
    assert taken_counts == {(10,): 500, (20,): 500}
    assert mix_documents(docs_df, training_mix()).count() == 1500


def test_higher_quality_documents_are_sampled_more_often(spark):
    texts = [
        random_text(i, 20).replace(" ", "#### " if i % 2 else " ") for i in range(600)
    ]
    records = [(i, text, "en", "web") for i, text in enumerate(texts)] + [
        (600, "x", "en", "ads")
    ]
    plan_df = plan_mix(
        make_documents_df(spark, records),
        MixConfig(named_weights({"web": 1}), scale=0.3),
    )
    sampled_counts = Counter(
        i % 2 for (i,) in rows(plan_df.filter("copies = 1"), "doc_id")
    )
    assert (
        sampled_counts[0] + sampled_counts[1] == 180
        and sampled_counts[0] > 3 * sampled_counts[1] > 0
    )
    assert rows(plan_df.filter("source = 'ads'"), "target", "copies") == [(0, 0)]


def test_prefix_sums_carry_across_range_partitions_of_skewed_group(spark):
    records = [("hot" if i % 3 else f"g{i % 7}", i, i % 5) for i in range(900)]
    sums_df = with_prefix_sums(
        make_df(spark, "g string, k int, n int", records), "g", "k", "n"
    )
    expected = [
        (g, k, n, sum(m for h, j, m in records if h == g and j < k))
        for g, k, n in records
    ]
    assert rows(sums_df) == sorted(expected)


def test_empty_input_returns_no_rows(empty):
    assert (
        rows(plan_mix(empty, MixConfig(F.lit(1))))
        == rows(mix_documents(empty, training_mix()))
        == []
    )
