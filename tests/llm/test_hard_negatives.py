"""Test mined triplets against brute-force scoring of all pairs. All vectors here are synthetic."""

import math
from operator import mul

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall.llm import hard_negatives
from footfall.llm.angular import (
    VectorBatch,
    WindowSearch,
    compute_angles,
    fit_centroids,
)
from footfall.llm.corpus import SCHEMAS
from footfall.llm.hard_negatives import MiningConfig, mine_hard_negatives
from footfall.llm.jobs import training_triplets
from tests.support import assert_same_rows, make_df, rows


def brute_force_negatives(records, anchor_modulus):
    valid_by_id = {}
    for vec_id, vector, label in records:
        if None in (vec_id, vector, label) or None in vector:
            continue
        if 256 * math.hypot(*vector) < 2**31 - 1:
            row = label, [math.floor(256 * x) for x in vector]
            valid_by_id[vec_id] = min(row, valid_by_id.get(vec_id, row))
    for anchor in (vec_id for vec_id in valid_by_id if vec_id % anchor_modulus == 0):
        label, vector = valid_by_id[anchor]
        scores = {
            other: sum(map(mul, vector, other_vector))
            for other, (_, other_vector) in valid_by_id.items()
        }
        ranked = sorted(
            valid_by_id.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        for positive in [other for other in ranked if valid_by_id[other][0] == label][
            :5
        ]:
            positive_score = scores[positive]
            candidates = (
                other
                for other in ranked
                if 30 * positive_score <= 100 * scores[other] <= 90 * positive_score
            )
            negatives = [
                other for other in candidates if valid_by_id[other][0] != label
            ][:10]
            for rank, negative in enumerate(negatives, 1):
                yield anchor, positive, rank, negative, positive_score, scores[negative]


def clustered(count, dim=12, noise_std=0.15):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(8, dim))[rng.integers(8, size=count)]
    points = centroids + noise_std * rng.normal(size=(count, dim))
    return points * rng.uniform(1, 1.2, (count, 1))


def make_vectors(components):
    angles = (
        compute_angles(fit_centroids(components, 8), components)
        .astype(np.float32)
        .astype(float)
    )
    ids = np.arange(len(components))
    return VectorBatch(
        ids, ids % 3, components, np.linalg.norm(components, axis=1), angles
    )


def run_mining(spark, records, anchor_modulus, mining=MiningConfig()):
    conflicting_cols = dict.fromkeys(
        ["vector", "norm", "windows", "shard", "score", "rank"], F.lit("mine")
    )
    df = (
        make_df(spark, SCHEMAS["embeddings"], records)
        .withColumns(conflicting_cols)
        .repartition(3)
    )
    return mine_hard_negatives(df, F.col("vec_id") % anchor_modulus == 0, mining)


@pytest.mark.parametrize(
    "width, size",
    [(1, 5), (2, 3), (2, 2000), (2, 5000), (2, 10**9), (12, 256), (300, 10**6)],
)
def test_bounds_hold_for_parallel_opposite_zero_and_huge_vectors(width, size):
    base = np.random.default_rng(1).integers(-size, size, (40, width))
    vectors = make_vectors(np.vstack([base, -base, base // 2, base + 1, 0 * base[:1]]))
    for group in [
        *vectors.runs(by_label=False),
        *(vectors[[index]] for index in vectors.ids),
    ]:
        (lower, upper), scores = vectors.score_bounds(group), vectors.scores(group)
        assert (scores == vectors.components.astype(object) @ group.components.T).all()
        assert (lower <= scores.min(axis=1)).all() and (
            scores.max(axis=1) <= upper
        ).all()


def test_search_prunes_most_pairs_of_clustered_vectors(monkeypatch):
    vectors = make_vectors(np.floor(256 * clustered(20_000)).astype(int))
    anchors = vectors[np.arange(50)]
    original_scores = VectorBatch.scores
    pair_counts = []
    self_scores = np.rint(anchors.norms**2).astype(int)

    def spy_scores(self, others):
        pair_counts.append(len(self.ids) * len(others.ids))
        return original_scores(self, others)

    monkeypatch.setattr(VectorBatch, "scores", spy_scores)
    search = WindowSearch(
        anchors, anchors.ids, (self_scores * 3 // 10, self_scores * 9 // 10), 10, False
    )
    for group in vectors.runs(by_label=False):
        search.offer(group)
    assert search.best().shape == (3, 500)
    assert sum(pair_counts) < 0.4 * 50 * 20_000


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(block_values=2000, sample_rows=5)]
)
def test_skewed_clusters_match_brute_force_for_any_block_size(spark, two_tasks, mining):
    vectors = clustered(1500).tolist()
    records = [(n, vectors[n if n % 3 else 0], min(n % 7, 3)) for n in range(1500)]
    expected = list(brute_force_negatives(records, 10))
    assert_same_rows(run_mining(spark, records, 10, mining), expected)
    assert len(expected) > 5000


def test_later_passes_emit_only_rows_that_outrank_earlier_results(
    spark, two_tasks, monkeypatch
):
    original_search_tiles = hard_negatives._search_tiles
    pass_results = []

    def spy_search_tiles(*args):
        pass_results.append(original_search_tiles(*args))
        return pass_results[-1]

    monkeypatch.setattr(hard_negatives, "_search_tiles", spy_search_tiles)
    # All negatives have the same score, so only the id tie-breaker can narrow the window.
    records = [(0, [1.0], 0), (1, [1.0], 0), *((n, [0.5], 1) for n in range(2, 20_000))]
    num_blocks = 4 * spark.sparkContext.defaultParallelism
    mining = MiningConfig(
        directions=1, block_values=2 * math.ceil(len(records) / num_blocks)
    )
    assert_same_rows(
        run_mining(spark, records, 10**6, mining), brute_force_negatives(records, 10**6)
    )
    assert len(pass_results) == 4 and pass_results[-1].count() < 80


def test_score_window_is_inclusive_and_ties_break_by_id(spark):
    scores = {1: 100, 5: 91, 7: 90, 6: 90, 8: 30, 9: 29}
    records = [
        (0, [1 / 256], 0),
        *((n, [s / 256], int(n > 1)) for n, s in scores.items()),
    ]
    expected = [(0, 1, 1, 6, 100, 90), (0, 1, 2, 7, 100, 90), (0, 1, 3, 8, 100, 30)]
    assert rows(run_mining(spark, records, 100)) == expected


def test_edge_case_rows_match_brute_force(spark):
    records = [
        (n, vector, n % 3) for n, vector in enumerate(clustered(30, 4, 1).tolist())
    ]
    vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [math.nan],
        [math.inf],
        [1e30],
        [8e6],
        [-0.001],
    ]
    records += [
        (40 + n, vector, n % 2) for n, vector in enumerate(2 * [*vectors, [0.5] * 9])
    ]
    records += [(None, [1.0], 1), (70, [1.0], None), records[2], (4, [9.0], 0)]
    records += [(-(2**63), [2.0], 1), (2**63 - 1, [1.0], 2), (80, [1.0], 99)]
    assert_same_rows(run_mining(spark, records, 2), brute_force_negatives(records, 2))


def test_single_precision_components_are_scaled_as_doubles(spark):
    # In single precision, ten times the float nearest to 0.7 would round up to 7.
    records = [
        (0, [1.0], 0),
        (1, [1.0], 0),
        (2, [0.7], 1),
        (3, [None], 1),
        (4, None, 1),
    ]
    df = make_df(spark, "vec_id int, embedding array<float>, label int", records)
    triplets = mine_hard_negatives(df, F.col("vec_id") == 0, MiningConfig(scale=10))
    assert rows(triplets) == [(0, 1, 1, 2, 100, 60)]


@pytest.mark.parametrize(
    "records", [[], [(0, [], 1)], [(1, [1.0], 1)], [(0, None, None)]]
)
def test_returns_empty_result_when_no_triplets_exist(spark, records):
    assert rows(run_mining(spark, records, 2)) == []


def test_sample_embeddings_match_brute_force(spark, large_dir):
    embeddings = pq.read_table(f"{large_dir}/embeddings.parquet").to_pydict()
    records = zip(embeddings["vec_id"], embeddings["embedding"], embeddings["label"])
    assert_same_rows(
        training_triplets(spark, large_dir), brute_force_negatives(records, 100)
    )
