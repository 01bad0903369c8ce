"""Tests for graph, basket, Markov chain and ranking operators against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.jobs.audience.identity import stitch_visitors
from footfall.jobs.traffic.attribution import channel_removal_effects
from footfall.operators.baskets import find_frequent_pairs
from footfall.operators.graphs import connected_components, transitive_closure
from footfall.operators.markov import compute_removal_probabilities
from footfall.operators.ranking import number_rows
from footfall.session import session_option
from footfall.sql_definitions import definition
from tests.support import assert_same_rows, make_df, make_hit, rows, write_tables


def shortest_distances(node, edges):
    distances, frontier = {node: 0}, [node]
    for current in frontier:
        for target in {b for a, b in edges if a == current} - distances.keys():
            distances[target] = distances[current] + 1
            frontier.append(target)
    return distances


def test_transitive_closure_finds_shortest_paths_with_shortcuts_and_cycles(spark):
    edges = [(n, n + 1) for n in range(25)] + [
        (3, 9),
        (25, 20),
        (7, 7),
        (3, 4),
        (40, 41),
        (41, 40),
    ]
    expected = [
        (node, target, distance)
        for node in {a for a, _ in edges}
        for target, distance in shortest_distances(node, edges).items()
        if target != node
    ]
    paths = transitive_closure(
        make_df(spark, "node bigint, target bigint", [*edges, (50, None)])
    )
    assert_same_rows(paths, expected)


def test_connected_components_span_long_chains_and_star_graphs(spark):
    chain = random.Random(2).sample(range(1000), 300)
    components = [set(chain), set(range(2000, 2050)), {-1, -2}]
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in components[1]),
        (-1, -2),
        (-2, -1),
    ]
    labelled = rows(connected_components(make_df(spark, "a bigint, b bigint", edges)))
    actual = {
        frozenset(n for n, label in labelled if label == component_id)
        for _, component_id in labelled
    }
    assert actual == set(map(frozenset, components))
    assert len(labelled) == sum(map(len, components))


def test_identity_stitching_ignores_shared_accounts_and_visitors(spark, tmp_path):
    links = [
        (5, 1),
        (4, 1),
        (4, 2),
        (3, 2),
        (6, 3),
        (7, 3),
        (8, 3),
        (9, 4),
        (9, 5),
        (9, 6),
        (1, 6),
    ]
    hits = [
        make_hit(
            n, "2021-01-05 10:00", user_id=visitor, payload=f'{{"user-id": {account}}}'
        )
        for n, (visitor, account) in enumerate(links)
    ]
    persons = stitch_visitors(spark, write_tables(tmp_path, hits=hits), shared_above=2)
    singletons = [(visitor, visitor, 1) for visitor in (1, 6, 7, 8, 9)]
    assert_same_rows(persons, [(3, 3, 3), (4, 3, 3), (5, 3, 3), *singletons])


@pytest.mark.parametrize("ordinary_size", [2, 8, 1000])
def test_pair_counts_are_exact_for_any_basket_size_threshold(spark, ordinary_size):
    rng = random.Random(4)
    sizes = [rng.randrange(1, 6) for _ in range(80)] + [40, 50, 60, 70]
    baskets = [sorted(rng.sample(range(90), size)) for size in sizes]
    baskets += baskets[:5]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs = find_frequent_pairs(
        make_df(spark, "basket bigint, item bigint", items), ordinary_size
    )
    assert_same_rows(
        pairs, [(*pair, count) for pair, count in counts.items() if count > 1]
    )


def reference_conversion_probability(transitions, removed=None):
    outgoing, probs = Counter(), Counter(won=1.0)
    for (origin, _), count in transitions.items():
        outgoing[origin] += count
    for _ in range(3000):
        prev_probs, probs = probs, Counter(won=1.0)
        for (origin, state), count in transitions.items():
            probs[origin] += (
                (state != removed) * prev_probs[state] * count / outgoing[origin]
            )
    return probs["begin"]


def make_transitions_df(spark, transitions):
    records = [(*transition, count) for transition, count in transitions.items()]
    return make_df(spark, "origin string, state string, moves bigint", records)


@pytest.mark.parametrize("tile_states", [1, 3, 1000])
def test_removal_probabilities_match_iterative_solution_for_any_tile_size(
    spark, tile_states
):
    transitions = {
        ("begin", "a"): 5,
        ("a", "a"): 2,
        ("a", "b"): 4,
        ("a", "c"): 1,
        ("a", "won"): 1,
    }
    transitions |= {("b", "a"): 1, ("b", "won"): 2, ("b", "lost"): 1, ("c", "lost"): 1}
    transitions |= {
        ("b", "d"): 1,
        ("d", "d"): 1,
        ("d", "e"): 2,
        ("e", "d"): 1,
        ("e", "a"): 1,
    }
    probs = compute_removal_probabilities(
        make_transitions_df(spark, transitions), "begin", "won", tile_states
    )
    baseline = reference_conversion_probability(transitions)
    expected = [
        (state, baseline, reference_conversion_probability(transitions, state))
        for state in "abcde"
    ]
    assert_same_rows(probs.filter("length(state) = 1"), expected)


def test_large_random_markov_chain_matches_dense_solver(spark):
    rng, num_states = random.Random(4), 1000
    transitions = Counter()
    matrix = np.zeros((num_states, num_states))
    win_probs = np.zeros(num_states)
    for state in range(num_states):
        win_probs[state], successors = (state % 3 + 1) / 104, rng.sample(
            range(num_states), 5
        )
        matrix[state, successors] = 20 / 104
        transitions.update(
            {(f"m{state}", f"m{successor}"): 20 for successor in successors}
        )
        transitions.update(
            {(f"m{state}", "won"): state % 3 + 1, (f"m{state}", "lost"): 3 - state % 3}
        )
        transitions["begin", f"m{state}"] = 1

    def solve_without(*removed):
        remaining = np.setdiff1d(np.arange(num_states), removed)
        return (
            np.linalg.solve(
                np.eye(len(remaining)) - matrix[remaining][:, remaining],
                win_probs[remaining],
            ).sum()
            / num_states
        )

    probs = compute_removal_probabilities(
        make_transitions_df(spark, transitions), "begin", "won", tile_states=400
    )
    expected = [
        (f"m{n}", solve_without(), solve_without(n)) for n in range(99, num_states, 100)
    ]
    assert_same_rows(probs.filter("state LIKE 'm%99'"), expected)


def test_hub_with_thousands_of_rare_states_is_solved_exactly(spark):
    spokes = {f"m{n}": n % 3 + 1 for n in range(5000)}
    transitions = {("begin", "hub"): 40, ("hub", "won"): 10, ("hub", "lost"): 30}
    for spoke, count in spokes.items():
        transitions |= {("hub", spoke): count, (spoke, "hub"): count}
    probs = compute_removal_probabilities(
        make_transitions_df(spark, transitions), "begin", "won"
    ).filter("state LIKE 'm%'")
    assert_same_rows(
        probs, [(spoke, 0.25, 10 / (40 + n)) for spoke, n in spokes.items()]
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000, numPartitions=7).withColumn(
        "size", F.expr("if(id % 3 = 0, id, 0)")
    )
    with session_option(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        numbered = rows(number_rows(df, [F.desc("size"), "id"]), "row_no", "id")
    expected = sorted(range(5000), key=lambda n: (-n if n % 3 == 0 else 0, n))
    assert numbered == list(enumerate(expected))
