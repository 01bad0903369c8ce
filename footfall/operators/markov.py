"""Absorbing Markov chains: the probability of reaching a goal, with and without each state.

Removing a state loses exactly the walks that pass through it, so a few entries of the fundamental
matrix (expected visits) give the removal effect of every state at once. That matrix is dense, so it
is only computed for the densely connected core of the chain:

1. Eliminate an independent set of low-degree states, replacing each path through one with a direct
   transition. This causes little fill-in, and repeats while a round removes enough of the states.
2. Solve the remaining core, whatever its size, in tiles with `tiled_walks`.
3. Restore the eliminated states in reverse order. Each needs only the expected visits between its
   own neighbours, in the opposite direction to its bypass paths (Takahashi, Fagan and Chin, 1973).

A long tail of rare states around a few hubs takes one or two rounds, each linear in the number of
transitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import join_skewed
from footfall.operators.shaping import sum_by
from footfall.operators.tiled_walks import expected_visits
from footfall.session import staged

TILE_STATES = 512

# The first limit caps the bypass paths (in-degree * out-degree) of an eliminated state. The second
# is the fraction of states a round must remove, which keeps the number of rounds logarithmic.
_MAX_ELIMINATION_ROUNDS = 25
_MIN_ELIMINATION_FRACTION = 1 / 32

_TRANSITION_KEY = ["origin", "state"]
_EPSILON = 1e-15


def compute_removal_probabilities(
    transition_counts: DataFrame, start: str, goal: str, tile_states: int = TILE_STATES
) -> DataFrame:
    """Compute the probability of reaching `goal` from `start`, with and without each state.

    Returns one row per `state`, with the baseline probability in `base` and the probability after
    removing that state in `without`.

    `transition_counts` holds the number of `moves` from each `origin` to each `state`. A state with
    no outgoing transitions is absorbing. The result is exact and does not depend on `tile_states`.
    """
    transitions = staged(
        _transition_probabilities(transition_counts, start, goal), "chain"
    )
    rounds = []
    while (num_states := transitions.select("state").distinct().count()) > tile_states:
        to_eliminate = staged(
            _select_states_to_eliminate(transitions, [start, goal], len(rounds)),
            "bypassed",
        )
        if to_eliminate.count() < num_states * _MIN_ELIMINATION_FRACTION:
            break
        rounds.append(
            staged(_build_bypass_paths(transitions, to_eliminate), "bypasses")
        )
        transitions = staged(_eliminate_states(transitions, rounds[-1]), "chain")

    required_pairs = transitions.selectExpr(
        "stack(2, state, origin, state, state) AS (origin, state)"
    )
    visits = staged(
        expected_visits(transitions, required_pairs.distinct(), tile_states), "visits"
    )
    origin, state = map(F.col, _TRANSITION_KEY)
    (base_prob,) = visits.filter((origin == start) & (state == goal)).select(
        "visits"
    ).first() or [0.0]
    for bypass_paths in reversed(rounds):
        visits = staged(
            visits.unionByName(_restore_eliminated_visits(bypass_paths, visits)),
            "visits",
        )

    from_start = visits.filter(origin == start).selectExpr(
        "state", "visits AS from_start"
    )
    self_visits = visits.filter(origin == state).selectExpr(
        "state", "visits AS from_itself"
    )
    to_goal = visits.filter(state == goal).selectExpr(
        "origin AS state", "visits AS to_goal"
    )
    remaining_prob = F.lit(base_prob) - F.expr("from_start / from_itself * to_goal")
    removal_prob = F.when(remaining_prob < _EPSILON, 0.0).otherwise(remaining_prob)
    return (
        from_start.join(self_visits, "state")
        .join(to_goal, "state")
        .select("state", F.lit(base_prob).alias("base"), removal_prob.alias("without"))
    )


def _transition_probabilities(
    transition_counts: DataFrame, start: str, goal: str
) -> DataFrame:
    """Normalize transition counts into probabilities, stored in `weight`.

    Expected visits are computed for the reverse of each transition. Zero-weight transitions to
    `start` and from `goal` are added so that the visits from `start` and to `goal` are included.
    """
    outgoing_totals = transition_counts.groupBy("origin").agg(
        F.sum("moves").alias("leaving")
    )
    observed = join_skewed(transition_counts, outgoing_totals, ["origin"])
    observed = observed.selectExpr(*_TRANSITION_KEY, "moves / leaving AS weight")
    states = transition_counts.select(
        F.explode(F.array(*_TRANSITION_KEY)).alias("state")
    ).distinct()
    to_start = states.select("state", F.lit(start), F.lit(0.0))
    from_goal = states.select(F.lit(goal), "state", F.lit(0.0))
    return sum_by(
        observed.union(to_start).union(from_goal), _TRANSITION_KEY, ["weight"]
    )


def _select_states_to_eliminate(
    transitions: DataFrame, protected: list[str], seed: int
) -> DataFrame:
    """Return, as `via`, the states whose elimination cost is low and below all their neighbours'."""
    adjacency = transitions.filter("origin != state").selectExpr(
        "stack(2, origin, state, true, state, origin, false) AS (via, neighbour, leaves)"
    )
    adjacency = adjacency.filter(~F.col("via").isin(protected))
    cost = f"struct(count_if(leaves) * count_if(NOT leaves) ways, xxhash64({seed}, via), via) cost"
    costs = (
        adjacency.groupBy("via")
        .agg(F.expr(cost))
        .filter(F.col("cost.ways") <= _MAX_ELIMINATION_ROUNDS)
    )
    neighbour_costs = join_skewed(
        adjacency, costs.toDF("neighbour", "rival_cost"), ["neighbour"]
    )
    min_costs = neighbour_costs.groupBy("via").agg(F.min("rival_cost").alias("lowest"))
    return (
        costs.join(min_costs, "via", "left")
        .filter("(lowest < cost) IS NOT TRUE")
        .select("via")
    )


def _build_bypass_paths(transitions: DataFrame, to_eliminate: DataFrame) -> DataFrame:
    """Return every `origin` -> `via` -> `state` path through a state in `to_eliminate`.

    `stays` is the expected number of consecutive visits to `via`, given its self-loop.
    """
    self_loops = transitions.filter("origin = state").selectExpr(
        "state AS via", "weight"
    )
    stays = to_eliminate.join(self_loops, "via", "left").selectExpr(
        "via", "1 / (1 - nvl(weight, 0)) AS stays"
    )
    non_loops = transitions.filter("origin != state")
    incoming = non_loops.selectExpr("origin", "state AS via", "weight AS entering")
    outgoing = non_loops.selectExpr("origin AS via", "state", "weight AS leaving")
    return join_skewed(outgoing, join_skewed(incoming, stays, ["via"]), ["via"])


def _eliminate_states(transitions: DataFrame, bypass_paths: DataFrame) -> DataFrame:
    """Return the reduced chain, with paths through eliminated states as direct transitions."""
    eliminated = bypass_paths.select("via").distinct()
    for endpoint in _TRANSITION_KEY:
        transitions = join_skewed(
            transitions, eliminated.toDF(endpoint), [endpoint], "left_anti"
        )
    direct = bypass_paths.selectExpr(
        *_TRANSITION_KEY, "entering * stays * leaving AS weight"
    )
    return sum_by(transitions.unionByName(direct), _TRANSITION_KEY, ["weight"])


def _restore_eliminated_visits(bypass_paths: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute the expected visits between each eliminated state and its neighbours or itself."""
    reverse_visits = visits.selectExpr(
        "state AS origin", "origin AS state", "visits AS back"
    )
    terms = join_skewed(bypass_paths, reverse_visits, _TRANSITION_KEY).selectExpr("""
        stack(3,
            via, origin, stays * leaving * back,
            state, via, back * entering * stays,
            via, via, stays * leaving * back * entering * stays
        ) AS (origin, state, visits)
        """)
    initial_visits = bypass_paths.selectExpr(
        "via AS origin", "via AS state", "stays"
    ).distinct()
    return sum_by(terms.union(initial_visits), _TRANSITION_KEY, ["visits"])
