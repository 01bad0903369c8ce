"""Iterative graph algorithms that handle any depth in a logarithmic number of iterations.

Each iteration is staged in shared storage, which truncates the lineage and limits recomputation
after an executor failure to one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import join_skewed
from footfall.session import staged


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return each `node` with every other reachable `target` and the shortest `distance` to it.

    Uses path doubling: each iteration extends the longest known paths by all known paths. It
    terminates on cyclic graphs too, since traversing a cycle never shortens a path.
    """
    direct_paths = edges.filter("node != target").selectExpr(
        "node", "target", "1 AS distance"
    )
    paths = staged(direct_paths.distinct(), "paths")
    max_distance = 1
    while not (frontier := paths.filter(F.col("distance") == max_distance)).isEmpty():
        suffixes = paths.selectExpr(
            "node AS via", "target", f"distance + {max_distance} AS distance"
        )
        extended = join_skewed(
            frontier.selectExpr("node", "target AS via"), suffixes, ["via"]
        )
        all_paths = paths.unionByName(extended.drop("via").filter("node != target"))
        shortest = all_paths.groupBy("node", "target").agg(
            F.min("distance").alias("distance")
        )
        paths = staged(shortest, "paths")
        max_distance = max_distance * 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (`a`, `b`) with a `component`: a member node's id.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020). Each node is mapped to the
    node with the lowest hash among itself and its neighbours. Each iteration removes a constant
    fraction of the nodes regardless of topology, so long chains are no worse than star graphs.
    """
    contractions = []
    edges = edges.select("a", "b")
    for seed in count():
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        min_hash_node = f"if(xxhash64({seed}, b) < xxhash64({seed}, a), b, a)"
        representative = F.expr(
            f"min_by({min_hash_node}, xxhash64({seed}, {min_hash_node})) AS component"
        )
        mapping = staged(
            symmetric_edges.groupBy(F.col("a").alias("node")).agg(representative),
            "contraction",
        )
        contractions.append(mapping)
        for endpoint in ("a", "b"):
            relabelled = join_skewed(
                edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = relabelled.drop(endpoint).withColumnRenamed("component", endpoint)
        remaining_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = staged(remaining_edges.distinct(), "edges")
        if edges.isEmpty():
            break

    labels = contractions.pop()
    for mapping in reversed(contractions):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = join_skewed(mapping, final_labels, ["component"], "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels
