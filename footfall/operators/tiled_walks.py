"""Expected visit counts in a dense Markov chain, computed by tiled block elimination.

The transition matrix is split into square tiles. Each iteration pivots on one block of states and
updates every tile from three pivot tiles. A task therefore holds at most four tiles, the result is
exact for walks of any length, and parallelism scales with the number of tiles.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import join_skewed
from footfall.operators.ranking import number_rows
from footfall.operators.shaping import union_by_name
from footfall.session import staged

_TILE_KEY = ["down", "across"]
_TILE_SCHEMA = "down bigint, across bigint, walks array<double>"


def expected_visits(
    transitions: DataFrame, query_pairs: DataFrame, max_tile_size: int
) -> DataFrame:
    """Compute the expected `visits` to `state` on a walk from `origin` for each of `query_pairs`.

    `transitions` holds the probability of moving from `origin` to `state` in its `weight` column.
    """
    states = transitions.select(
        F.explode(F.array("origin", "state")).alias("name")
    ).distinct()
    state_index = number_rows(states, ["name"])
    num_states = max(state_index.count(), 1)
    num_blocks = math.ceil(num_states / max_tile_size)
    size = math.ceil(num_states / num_blocks)

    def with_tile_position(pairs: DataFrame) -> DataFrame:
        for endpoint in ("origin", "state"):
            pairs = join_skewed(
                pairs, state_index.toDF(endpoint, f"{endpoint}_no"), [endpoint]
            )
        tile_key_exprs = (
            f"origin_no DIV {size} AS down",
            f"state_no DIV {size} AS across",
        )
        offset_expr = f"int(origin_no % {size} * {size} + state_no % {size}) AS at"
        return pairs.selectExpr("*", *tile_key_exprs, offset_expr)

    def to_tile_row(group: pa.Table, matrix: np.ndarray) -> pa.Table:
        values = pa.ListArray.from_arrays([0, matrix.size], matrix.ravel())
        return group.select(_TILE_KEY)[:1].append_column("walks", values)

    def build_tile(entries: pa.Table) -> pa.Table:
        return to_tile_row(
            entries, np.bincount(entries["at"], entries["weight"], size * size)
        )

    def update_tile(group: pa.Table) -> pa.Table:
        tiles = np.zeros((4, size, size))
        values = group["walks"].combine_chunks().flatten()
        tiles[group["role"].to_numpy()] = values.to_numpy().reshape(-1, size, size)
        current, pivot_col, pivot_row, pivot_diag = tiles
        pivot_visits = np.linalg.solve(np.eye(size) - pivot_diag.T, pivot_col.T).T
        return to_tile_row(group, current + pivot_visits @ pivot_row)

    entries = with_tile_position(transitions).select(*_TILE_KEY, "at", "weight")
    tiles = staged(
        entries.groupBy(_TILE_KEY).applyInArrow(build_tile, _TILE_SCHEMA), "tiles"
    )
    for pivot in range(num_blocks):
        tile_groups = _distribute_pivot_tiles(tiles, pivot, num_blocks).groupBy(
            _TILE_KEY
        )
        tiles = staged(tile_groups.applyInArrow(update_tile, _TILE_SCHEMA), "tiles")

    lookups = (
        with_tile_position(query_pairs)
        .groupBy(_TILE_KEY)
        .agg(F.expr("collect_list((origin, state, at)) AS pairs"))
    )
    result_expr = "(pair.origin, pair.state, walks[pair.at] + int(pair.origin = pair.state) AS visits)"
    return lookups.join(tiles, _TILE_KEY).selectExpr(
        f"inline(transform(pairs, pair -> {result_expr}))"
    )


def _distribute_pivot_tiles(tiles: DataFrame, pivot: int, num_blocks: int) -> DataFrame:
    """Replicate the tiles of block `pivot` to every tile key that needs them.

    `role` is 0 for the tile itself, 1 for its pivot-column tile, 2 for its pivot-row tile and 3 for
    the diagonal pivot tile.
    """
    all_blocks = F.expr(f"explode(sequence(0L, {num_blocks - 1}))")
    pivot_col = tiles.filter(F.col("across") == pivot).withColumn("across", all_blocks)
    pivot_row, pivot_diag = (
        df.filter(F.col("down") == pivot).withColumn("down", all_blocks)
        for df in (tiles, pivot_col)
    )
    tiles_by_role = enumerate((tiles, pivot_col, pivot_row, pivot_diag))
    return union_by_name(
        df.withColumn("role", F.lit(role)) for role, df in tiles_by_role
    )
