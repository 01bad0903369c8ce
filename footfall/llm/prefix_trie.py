"""Build a prefix trie of conversations to find shared prefixes and the bytes saved by deduplication.

Each conversation is encoded as a path of 128-bit digests, one per turn, so no text is shuffled.
Identical paths are counted and the distinct ones are range-partitioned, which spreads a common
prefix over many tasks. Tasks run `prefix_forest` on blocks of bounded size. The contracted blocks
are then sorted and processed the same way until they fit in a single block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.corpus import isolate_columns, text_or_empty, utf8
from footfall.llm.prefix_forest import (
    TURN_DIGEST_BYTES,
    Node,
    Path,
    NodeStats,
    build_forest,
)
from footfall.llm.tasks import chunk_by_size, map_tuples
from footfall.operators.joins import join_skewed
from footfall.operators.slots import with_ordered_chunks
from footfall.session import staged

NODE_KEY = ("conv_id", "depth")
BLOCK_TURNS = 1 << 17

_NODE_SCHEMA = ", ".join(
    f"{name} {'binary' if 'key' in name else 'long'}" for name in Node._fields
)
_PATH_SCHEMA = "steps binary, sizes array<int>, tallies array<array<long>>"
# A block fits at least this many paths of any length, so that contraction always makes progress.
_MIN_PATHS_PER_BLOCK = 4


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row in `nodes` per distinct prefix of turns, including the empty prefix.

    A node's members are the conversations that start with its prefix. It is keyed by `conv_id`, the
    smallest member id, and `depth`. Its other columns are `parent_conv_id` (null at the root),
    `n_convs` (member count), `n_ending` (members with no further turn), `n_children`, `n_leaves`
    (leaves in its subtree) and `saved_bytes` (UTF-8 bytes saved by storing that subtree once).

    `endings` maps each conversation's `member_id` to the node at which it ends.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame, members: DataFrame | None = None, block_turns: int = BLOCK_TURNS
) -> PrefixTrie:
    """Build a trie from `conv_id`, `turn`, `role` and `text`, matching turns on role and text.

    If `members` is given, the trie contains exactly its `conv_id` values, even those with no turns.
    `block_turns` bounds task memory and does not affect the result.

    A null `turn` sorts first, and a null role or text is treated as empty. Rows that tie on `turn`
    are all included, ordered deterministically by content. Rows with a null id and extra columns
    are ignored. Texts may be of any length, and a conversation takes 20 bytes per turn. With no
    conversations, the trie has no nodes, not even a root.
    """
    paths = staged(_build_paths(turns, members), "paths")
    stats_expr = (
        "array(bigint(size(sizes)), min(conv_id), count(*), count(*), 0L, 0L, 0L)"
    )
    distinct_paths = paths.groupBy("steps", "sizes").agg(
        F.expr(f"array({stats_expr}) AS tallies")
    )

    forests = [
        _build_block_forests(
            distinct_paths.repartitionByRange("steps"), block_turns, is_whole=False
        )
    ]
    while True:
        contracted = forests[-1].filter("path IS NOT NULL").select("path.*")
        (total_weight,) = contracted.agg(F.sum(_path_weight(block_turns))).first()
        if not total_weight:
            break
        if is_whole := total_weight <= block_turns:
            partitioned_paths = contracted.repartition(1)
        else:
            partitioned_paths = contracted.repartitionByRange(
                total_weight // block_turns, "steps"
            )
        forests.append(_build_block_forests(partitioned_paths, block_turns, is_whole))

    nodes = reduce(DataFrame.union, forests).filter("node IS NOT NULL").select("node.*")
    parents = nodes.filter("key IS NOT NULL AND n_children > 0")
    parents = parents.selectExpr("key AS parent_key", "conv_id AS parent_conv_id")
    unresolved_nodes = nodes.filter("parent_key IS NOT NULL").drop("parent_conv_id")
    resolved_nodes = join_skewed(unresolved_nodes, parents, ["parent_key"])
    terminal_keys = paths.select(
        F.col("conv_id").alias("member_id"), _digest(F.col("steps")).alias("key")
    )
    return PrefixTrie(
        nodes.filter("parent_key IS NULL")
        .unionByName(resolved_nodes)
        .drop("key", "parent_key"),
        join_skewed(terminal_keys, nodes.filter("n_ending > 0"), ["key"]).select(
            "member_id", *NODE_KEY
        ),
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn. Both are null at the root."""
    numbered_turns = _with_turn_digests(turns).select(
        "conv_id", _turn_depth().alias("depth"), "role", "text"
    )
    return nodes.join(numbered_turns, list(NODE_KEY), "left")


def drop_contained_conversations(turns: DataFrame) -> DataFrame:
    """Return the `turns` of the conversation with the smallest id at each leaf of the trie.

    Drops duplicates and conversations that are a prefix of another, so no distinct prefix is lost.
    Rows with a null id are also dropped. All columns are preserved; see `build_prefix_trie` for
    other edge cases.
    """
    leaves = build_prefix_trie(turns).nodes.filter("n_children = 0")
    leaf_ids = staged(leaves.select("conv_id"), "leaves")
    return turns.join(leaf_ids, turns["conv_id"] == leaf_ids["conv_id"], "left_semi")


def with_first_use_flag(turns: DataFrame) -> DataFrame:
    """Add `first_use`: true if no conversation with a smaller id shares the prefix up to this turn.

    Used as a loss mask, it trains on a shared prefix once while every conversation keeps its context.
    Rows with a null id are dropped. An existing `first_use` column is replaced and all others are
    preserved.
    """
    nodes = build_prefix_trie(turns).nodes
    branch_depths = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"))
    df, input_cols = isolate_columns(
        turns.drop("first_use"), "conv_id", "turn", step=_turn_digest()
    )
    first_use = (_turn_depth() >= F.col("own_from")).eqNullSafe(True).alias("first_use")
    valid_turns = df.dropna(subset="conv_id")
    return valid_turns.join(branch_depths, "conv_id", "left").select(
        *input_cols, first_use
    )


def with_terminal_id_digests(trie: PrefixTrie) -> DataFrame:
    """Add `ends_sha256` to each node: the hash of the ascending, comma-joined ids that end there.

    Sorting and serializing a node's ids is distributed over many tasks. Hashing is sequential, so
    one task then streams the chunks through the hash in order.
    """

    def hash_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node_key, node_rows in groupby(rows, itemgetter(0, 1)):
            digest = sha256(next(node_rows)[-1])
            for *_, ids in node_rows:
                digest.update(b"," + ids)
            yield *node_key, digest.hexdigest()

    ids_csv = F.expr(
        "binary(array_join(sort_array(collect_list(member_id)), ',')) AS ids"
    )
    chunks = (
        with_ordered_chunks(trie.endings, [*NODE_KEY, "member_id"])
        .groupBy(*NODE_KEY, "piece")
        .agg(ids_csv)
    )
    sorted_chunks = chunks.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, "piece"
    )
    digests = map_tuples(
        sorted_chunks, hash_chunks, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, list(NODE_KEY), "left").fillna(
        sha256().hexdigest(), "ends_sha256"
    )


def _digest(content: Column) -> Column:
    return F.unhex(F.substring(F.sha2(content, 256), 1, 2 * TURN_DIGEST_BYTES))


def _turn_digest() -> Column:
    role = text_or_empty("role")
    return _digest(F.concat_ws(":", F.length(role), role, text_or_empty()))


def _turn_depth() -> Column:
    return F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "step"))


def _with_turn_digests(turns: DataFrame) -> DataFrame:
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    valid_turns = turns.select(
        F.col("conv_id").cast("long"), "turn", role, text
    ).dropna(subset="conv_id")
    return valid_turns.withColumn("step", _turn_digest())


def _build_paths(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Return one row per `conv_id` with its concatenated turn digests (`steps`) and turn `sizes`."""
    turn = F.struct("turn", "step", F.length(utf8()).alias("size"))
    paths = (
        _with_turn_digests(turns)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    if members is not None:
        ids = members.select(F.col("conv_id").cast("long")).dropna().distinct()
        paths = ids.join(paths, "conv_id", "left").withColumn(
            "turns", F.nvl("turns", F.array())
        )
    steps_expr = (
        "unhex(array_join(transform(turns.step, step -> hex(step)), '')) AS steps"
    )
    return paths.selectExpr("conv_id", steps_expr, "turns.size AS sizes")


def _path_weight(block_turns: int) -> Column:
    """Return how much of a block's capacity a path uses."""
    if block_turns < _MIN_PATHS_PER_BLOCK:
        raise ValueError(f"a block must hold at least {_MIN_PATHS_PER_BLOCK} turns")
    return F.least(F.size("sizes") + 1, F.lit(block_turns // _MIN_PATHS_PER_BLOCK))


def _build_block_forests(
    partitioned_paths: DataFrame, block_turns: int, is_whole: bool
) -> DataFrame:
    """Split each partition into blocks and return each finalized `node` and contracted `path`."""

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block in chunk_by_size(rows, itemgetter(-1), block_turns):
            paths = [
                Path(
                    steps,
                    sizes,
                    [(depth, NodeStats(*stats)) for depth, *stats in node_stats],
                )
                for steps, sizes, node_stats, _ in block
            ]
            for item in build_forest(paths, is_whole):
                if isinstance(item, Node):
                    yield item, None
                else:
                    yield None, (
                        *item[:2],
                        [(depth, *stats) for depth, stats in item.tallies],
                    )

    sorted_paths = partitioned_paths.sortWithinPartitions("steps").withColumn(
        "load", _path_weight(block_turns)
    )
    schema = f"node struct<{_NODE_SCHEMA}>, path struct<{_PATH_SCHEMA}>"
    return staged(map_tuples(sorted_paths, process_partition, schema), "forests")
