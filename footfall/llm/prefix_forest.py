"""Build the part of a prefix trie that is determined by one block of sorted paths.

Adjacent paths are connected by an edge whose depth is the length of their common prefix. Running
union-find over the edges from deepest to shallowest builds the trie bottom-up: each union creates
a branching node or adds a child to an existing one.

Only nodes on the block's first or last path can have members in other blocks. Those stay open, and
the block is contracted to these two boundary paths, with partial statistics for each open node.
Contracted paths are valid input to the same procedure, which is how forests are merged across
block boundaries.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import pairwise
from operator import add, itemgetter
from typing import NamedTuple, Self

TURN_DIGEST_BYTES = 16


class NodeStats(NamedTuple):
    """Partial aggregates for a node, from the members that end at it and its finalized children."""

    least: int
    members: int
    ending: int
    children: int
    leaves: int
    saved: int

    def plus(self, other: Self | None) -> Self:
        """Merge two partial aggregates."""
        return (
            NodeStats(min(self[0], other[0]), *map(add, self[1:], other[1:]))
            if other
            else self
        )


class Path(NamedTuple):
    """The digest and size of each turn, plus node statistics for some depths along the path."""

    steps: bytes
    sizes: Sequence[int]
    tallies: list[tuple[int, NodeStats]]

    def key(self, depth: int) -> bytes:
        """Return the key that identifies the node at `depth` across all blocks."""
        return sha256(self.steps[: depth * TURN_DIGEST_BYTES]).digest()[
            :TURN_DIGEST_BYTES
        ]

    def common_depth(self, other: Self) -> int:
        """Return the length, in turns, of the longest common prefix of the two paths."""
        max_depth = min(len(self.sizes), len(other.sizes))
        for depth in range(max_depth):
            digest_slice = slice(
                depth * TURN_DIGEST_BYTES, (depth + 1) * TURN_DIGEST_BYTES
            )
            if self.steps[digest_slice] != other.steps[digest_slice]:
                return depth
        return max_depth


class Node(NamedTuple):
    """A finalized node. It has a `key` if referenced, and a `parent_key` if its parent is open."""

    conv_id: int
    depth: int
    parent_conv_id: int | None
    n_convs: int
    n_ending: int
    n_children: int
    n_leaves: int
    saved_bytes: int
    key: bytes | None
    parent_key: bytes | None = None


@dataclass
class _ComponentRoot:
    """The current topmost trie node of a union-find component, located on `path`."""

    path: Path
    depth: int
    is_open: bool
    tally: NodeStats | None = None
    is_referred_to: bool = False
    children: list[Node] = field(default_factory=list)

    def absorb(self, other: Self) -> None:
        if other.is_open:
            self.path, self.is_open = other.path, True
        self.tally = other.tally.plus(self.tally) if other.tally else self.tally
        self.is_referred_to |= other.is_referred_to
        self.children += other.children

    def rise(self, depth: int) -> Iterator[Node]:
        """Move up to the ancestor at `depth`, yielding the nodes finalized along the way."""
        if depth == self.depth:
            return
        yield from self._leave_open() if self.is_open else self._finish(depth + 1)
        self.depth, self.is_referred_to = depth, False

    def _leave_open(self) -> Iterator[Node]:
        if self.tally:
            self.path.tallies.append((self.depth, self.tally))
            key = self.path.key(self.depth)
            yield from (child._replace(parent_key=key) for child in self.children)
        self.tally, self.children = None, []

    def _finish(self, min_depth: int) -> Iterator[Node]:
        """Finalize this node and its single-child ancestors up to `min_depth`."""
        min_id, n_convs, n_ending, n_children, n_leaves, saved_bytes = self.tally
        n_leaves = n_leaves or 1
        key = self.path.key(self.depth) if self.is_referred_to else None
        for depth in range(self.depth, min_depth - 1, -1):
            yield from (
                child._replace(parent_conv_id=min_id) for child in self.children
            )
            saved_bytes += (n_convs - 1) * (self.path.sizes[depth - 1] if depth else 0)
            node = Node(
                min_id,
                depth,
                None,
                n_convs,
                n_ending,
                n_children,
                n_leaves,
                saved_bytes,
                key,
            )
            self.children, n_ending, n_children, key = [node], 0, 1, None
        self.tally = NodeStats(min_id, n_convs, 0, 1, n_leaves, saved_bytes)


def build_forest(paths: Sequence[Path], is_whole: bool) -> Iterator[Node | Path]:
    """Yield the nodes finalized by distinct, sorted `paths`, then the contracted boundary paths.

    If `is_whole` is true, this is the only block, so every node up to the root is finalized.
    """
    boundary_indices = set() if is_whole else {0, len(paths) - 1}
    output_paths = [path._replace(tallies=[]) for path in paths]
    roots = [
        _ComponentRoot(path, len(path.sizes), i in boundary_indices)
        for i, path in enumerate(output_paths)
    ]
    parents = list(range(len(paths)))
    weights = [1] * len(paths)

    def find(i: int) -> int:
        while parents[i] != i:
            parents[i] = i = parents[parents[i]]
        return i

    edges = [(a.common_depth(b), i, None) for i, (a, b) in enumerate(pairwise(paths))]
    node_stats = [
        (depth, i, stats)
        for i, path in enumerate(paths)
        for depth, stats in path.tallies
    ]
    for depth, i, stats in sorted(edges + node_stats, key=itemgetter(0), reverse=True):
        root = roots[find(i)]
        yield from root.rise(depth)
        if stats:
            root.tally, root.is_referred_to = stats.plus(root.tally), True
            continue
        yield from roots[find(i + 1)].rise(depth)
        smaller, larger = sorted((find(i), find(i + 1)), key=weights.__getitem__)
        roots[larger].absorb(roots[smaller])
        parents[smaller], weights[larger] = larger, weights[larger] + weights[smaller]

    virtual_root = roots[find(0)]
    yield from virtual_root.rise(-1)
    yield from virtual_root.children
    yield from (output_paths[i] for i in sorted(boundary_indices))
