"""Group near-duplicate documents by SimHash (Charikar, 2002), using Golay-code join keys.

Only fingerprints are kept after the scan, and identical ones are first deduplicated into one node.
Nodes that share a `golay` key form a bucket, within which Hamming distances are verified. Buckets
are counted before their members are shuffled, and hot buckets are split by longer keys that close
fingerprints still share. This loses no edges and keeps large groups out of any single task. Tasks
emit a spanning forest instead of all edges.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from footfall.llm import golay
from footfall.llm.corpus import WHITESPACE_CHARS, utf8
from footfall.llm.tasks import map_batches, row_udf
from footfall.operators.graphs import connected_components
from footfall.operators.joins import join_skewed
from footfall.session import staged

# Bucket sizes above which each of the two splits is cheaper than pairwise comparison.
HOT_BUCKET_THRESHOLDS = (512, 16_384)

_TEXT_CHUNK_PATTERN = re.compile(
    rf"(?s).{{1,{1 << 18}}}[^{WHITESPACE_CHARS}]*".encode()
)
_BUCKET_ENTRY_SCHEMA = "fingerprint bigint, bucket bigint"
_BUCKETING_BATCH_SIZE = 2048
_VERIFY_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprint settings and the maximum Hamming distance between near duplicates.

    Each shingle of `shingle_words` words is hashed with XXH64, after lowercasing ASCII letters and
    joining the words with single spaces. A text with fewer words forms a single shingle.
    """

    shingle_words: int = 5
    max_distance: int = golay.MAX_DISTANCE
    seed: int = 42

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance <= golay.MAX_DISTANCE:
            raise ValueError(
                f"shingles need a word, and distances end at {golay.MAX_DISTANCE}"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash of a UTF-8 text as a signed integer.

        A bit is set if it is set in more than half of the shingle hashes.
        """
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        for shingles in self._shingles(text):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)), ">u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
            )
            n_shingles += len(hashes)
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
        )

    def _shingles(self, text: bytes) -> Iterator[Iterator[bytes]]:
        """Yield all shingles one chunk at a time, to limit memory overhead on long texts."""
        words, is_short = [], True
        for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
            words += chunk[0].lower().split()
            if (n_shingles := len(words) - self.shingle_words + 1) > 0:
                yield map(
                    b" ".join,
                    zip(*(words[offset:] for offset in range(self.shingle_words))),
                )
                words, is_short = words[n_shingles:], False
        if is_short and words:
            yield iter([b" ".join(words)])


def group_by_simhash(
    docs_df: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits), `component_id` and `kept` for every row.

    `component_id` is the smallest id in the row's connected component, and that document is the one
    kept. Null texts and texts without words have fingerprint zero and are matched like any other.
    Each row is fingerprinted from its own text, even if ids are duplicated. Rows with a null id
    still connect other rows; a group of only such rows has a null component and is kept. Texts are
    never truncated, other columns are ignored, and empty input gives empty output.

    For incremental runs, pass a previous result with the same settings as `earlier`; its texts are
    not needed again. The output is the same as grouping those documents and `docs_df` together.
    """
    fingerprint = row_udf(config.fingerprint, "bigint")(utf8()).alias("node")
    hashed_df = docs_df.select(F.col("doc_id").cast("bigint"), fingerprint)
    if earlier is not None:
        hashed_df = hashed_df.union(
            earlier.selectExpr("doc_id", "bigint(conv(fingerprint, 16, -10))")
        )
    hashed_df = staged(hashed_df, "fingerprints")
    nodes_df = staged(
        hashed_df.groupBy("node").agg(F.min("doc_id").alias("least")), "nodes"
    )
    edges_df = find_near_duplicate_edges(
        nodes_df.selectExpr("node AS fingerprint"), config.max_distance
    )

    components_df = staged(
        connected_components(edges_df).join(nodes_df, "node"), "groups"
    )
    min_ids_df = components_df.groupBy("component").agg(
        F.min("least").alias("smallest")
    )
    node_min_ids_df = join_skewed(
        components_df.drop("least"), min_ids_df, ["component"]
    )
    labels_df = nodes_df.join(node_min_ids_df, "node", "left").selectExpr(
        "node", "nvl(smallest, least) AS least"
    )
    return join_skewed(hashed_df, labels_df, ["node"]).selectExpr(
        "doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "least AS component_id",
        "doc_id <=> least AS kept",
    )


def drop_near_duplicates(docs_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Drop the documents that `group_by_simhash` did not mark as kept, preserving all columns.

    Rows that share an id are retained if any of them is kept. Rows whose id is null or missing
    from `groups_df` are also retained.
    """
    keep_flags_df = groups_df.groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    dropped_df = staged(keep_flags_df.filter("NOT kept").select("doc_id"), "dropped")
    return docs_df.join(
        dropped_df, docs_df["doc_id"] == dropped_df["doc_id"], "left_anti"
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    hot_thresholds: tuple[int, int] = HOT_BUCKET_THRESHOLDS,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values.

    The edges give the same connected components as all pairs within `max_distance` would.
    `hot_thresholds` sets the bucket sizes that trigger a split and affects only performance.
    """
    entries_df = _assign_buckets(fingerprints_df, golay.codeword_keys)
    small_bucket_dfs = []
    for threshold, split_fn in zip(
        hot_thresholds, (golay.split_by_syndromes, golay.split_by_third_segment)
    ):
        sizes_df = entries_df.groupBy("bucket").count()
        hot_buckets_df = staged(
            sizes_df.filter(F.col("count") > threshold).select("bucket"), "crowded"
        )
        if hot_buckets_df.isEmpty():
            break
        small_bucket_dfs.append(
            join_skewed(entries_df, hot_buckets_df, ["bucket"], "left_anti")
        )
        hot_entries_df = staged(
            join_skewed(entries_df, hot_buckets_df, ["bucket"], "left_semi"), "overflow"
        )
        entries_df = _assign_buckets(
            hot_entries_df.select("fingerprint", "bucket"), split_fn
        )

    def verify_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints, buckets in _iter_complete_buckets(batches):
            yield pa.record_batch(
                _spanning_edges(fingerprints, buckets, max_distance), ["a", "b"]
            )

    partitioned_df = reduce(
        DataFrame.unionByName, small_bucket_dfs, entries_df
    ).repartition("bucket")
    edges_df = map_batches(
        partitioned_df.sortWithinPartitions("bucket"), verify_buckets, "a long, b long"
    )
    return staged(edges_df.distinct(), "links")


def _assign_buckets(df: DataFrame, key_fn: Callable[..., golay.Entries]) -> DataFrame:
    def assign_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BUCKETING_BATCH_SIZE):
                columns = map(
                    np.asarray, batch.slice(start, _BUCKETING_BATCH_SIZE).columns
                )
                yield pa.record_batch(list(key_fn(*columns)), ["fingerprint", "bucket"])

    return map_batches(df, assign_keys, _BUCKET_ENTRY_SCHEMA)


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield sorted entries as 2 x N arrays (fingerprints, buckets), split at bucket boundaries."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [np.asarray(batch[name]) for name in ("fingerprint", "bucket")]]
        )
        if buffer.shape[1] >= _VERIFY_BATCH_SIZE:
            complete, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[1], buffer[1, -1])]
            )
            yield complete
    yield buffer


def _spanning_edges(
    fingerprints: np.ndarray, buckets: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Return the endpoints of edges linking each fingerprint to the smallest in its component.

    Only fingerprints in the same bucket are compared.
    """
    values, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(values))
    indices = np.arange(len(fingerprints))
    for offset in count(1):
        indices = indices[: np.searchsorted(indices, len(fingerprints) - offset)]
        indices = indices[buckets[indices] == buckets[indices + offset]]
        if not len(indices):
            break
        matches = indices[
            _hamming_distances(fingerprints[indices], fingerprints[indices + offset])
            <= max_distance
        ]
        roots = _union_roots(roots, nodes[matches], nodes[matches + offset])
    is_non_root = values[roots] != values
    return [values[roots[is_non_root]], values[is_non_root]]


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair of nodes and return every node's root, the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
