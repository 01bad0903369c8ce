"""Find the few phrases in a corpus that need suffix sorting, without shuffling any text.

A piece is a run of suffixes that share a closing trigger. Its context is all the text that those
suffixes cover up to the search depth. Suffixes that match to that depth have the same trigger, so
pieces are partitioned by trigger hash and carry a hash of their context. Then:

- A piece with a unique trigger has no duplicates. In typical text, this filters out most pieces.
- Pieces with equal contexts match at every suffix: all are `repeated`, and one represents the rest.
- Distinct contexts of the same trigger are flagged `unsorted`, to be compared with suffix arrays.
- If a trigger has too many distinct contexts for one task, they are flagged `crowded` instead.

Each batch is also flagged map-side, before the shuffle. Pieces settled there are spread across
shards rather than partitioned by trigger. This avoids skew: even a passage that occurs in every
document sends one piece per batch to any single task.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.tasks import repartition_by_shard, map_batches, mix64, iter_batch_rows

PIECE_DTYPE = np.dtype(
    [
        ("trigger", "<u8"),
        ("context", "<u8"),
        ("doc_key", "<i8"),
        ("text_key", "<i4"),
        ("start", "<i4"),
        ("count", "<i4"),
        ("repeated", "?"),
        ("unsorted", "?"),
        ("crowded", "?"),
        ("settled", "?"),
    ]
)

_FLAGGED_PIECE_SCHEMA = (
    "doc_key bigint, text_key int, start int, count int, "
    "repeated boolean, unsorted boolean, crowded boolean"
)
_BATCH_SKEW_DIVISOR = 16


def find_flagged_pieces(
    df: DataFrame,
    extract_pieces: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    num_shards: int,
    max_contexts: int,
) -> DataFrame:
    """Apply `extract_pieces` to each batch and return the repeated, unsorted or crowded pieces.

    A trigger is crowded if it has more than `max_contexts` contexts, or a sixteenth of that in one
    batch. A task holds one shard in memory at a time.
    """

    def partition_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in (
            pieces
            for batch in batches
            for pieces in extract_pieces(batch)
            if len(pieces)
        ):
            pieces = _flag_pieces(pieces, max(max_contexts // _BATCH_SKEW_DIVISOR, 1))
            spread_key = mix64(pieces["doc_key"].view("u8")) + pieces["start"].view(
                "u4"
            )
            shard = (
                np.where(pieces["settled"], spread_key, pieces["trigger"]) % num_shards
            ).astype("i4")
            order = np.argsort(shard)
            shard_ids, offsets = np.unique(shard[order], return_index=True)
            payloads = [
                _serialize_pieces(part)
                for part in np.split(pieces.take(order), offsets[1:])
            ]
            yield pa.record_batch(
                {"shard": shard_ids, "pieces": pa.array(payloads, pa.binary())}
            )

    def filter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in iter_batch_rows(batch))
        for _, shard_rows in groupby(rows, itemgetter(0)):
            pieces = _deserialize_pieces(payload for _, payload in shard_rows)
            settled = pieces["settled"]
            pieces = np.append(
                pieces.compress(settled),
                _flag_pieces(pieces.compress(~settled), max_contexts),
            )
            flagged = pieces.compress(
                pieces["repeated"] | pieces["unsorted"] | pieces["crowded"]
            )
            yield pa.record_batch(
                {name: flagged[name].copy() for name in PIECE_DTYPE.names[2:-1]}
            )

    # A piece's shard depends on its batch, so sort to keep batches deterministic on task retries.
    sorted_df = df.sortWithinPartitions("doc_key", "text_key")
    sharded_df = map_batches(sorted_df, partition_pieces, "shard int, pieces binary")
    return map_batches(
        repartition_by_shard(sharded_df, num_shards),
        filter_shards,
        _FLAGGED_PIECE_SCHEMA,
    )


def _flag_pieces(pieces: np.ndarray, max_contexts: int) -> np.ndarray:
    """Compare and flag `pieces`, leaving one unsettled per context or per crowded trigger."""
    if not len(pieces):
        return pieces
    pieces = pieces.take(np.lexsort((pieces["context"], pieces["trigger"])))
    new_trigger = _group_start_mask(pieces["trigger"])
    new_context = new_trigger | _group_start_mask(pieces["context"])
    trigger_idx = np.cumsum(new_trigger) - 1
    context_counts = np.bincount(trigger_idx, new_context)[trigger_idx]
    crowded = (context_counts > max_contexts) | (
        np.bincount(trigger_idx, pieces["crowded"]) > 0
    )[trigger_idx]

    pieces["repeated"] |= ~(new_context & np.append(new_context[1:], True))
    pieces["unsorted"] = new_context & (context_counts > 1) & ~crowded
    pieces["crowded"] = new_context & crowded
    pieces["settled"] = ~new_context | (crowded & ~new_trigger)
    return np.append(
        pieces.compress(new_context),
        _merge_adjacent_pieces(pieces.compress(~new_context)),
    )


def _merge_adjacent_pieces(duplicates: np.ndarray) -> np.ndarray:
    """Merge settled `duplicates` that are contiguous within the same text into single pieces."""
    if not len(duplicates):
        return duplicates
    duplicates = duplicates.take(
        np.lexsort((duplicates["start"], duplicates["text_key"], duplicates["doc_key"]))
    )
    is_run_start = _group_start_mask(duplicates["doc_key"]) | _group_start_mask(
        duplicates["text_key"]
    )
    is_run_start[1:] |= (
        duplicates["start"][1:] != (duplicates["start"] + duplicates["count"])[:-1]
    )
    runs = duplicates.compress(is_run_start)
    runs["count"] = np.add.reduceat(duplicates["count"], np.flatnonzero(is_run_start))
    return runs


def _group_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _serialize_pieces(pieces: np.ndarray) -> bytes:
    """Serialize pieces by byte plane, so their many zero bytes compress well in the shuffle."""
    return pieces.view(np.uint8).reshape(-1, PIECE_DTYPE.itemsize).T.tobytes()


def _deserialize_pieces(payloads: Iterable[bytes]) -> np.ndarray:
    planes = [
        np.frombuffer(payload, np.uint8).reshape(PIECE_DTYPE.itemsize, -1)
        for payload in payloads
    ]
    return np.hstack(planes).T.copy().view(PIECE_DTYPE).ravel()
