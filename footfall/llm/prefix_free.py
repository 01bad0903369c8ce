"""Suffix sorting with prefix-free parsing (Boucher et al., 2019).

A rolling hash marks some windows of a text as triggers, based only on their content. A phrase runs
from the start of one trigger to the end of the next. The distinct phrases form the dictionary, and
the text is encoded as the parse: the sequence of phrase ranks. Both are small for repetitive text.

Every suffix of the text is the suffix of a phrase, followed by a suffix of the parse. Phrase
suffixes that end in a trigger are never prefixes of each other, so the dictionary's suffix array
orders two text suffixes. If their phrase suffixes are equal, the parse's suffix array breaks the tie.

A window is a trigger if its minimum rolling hash is at its first or last position. Unlike a modulo
test on the hash, this bounds the distance between triggers in any text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from footfall.llm.tasks import concat_with_offsets

HASH_WINDOW_BYTES = 8
MIN_DEPTH = HASH_WINDOW_BYTES + 2

_HASH_BASE = 0x9E3779B1
_SCAN_CHUNK_BYTES = 1 << 16


def max_trigger_bytes(depth: int) -> int:
    """Return the largest width at which any `depth`-byte string has a trigger after byte 0."""
    return (depth + HASH_WINDOW_BYTES) // 2


@dataclass(frozen=True)
class PrefixFreeParse:
    """Texts concatenated in `data`, with parallel arrays holding one entry per phrase.

    A phrase of text `text_no` begins at `start`. Its closing trigger, which also opens the next
    phrase, begins at `stop`. Of the suffixes that begin between the two, the first `n_deep` have at
    least `depth` bytes before their text ends. A text's last phrase has no closing trigger and no
    such suffix.
    """

    data: bytes
    bounds: np.ndarray
    depth: int
    text_no: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    n_deep: np.ndarray

    @property
    def text_end(self) -> np.ndarray:
        """The end offset of each phrase's text."""
        return self.bounds[self.text_no + 1]

    @property
    def end(self) -> np.ndarray:
        """The end offset of each phrase."""
        return np.minimum(self.stop + max_trigger_bytes(self.depth), self.text_end)

    def strings_at(self, starts: np.ndarray) -> np.ndarray:
        """Return a row of `depth` bytes at each of `starts`, zero-padded past the end of `data`."""
        padded = np.frombuffer(self.data + bytes(self.depth), np.uint8)
        return sliding_window_view(padded, self.depth)[starts]


def parse_texts(texts: list[bytes], depth: int) -> PrefixFreeParse:
    """Split `texts` into phrases for comparing their suffixes up to `depth` bytes."""
    data, bounds = concat_with_offsets(texts)
    width = max_trigger_bytes(depth)
    triggers = _find_triggers(np.frombuffer(data, np.uint8), width)
    within_text = triggers + width <= bounds[np.searchsorted(bounds, triggers, "right")]
    start = np.sort(np.append(triggers[within_text], bounds))
    start = start[:-1][start[:-1] < start[1:]]
    stop = np.append(start, len(data))[1:]
    text_no = np.searchsorted(bounds, start, "right") - 1
    n_deep = (np.minimum(stop, bounds[text_no + 1] - depth + 1) - start).clip(0)
    return PrefixFreeParse(data, bounds, depth, text_no, start, stop, n_deep)


def build_suffix_array(parse: PrefixFreeParse) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array of the texts up to the parse's depth, excluding shorter suffixes.

    Returns the suffix offsets in sorted order and, for each suffix but the last, whether it matches
    the next one to the full depth.
    """
    phrases = [
        parse.data[a:b] for a, b in zip(parse.start.tolist(), parse.end.tolist())
    ]
    symbols = _dense_ranks(pa.array(phrases, pa.large_binary()))
    phrase_ids = np.flatnonzero(parse.n_deep)
    first_suffix, suffix_ranks = _dictionary_suffix_ranks(parse, symbols, phrase_ids)

    successor_order = np.argsort(
        compute_suffix_ranks(symbols, parse.depth)[phrase_ids + 1]
    )
    phrase_ids = phrase_ids[successor_order]
    lcp = _common_prefix_lengths(
        parse, parse.stop[phrase_ids], parse.text_end[phrase_ids]
    )

    # Phrases are ordered by the parse suffix that follows them, so a stable sort breaks ties by it.
    phrase_idx, local_offsets = enumerate_runs(parse.n_deep[phrase_ids])
    ranks = suffix_ranks[first_suffix[symbols[phrase_ids]][phrase_idx] + local_offsets]
    order = np.argsort(ranks, kind="stable")
    phrase_idx = phrase_idx[order]
    ranks = ranks[order]
    offsets = parse.start[phrase_ids][phrase_idx] + local_offsets[order]

    matches_next = ranks[:-1] == ranks[1:]
    tied = np.flatnonzero(matches_next)
    bytes_to_trigger = parse.stop[phrase_ids][phrase_idx[tied]] - offsets[tied]
    lcp_from_trigger = _range_minima(lcp, phrase_idx[tied], phrase_idx[tied + 1])
    matches_next[tied] = bytes_to_trigger + lcp_from_trigger >= parse.depth
    return offsets, matches_next


def compute_suffix_ranks(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Rank each suffix of a sequence of dense ranks by at least its first `depth` symbols.

    Uses prefix doubling. Sorting by the result gives the suffix array.
    """
    ranks, prefix_len = symbols, 1
    while prefix_len < depth and ranks.max(initial=0) + 1 < len(ranks):
        next_ranks = np.zeros_like(ranks)
        next_ranks[:-prefix_len] = ranks[prefix_len:] + 1
        ranks = np.unique(ranks * (len(ranks) + 1) + next_ranks, return_inverse=True)[1]
        prefix_len *= 2
    return ranks


def _find_triggers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the start offsets of the `width`-byte windows that are triggers."""
    triggers = [np.empty(0, np.int64)]
    span = width - HASH_WINDOW_BYTES + 1
    for chunk_start in range(0, len(data) - width + 1, _SCAN_CHUNK_BYTES):
        hashes = (
            data[chunk_start : chunk_start + _SCAN_CHUNK_BYTES + width - 1].astype(
                np.uint32
            )
            * _HASH_BASE
        )
        for shift in (1, 2, 4):
            hashes = hashes[:-shift] * pow(_HASH_BASE, shift, 1 << 32) + hashes[shift:]
        window_min, covered = hashes, 1
        while covered < span:
            step = min(covered, span - covered)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            covered = covered + step
        is_trigger = (window_min == hashes[: len(window_min)]) | (
            window_min == hashes[span - 1 :]
        )
        triggers.append(chunk_start + np.flatnonzero(is_trigger))
    return np.concatenate(triggers)


def _dictionary_suffix_ranks(
    parse: PrefixFreeParse, symbols: np.ndarray, phrase_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rank the suffixes longer than a trigger for the distinct phrases in `phrase_ids`.

    Returns each symbol's start offset in the rank array, and that array. Equal suffixes share a rank.
    """
    distinct_symbols, first_idx = np.unique(symbols[phrase_ids], return_index=True)
    entries = phrase_ids[first_idx]
    counts = (parse.stop - parse.start)[entries]
    entry_idx, local_offsets = enumerate_runs(counts)
    starts = parse.start[entries][entry_idx] + local_offsets
    suffixes = parse.strings_at(starts)
    lengths = parse.end[entries][entry_idx] - starts
    suffixes *= np.tri(parse.depth + 1, parse.depth, -1, np.uint8)[lengths]
    buffers = [None, pa.py_buffer(suffixes)]
    ranks = _dense_ranks(
        pa.Array.from_buffers(pa.binary(parse.depth), len(suffixes), buffers)
    )
    first_suffix = np.zeros(len(symbols), np.int64)
    first_suffix[distinct_symbols] = np.cumsum(counts) - counts
    return first_suffix, ranks


def _dense_ranks(strings: pa.Array) -> np.ndarray:
    return pc.rank(strings, tiebreaker="dense").to_numpy().astype(np.int64) - 1


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and offset in its run, for consecutive runs of `lengths`."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - (np.cumsum(lengths) - lengths)[run_idx]


def _common_prefix_lengths(
    parse: PrefixFreeParse, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of adjacent suffixes, capped at the depth."""
    strings = parse.strings_at(starts)
    lengths = np.minimum(ends - starts, parse.depth)
    mismatches = strings[:-1] != strings[1:]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), parse.depth)
    return np.minimum(lcp, np.minimum(lengths[:-1], lengths[1:]))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return ``min(values[start:end])`` per range, using a sparse table. No range may be empty."""
    table = np.tile(values, (max(len(values).bit_length(), 1), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        table[level, :-half] = np.minimum(
            table[level - 1, :-half], table[level - 1, half:]
        )
    levels = np.frexp(ends - starts)[1] - 1
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])
