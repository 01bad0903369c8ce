"""Blocking keys guaranteed to collide for 64-bit fingerprints within Hamming distance four.

A fingerprint is split into three segments. If four bits differ, some pair of segments contains at
most two of them, so flipping at most one bit in each fingerprint makes those segments equal. A
probe is a pair of segments with at most one flipped bit.

The binary Golay code is perfect: every 23-bit word is within three bits of exactly one of its
4,096 codewords. A key contains the indices of the two codewords that a probe decodes to. The
neighbors of a segment decode to at most six codewords, so the 131 probes give at most 33 keys.

Each key function takes parallel arrays and returns the fingerprints and keys of the new entries.
"""

from functools import cache
from itertools import combinations

import numpy as np

from footfall.llm.tasks import mix64

MAX_DISTANCE = 4

# The generator polynomial of the Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_INDEX_BITS, _CHECK_BITS = 12, 11
_CORRECTED_BITS = 3

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

Entries = tuple[np.ndarray, np.ndarray]


def decode(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode 23-bit words into their nearest codeword indices and error syndromes."""
    check_bits, error_patterns = _build_lookup_tables()
    syndromes = check_bits[words >> _CHECK_BITS] ^ (words & ((1 << _CHECK_BITS) - 1))
    return (words ^ error_patterns[syndromes]) >> _CHECK_BITS, syndromes


def codeword_keys(fingerprints: np.ndarray) -> Entries:
    """Return the distinct codeword pairs that each fingerprint's probes decode to."""
    keys = np.sort(_decode_probes(fingerprints) >> 2 * _CHECK_BITS)
    rows, columns = np.nonzero(np.diff(keys, prepend=-1))
    return fingerprints[rows], keys[rows, columns]


def split_by_syndromes(fingerprints: np.ndarray, keys: np.ndarray) -> Entries:
    """Refine `codeword_keys` by appending the error syndromes, which equal probes also share."""
    probes = _decode_probes(fingerprints)
    rows, columns = np.nonzero(probes >> 2 * _CHECK_BITS == keys[:, None])
    return fingerprints[rows], probes[rows, columns]


def split_by_third_segment(fingerprints: np.ndarray, keys: np.ndarray) -> Entries:
    """Refine syndrome keys with every word within two bits of the segment they exclude.

    Each resulting key represents a full 64-bit word, so at most 43 * 254 fingerprints can share it.
    """
    excluded_segment = keys >> 2 * (_INDEX_BITS + _CHECK_BITS)
    parts = []
    for segment_idx, (_, width) in enumerate(_SEGMENTS):
        selected = excluded_segment == segment_idx
        flips = _bit_flip_masks(width, MAX_DISTANCE // 2)
        words = _extract_segment(fingerprints[selected], segment_idx)[:, None] ^ flips
        key_hashes = mix64(keys[selected].view(np.uint64)).view(np.int64)
        parts.append(
            (
                fingerprints[selected].repeat(len(flips)),
                (key_hashes[:, None] ^ words).ravel(),
            )
        )
    return tuple(map(np.concatenate, zip(*parts)))


def _decode_probes(fingerprints: np.ndarray) -> np.ndarray:
    """Decode each fingerprint's probes, packed as (excluded segment, 2 indices, 2 syndromes)."""
    probes = []
    for excluded_segment in range(len(_SEGMENTS)):
        first, second = (i for i in range(len(_SEGMENTS)) if i != excluded_segment)
        low_bits = _SEGMENTS[second][1]
        pair = _extract_segment(fingerprints, first) << low_bits | _extract_segment(
            fingerprints, second
        )
        flipped = pair[:, None] ^ _bit_flip_masks(_SEGMENTS[first][1] + low_bits, 1)
        indices, syndromes = zip(*map(decode, np.divmod(flipped, 1 << low_bits)))
        codewords = (
            excluded_segment << _INDEX_BITS | indices[0]
        ) << _INDEX_BITS | indices[1]
        probes.append(
            (codewords << _CHECK_BITS | syndromes[0]) << _CHECK_BITS | syndromes[1]
        )
    return np.hstack(probes)


def _extract_segment(fingerprints: np.ndarray, segment_idx: int) -> np.ndarray:
    offset, width = _SEGMENTS[segment_idx]
    return (fingerprints >> offset) & ((1 << width) - 1)


@cache
def _bit_flip_masks(width: int, most: int) -> np.ndarray:
    """Return all `width`-bit masks with up to `most` bits set."""
    bits = [1 << position for position in range(width)]
    return np.array(
        [
            sum(subset)
            for count in range(most + 1)
            for subset in combinations(bits, count)
        ]
    )


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from codeword index to check bits and from syndrome to error pattern."""
    error_patterns = _bit_flip_masks(_INDEX_BITS + _CHECK_BITS, _CORRECTED_BITS)
    check_bits = _polynomial_remainders(np.arange(1 << _INDEX_BITS) << _CHECK_BITS)
    return (
        check_bits,
        error_patterns[np.argsort(_polynomial_remainders(error_patterns))],
    )


def _polynomial_remainders(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words
