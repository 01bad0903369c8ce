"""Text shingling and two shingle set sketches: circulant MinHash LSH bands and parity bitmaps.

Circulant MinHash (Li and Li, 2022) needs only two permutations for any signature length. The first
maps shingles to random positions in the universe. The second is circularly shifted by one position
per coordinate, so a shingle's coordinates form one contiguous slice of it, and the signature is the
element-wise minimum of those slices.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from footfall.llm.tasks import mix64

_UNIVERSE_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 256
_PARITY_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A shingle is `shingle_words` consecutive words, with ASCII letters lowercased; a shorter text
    forms a single shingle. Two texts match if their shingle sets have a Jaccard similarity of at
    least `percent`. They are a candidate pair if all `rows` coordinates agree in any of the `bands`.
    With the defaults, the false negative rate is one in two million at exactly 80% similarity, and
    far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent from 1 to 100")

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of a UTF-8 text."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def are_linked(self, left: set, right: set) -> bool:
        """Return whether two sets meet the Jaccard threshold. An empty set never matches."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def allows(self, diff_size: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold given the symmetric difference size and summed set sizes."""
        return diff_size * (100 + self.percent) <= total_size * (100 - self.percent)

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the shingles of a UTF-8 text as sorted, distinct 64-bit hashes."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(words))):
            hashes = mix64(hashes[:-1]) + word_hashes[offset:]
        hashes = np.sort(hashes)
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature. Coordinate k uses the second permutation shifted by k."""
        first_perm, shifted_perms = _build_permutations(
            self.bands * self.rows, self.seed
        )
        positions = first_perm[hashes % _UNIVERSE_SIZE]
        signature = np.full(shifted_perms.shape[1], _UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            batch_min = shifted_perms[
                positions[start : start + _SHINGLE_BATCH_SIZE]
            ].min(axis=0)
            np.minimum(signature, batch_min, out=signature)
        return signature

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray]:
        """Return a text's shingle count, shingle set digest and LSH bucket for each band."""
        hashes = self.hashes(text)
        bands = self.signature(hashes).reshape(self.bands, self.rows)
        buckets = np.fromiter(
            map(xxh3_64_intdigest, bands, range(self.bands)), np.uint64
        )
        return len(hashes), xxh3_128_digest(hashes), buckets.view(np.int64)

    def parity(self, text: bytes) -> tuple[int, bytes]:
        """Return a text's shingle count and a parity bitmap in which each shingle flips one bit.

        Shared shingles cancel when two bitmaps are XORed, so the popcount of the result is a lower
        bound on the size of the symmetric difference. Lengths are powers of two, so XOR-folding a
        bitmap gives the same set's bitmap at a shorter length.
        """
        hashes = self.hashes(text)
        num_bits = max(64, 1 << (_PARITY_BITS_PER_SHINGLE * len(hashes)).bit_length())
        flip_counts = np.bincount(
            (hashes % num_bits).astype(np.int64), minlength=num_bits
        )
        return len(hashes), np.packbits(flip_counts & 1, bitorder="little").tobytes()


@lru_cache(maxsize=1)
def _build_permutations(coordinates: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and each position's values under every shift of the second."""
    keys = mix64(mix64(np.arange(2 * _UNIVERSE_SIZE, dtype=np.uint64)) + seed % 2**64)
    first, second = keys.reshape(2, _UNIVERSE_SIZE).argsort().astype(np.uint32)
    return first, sliding_window_view(
        np.resize(second, _UNIVERSE_SIZE + coordinates - 1), coordinates
    )


class ParityTable:
    """Shingle counts and parity bitmaps for a small batch of texts, used to prune candidate pairs."""

    def __init__(
        self, similarity: SimilarityConfig, sizes: list[int], bitmaps: list[bytes]
    ):
        self._similarity = similarity
        self._sizes = np.array(sizes)
        self._bitmaps = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
        self._widths = np.array([len(bitmap) for bitmap in self._bitmaps])
        self._by_width: dict[int, np.ndarray] = {}

    def possible_partners(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` that may match `query_idx`, by ascending estimated distance."""
        size = self._sizes[query_idx]
        meets_threshold = self._similarity.allows
        candidates = candidates[
            meets_threshold(
                abs(self._sizes[candidates] - size), self._sizes[candidates] + size
            )
        ]
        if not len(candidates):
            return candidates
        folded = self._folded(
            min(self._widths[query_idx], self._widths[candidates].min())
        )
        min_diff = np.bitwise_count(folded[candidates] ^ folded[query_idx]).sum(
            axis=1, dtype=np.int64
        )
        total_size = self._sizes[candidates] + size
        may_match = meets_threshold(min_diff, total_size)
        return candidates[may_match][
            np.argsort((min_diff / total_size)[may_match], kind="stable")
        ]

    def _folded(self, width: int) -> np.ndarray:
        if width not in self._by_width:
            folded = self._by_width[width] = np.zeros(
                (len(self._bitmaps), width), np.uint64
            )
            for idx in np.flatnonzero(self._widths >= width):
                folded[idx] = np.bitwise_xor.reduce(
                    self._bitmaps[idx].reshape(-1, width)
                )
        return self._by_width[width]
