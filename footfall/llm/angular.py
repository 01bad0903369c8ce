"""Inner product search over integer vectors within score windows, with angle-based pruning.

Angles satisfy the triangle inequality. If two vectors are at angles a and b from a reference
direction, the angle between them is at least |a - b| and at most min(a + b, 2 * pi - a - b).
The cosines of these limits, multiplied by the two norms, bound the inner product.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from typing import Self

import numpy as np

ROWS_PER_CHUNK = 256

# Well above the error in two angles from float32 rounding or from arccos of a value near 1.
_ANGLE_TOLERANCE = 1e-5
_NORM_TOLERANCE = 1e-9
# Float arithmetic is exact for integers below these limits, and much faster than numpy integers.
_EXACT_DTYPE_LIMITS = ((2.0**23, np.float32), (2.0**52, np.float64), (np.inf, np.int64))
_KMEANS_ITERATIONS = 8


def fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit unit-length centroids using spherical k-means with farthest-point initialization."""
    points = _l2_normalize(sample[sample.any(axis=1)])
    if not len(points):
        return np.eye(1, sample.shape[1])
    seeds, max_similarity = [0], points @ points[0]
    while len(seeds) < min(count, len(points)):
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[seeds[-1]])
    centroids = points[seeds]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.eye(len(seeds))[(points @ centroids.T).argmax(axis=1)].T @ points
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _l2_normalize(sums), centroids
        )
    return centroids


def compute_angles(directions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return each vector's angle to each direction. The zero vector is orthogonal to all."""
    return np.arccos((_l2_normalize(vectors) @ directions.T).clip(-1, 1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class VectorBatch:
    """A batch of vectors stored as parallel arrays, with one row per vector."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> Self:
        return type(self)(*(getattr(self, field.name)[rows] for field in fields(self)))

    def scores(self, other: Self) -> np.ndarray:
        """Return the exact pairwise inner products between this batch and `other`.

        No partial sum exceeds the product of the norms, so that product determines the dtype.
        """
        max_score = self.norms.max() * other.norms.max()
        dtype = next(dtype for limit, dtype in _EXACT_DTYPE_LIMITS if max_score < limit)
        return self.components.astype(dtype) @ other.components.T.astype(dtype)

    def score_bounds(self, other: Self) -> tuple[np.ndarray, np.ndarray]:
        """Return integer lower and upper bounds on each vector's scores against all of `other`."""
        other_min = other.angles.min(axis=0)
        other_max = other.angles.max(axis=0)
        min_angle = np.maximum(other_min - self.angles, self.angles - other_max).max(
            axis=1
        )
        max_angle = np.minimum(
            self.angles + other_max, 2 * np.pi - self.angles - other_min
        ).min(axis=1)
        cosines = np.cos(
            np.clip(
                [max_angle + _ANGLE_TOLERANCE, min_angle - _ANGLE_TOLERANCE], 0, np.pi
            )
        )
        norms = np.outer([other.norms.min(), other.norms.max()], self.norms)
        lower = ((cosines[0] - _NORM_TOLERANCE) * norms).min(axis=0)
        upper = ((cosines[1] + _NORM_TOLERANCE) * norms).max(axis=0)
        return np.floor(lower), np.ceil(upper)

    def runs(self, by_label: bool) -> Iterator[Self]:
        """Yield small chunks of vectors with the same nearest direction, to keep bounds tight."""
        nearest = self.angles.argmin(axis=1)
        angle = self.angles.min(axis=1)
        order = np.lexsort(
            (angle, self.labels, nearest) if by_label else (angle, nearest)
        )
        for cluster in np.split(order, np.flatnonzero(np.diff(nearest[order])) + 1):
            for start in range(0, len(cluster), ROWS_PER_CHUNK):
                yield self[cluster[start : start + ROWS_PER_CHUNK]]


class WindowSearch:
    """Finds the top `count` rows in each score window. Each window belongs to one anchor.

    If `same_label` is set, candidates must have the anchor's label and exclude the anchor itself;
    otherwise they must have a different label. Rows rank by score descending, then id ascending.
    Once a window is full, its lower bound is raised to its lowest score, which prunes more chunks.

    `anchor_indices` maps each window to its anchor and must be sorted ascending. A row that scores
    exactly a window's lower bound qualifies only if its id is at most the window's `last_ids` entry.
    """

    def __init__(
        self,
        anchors: VectorBatch,
        anchor_indices: np.ndarray,
        bounds: tuple[np.ndarray, np.ndarray],
        count: int,
        same_label: bool,
        last_ids: np.ndarray | int = np.iinfo(np.int64).max,
    ):
        self._anchors = anchors
        self._owners = anchor_indices
        self._count, self._same_label = count, same_label
        self._low = bounds[0].copy()
        self._high = bounds[1]
        self._last_id = np.full(len(anchor_indices), last_ids)
        self._found = [np.empty((3, 0), np.int64)]
        self._unranked = 0

    def offer(self, chunk: VectorBatch) -> None:
        """Score a chunk against only the anchors with a window that overlaps its score bounds."""
        windows = self._overlapping(chunk)
        if not len(windows):
            return
        window, score, column = self._near(windows, chunk)
        anchor_idx = self._owners[window]
        row_id = chunk.ids[column]
        eligible = self._anchors.labels[anchor_idx] != chunk.labels[column]
        if self._same_label:
            eligible = ~eligible & (self._anchors.ids[anchor_idx] != row_id)
        is_better = score >= self._low[window] + (row_id > self._last_id[window])
        is_better &= eligible & (score <= self._high[window])
        self._found.append(np.stack([window, score, row_id])[:, is_better])
        self._unranked += is_better.sum()
        if self._unranked > self._count * len(self._owners):
            self.best()

    def best(self) -> np.ndarray:
        """Return the current top-k results as a three-row array of windows, scores and ids."""
        matches = np.hstack(self._found)
        matches = matches[:, np.lexsort((matches[2], -matches[1], matches[0]))]
        ranks = np.arange(1, matches.shape[1] + 1) - np.searchsorted(
            matches[0], matches[0]
        )
        full_windows, kth_scores, kth_ids = matches[:, ranks == self._count]
        self._low[full_windows], self._last_id[full_windows] = kth_scores, kth_ids
        self._found, self._unranked = [matches[:, ranks <= self._count]], 0
        return self._found[0]

    def _near(self, windows: np.ndarray, chunk: VectorBatch) -> tuple[np.ndarray, ...]:
        """Return windows, scores and chunk indices for scores in range of their anchor's `windows`.

        Few scores qualify, so the matrix is filtered once on the overall range, not per window.
        """
        anchor_indices, offsets, counts = np.unique(
            self._owners[windows], True, return_counts=True
        )
        scores = self._anchors[anchor_indices].scores(chunk)
        # Rounding is monotonic, so casting the bounds cannot exclude an exactly representable score.
        low = np.minimum.reduceat(self._low[windows], offsets).astype(scores.dtype)[
            :, None
        ]
        high = np.maximum.reduceat(self._high[windows], offsets).astype(scores.dtype)[
            :, None
        ]
        rows, columns = np.divmod(
            np.flatnonzero((scores >= low) & (scores <= high)), len(chunk.ids)
        )
        hits, window_idx = np.nonzero(np.arange(counts.max()) < counts[rows, None])
        hit_scores = scores[rows, columns].astype(np.int64)
        return (
            windows[offsets[rows[hits]] + window_idx],
            hit_scores[hits],
            columns[hits],
        )

    def _overlapping(self, chunk: VectorBatch) -> np.ndarray:
        lower, upper = (
            bound[self._owners] for bound in self._anchors.score_bounds(chunk)
        )
        overlaps = np.maximum(lower, self._low) <= np.minimum(upper, self._high)
        if self._same_label:
            overlaps &= np.isin(self._anchors.labels, chunk.labels)[self._owners]
        return np.flatnonzero(overlaps)
