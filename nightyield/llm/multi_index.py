"""The inverted multi-index of Babenko and Lempitsky (2012), for cosine similarity search.

Each half of a unit vector is quantised with its own codebook, and the pair of codes identifies a cell of the product
grid. Two small codebooks thus give millions of cells, which can be probed in order of distance.
"""

from dataclasses import dataclass, replace

import numpy as np

_LLOYD_STEPS = 10
_CALIBRATION_PAIRS = 4_000
# Maximum number of entries in a distance or similarity matrix.
MATRIX_CELLS = 1 << 20


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow and underflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def chunk_rows(rows: np.ndarray, num_columns: int) -> list[np.ndarray]:
    """Split rows into consecutive chunks so that a chunk-by-``num_columns`` matrix fits within ``MATRIX_CELLS``."""
    chunk_size = max(MATRIX_CELLS // max(num_columns, 1), 1)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index with two ``codebooks``. ``probes`` is the number of nearest cells searched per vector."""

    codebooks: tuple[np.ndarray, np.ndarray]
    probes: int = 1

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_codes: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> "MultiIndex":
        """Fit up to ``num_codes`` centroids for each half of the unit vectors in ``sample``.

        The probe count is then increased until it reaches the target ``recall`` on the hardest pairs, those whose
        cosine similarity equals ``threshold``. A pair is found when either vector probes the other's home cell.
        """
        rng = np.random.default_rng(seed)
        index = cls(
            tuple(
                _fit_centroids(half, num_codes, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )
        pairs = _generate_pairs_at_cosine(threshold, sample, rng)
        while True:
            index = replace(index, probes=min(4 * index.probes, index.cell_count))
            a, b = map(index.nearest_cells, pairs)
            recall_curve = np.logical_or.accumulate(
                (a == b[:, :1]) | (b == a[:, :1]), axis=1
            ).mean(axis=0)
            if recall_curve[-1] >= recall:
                return replace(index, probes=int(np.argmax(recall_curve >= recall)) + 1)

    @property
    def cell_count(self) -> int:
        """The number of cells in the product grid."""
        return len(self.codebooks[0]) * len(self.codebooks[1])

    @property
    def width(self) -> int:
        """The dimension of the vectors that the index was fitted on."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def nearest_cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cells each vector probes, home cell first. Vectors are truncated or zero-padded to ``width``."""
        resized = np.pad(
            unit_vectors[:, : self.width],
            [(0, 0), (0, max(self.width - unit_vectors.shape[1], 0))],
        )
        return np.vstack(
            [
                self._traverse(chunk)
                for chunk in chunk_rows(resized, max(map(len, self.codebooks)))
            ]
        )

    def _traverse(self, vectors: np.ndarray) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorised over a batch of unit vectors.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row. The next nearest
        cell is always on the frontier: the first unvisited cell of some row.
        """
        distances = [
            _relative_squared_distances(half, codebook)
            for half, codebook in zip(
                np.array_split(vectors, 2, axis=1), self.codebooks
            )
        ]
        row_codes, column_codes = (
            np.argsort(dist, axis=1, kind="stable")[:, : self.probes]
            for dist in distances
        )
        row_dists = np.take_along_axis(distances[0], row_codes, axis=1)
        column_dists = np.take_along_axis(distances[1], column_codes, axis=1)
        column_dists = np.pad(column_dists, [(0, 0), (0, 1)], constant_values=np.inf)

        idx = np.arange(len(vectors))
        visited = np.zeros(row_dists.shape, np.int64)
        frontier = row_dists + column_dists[:, :1]
        cells = np.empty((len(vectors), self.probes), np.int64)
        for step in range(self.probes):
            row = frontier.argmin(axis=1)
            cells[:, step] = (
                row_codes[idx, row] * len(self.codebooks[1])
                + column_codes[idx, visited[idx, row]]
            )
            visited[idx, row] += 1
            frontier[idx, row] = (
                row_dists[idx, row] + column_dists[idx, visited[idx, row]]
            )
        return cells


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm as it does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_centroids(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit at most ``k`` centroids with k-means (Lloyd's algorithm)."""
    centroids = rng.permutation(np.unique(points, axis=0))[:k]
    for _ in range(_LLOYD_STEPS):
        nearest = np.concatenate(
            [
                _relative_squared_distances(chunk, centroids).argmin(axis=1)
                for chunk in chunk_rows(points, k)
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _generate_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate unit vector pairs with the given cosine, centred on sample rows and offset along row differences."""
    midpoints, a, b = sample[rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))]
    directions = a - b + 1e-6 * rng.standard_normal(midpoints.shape)
    directions = l2_normalize(
        directions - (directions * midpoints).sum(axis=1, keepdims=True) * midpoints
    )
    half_angle = np.arccos(cosine) / 2
    return tuple(
        np.cos(half_angle) * midpoints + sign * np.sin(half_angle) * directions
        for sign in (1, -1)
    )
