"""Cell assignment and pruning bounds for a Voronoi kNN join (Lu et al., 2012).

Lifting reduces maximum inner product search to nearest neighbour search (Bachrach et al., 2014). Data vectors
are scaled into the unit ball and given an extra component that places them on the unit sphere. Queries are
normalised and their extra component is zero. A larger inner product then corresponds to a smaller distance,
and the triangle inequality applies.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import make_struct_array

# Distances are at most 2. Bounds are relaxed by far more than their rounding error so that ties are not pruned.
_TOLERANCE = 1e-5
_TILE_ENTRIES = 1 << 21


@dataclass(frozen=True)
class Cells:
    """The Voronoi cells of lifted pivots. ``scale`` is the maximum norm of the data vectors."""

    pivots: np.ndarray
    scale: float

    @classmethod
    def around(cls, vectors: pa.ListArray, dimensions: int, scale: float) -> "Cells":
        """Build cells using the given data vectors as pivots."""
        return cls(
            _project_to_unit_sphere(as_matrix(vectors, dimensions), scale), scale
        )

    def locate_data(self, vectors: pa.ListArray) -> pa.Array:
        """Return each data vector's ``cell`` and its ``distance`` from that cell's pivot."""
        return self._locate(
            _project_to_unit_sphere(
                as_matrix(vectors, self.pivots.shape[1] - 1), self.scale
            )
        )

    def locate_queries(self, vectors: pa.ListArray) -> pa.Array:
        """Return each query's ``cell`` and ``distance``. Zero queries stay at the origin, equidistant from all data."""
        matrix = as_matrix(vectors, self.pivots.shape[1]).astype(np.float64)
        return self._locate(
            matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
        )

    def least_needed(
        self, query_cell: int, query_radius: float, min_distances: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each cell's lower bound on the pivot distance of kNN candidates for the query cell.

        ``min_distances`` holds the minimum pivot distance for each cell and each of at least k disjoint classes of
        data. It gives an upper bound on the distance to any query's k-th neighbour, beyond which data is pruned.
        """
        pivot_distances = np.linalg.norm(self.pivots - self.pivots[query_cell], axis=1)
        knn_upper_bound = (
            query_radius
            + np.sort((pivot_distances[:, None] + min_distances).min(axis=0))[k - 1]
        )
        return pivot_distances - query_radius - knn_upper_bound - _TOLERANCE

    def neighbourhoods(self, sizes: dict[int, int], capacity: int) -> list[list[int]]:
        """Group nearby cells up to a total size of ``capacity``. An oversized cell gets its own group."""
        groups, remaining = [], np.array(sorted(sizes))
        while len(remaining):
            remaining = remaining[
                np.argsort(
                    np.linalg.norm(
                        self.pivots[remaining] - self.pivots[remaining[-1]], axis=1
                    ),
                    kind="stable",
                )
            ]
            n_cells = max(
                1,
                np.searchsorted(
                    np.cumsum([sizes[cell] for cell in remaining]),
                    capacity,
                    side="right",
                ),
            )
            groups.append(remaining[:n_cells].tolist())
            remaining = remaining[n_cells:]
        return groups

    def _locate(self, points: np.ndarray) -> pa.Array:
        cells = np.concatenate(
            [
                (tile @ self.pivots.T).argmax(axis=1)
                for tile in split_into_tiles(points, len(self.pivots))
            ]
        )
        return make_struct_array(
            cell=cells.astype(np.int32),
            distance=np.linalg.norm(points - self.pivots[cells], axis=1),
        )


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert integer vectors to a matrix with one zero-padded row per vector."""
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def split_into_tiles(rows: np.ndarray, n_vectors: int) -> list[np.ndarray]:
    """Split rows into contiguous tiles whose product with ``n_vectors`` vectors fits in a few megabytes."""
    tile_size = max(1, _TILE_ENTRIES // n_vectors)
    return [rows[start : start + tile_size] for start in range(0, len(rows), tile_size)]


def _project_to_unit_sphere(matrix: np.ndarray, scale: float) -> np.ndarray:
    scaled = matrix / max(scale, 1)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
