"""IVF-PQ: an inverted file with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass

import numpy as np

SUBSPACE_SIZE = 4

_CODEBOOK_SIZE = 256
_KMEANS_ITERATIONS = 6
_DISTANCE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Quantizer:
    """Approximates a vector as its list's centroid plus one codeword per residual subspace."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> "Quantizer":
        """Train on shuffled vectors whose dimension is a multiple of ``SUBSPACE_SIZE``."""
        sample = sample.astype(np.float32)
        centroids = _fit_kmeans(sample, n_lists)
        residuals = _split_into_subspaces(
            sample - centroids[_find_nearest_centroids(sample, centroids)]
        )
        codebooks = np.stack(
            [_fit_kmeans(subvectors, _CODEBOOK_SIZE) for subvectors in residuals]
        )
        return cls(centroids.astype(np.float64), codebooks)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, PQ code and reconstruction error."""
        list_ids = _find_nearest_centroids(vectors, self.centroids)
        residuals = vectors - self.centroids[list_ids]
        subspaces = zip(
            _split_into_subspaces(residuals.astype(np.float32)), self.codebooks
        )
        codes = np.stack(
            [
                _find_nearest_centroids(subvectors, codebook)
                for subvectors, codebook in subspaces
            ],
            1,
        ).astype(np.uint8)
        decoded = self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            vectors.shape
        )
        return list_ids, codes, np.linalg.norm(residuals - decoded, axis=1)

    def lists_within(
        self,
        vectors: np.ndarray,
        list_ids: np.ndarray,
        radius: float,
        max_probes: int | None = None,
    ) -> np.ndarray:
        """Return a (vector, list) mask of the inverted lists to probe.

        A list qualifies if its boundary with the vector's own list is within ``radius`` of the
        vector. ``max_probes`` keeps only that many, by nearest centroid and including ties.
        """
        distances = _squared_distances(vectors, self.centroids)
        margins = distances - distances[np.arange(len(vectors)), list_ids][:, None]
        centroid_distances = np.sqrt(
            np.maximum(_squared_distances(self.centroids[list_ids], self.centroids), 0)
        )
        is_within = margins <= 2 * radius * centroid_distances + 1e-9
        if max_probes is None or max_probes >= len(self.centroids):
            return is_within
        ranked_margins = np.partition(
            np.where(is_within, margins, np.inf), max_probes - 1
        )
        return is_within & (margins <= ranked_margins[:, [max_probes - 1]] + 1e-9)

    def asymmetric_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute distances from a list's PQ codes to unquantised queries using lookup tables."""
        residuals = _split_into_subspaces(
            (queries - self.centroids[list_id]).astype(np.float32)
        )
        sq_distances = np.zeros((len(codes), len(queries)), np.float32)
        for codebook, subvectors, subspace_codes in zip(
            self.codebooks, residuals, codes.T
        ):
            # A short list uses few codewords, so build the lookup table only for those.
            unique_codes, inverse = np.unique(subspace_codes, return_inverse=True)
            sq_distances += _squared_distances(codebook[unique_codes], subvectors)[
                inverse
            ]
        return np.sqrt(np.maximum(sq_distances, 0))


def _split_into_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, SUBSPACE_SIZE).swapaxes(0, 1)
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = left @ (-2 * right.T)
    sq_distances += np.einsum("ij,ij->i", left, left)[:, None]
    sq_distances += np.einsum("ij,ij->i", right, right)
    return sq_distances


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, -(-len(points) // _DISTANCE_BATCH_SIZE))
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        cluster_sums = np.stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T], 1
        )
        centroids[cluster_sizes > 0] = (
            cluster_sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centroids
