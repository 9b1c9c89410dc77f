"""Inverted multi-index (Babenko and Lempitsky, CVPR 2012): product quantisation of unit vectors.

Each half of a vector is quantised by its own codebook, and the codeword pair identifies its cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# Target number of vector-codeword distances to compute per block.
_BLOCK_ENTRIES = 2**21


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size, and the number of cells to probe per vector (`visits`)."""

    codebooks: tuple[np.ndarray, np.ndarray]
    visits: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray, n_codewords: int) -> MultiIndex:
        """Fit a k-means codebook for each vector half. `sample` must be shuffled unit vectors."""
        first, second = (
            _fit_kmeans(half, n_codewords) for half in np.array_split(sample, 2, axis=1)
        )
        return cls((first, second))

    @property
    def width(self) -> int:
        """The combined dimensionality of the codebooks."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def widened(self) -> MultiIndex:
        """Return a copy that probes 25% more cells, capped at the total number of cells."""
        return replace(
            self, visits=min(math.ceil(1.25 * self.visits), len(self.codebooks[0]) ** 2)
        )

    def nearest_cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each vector, nearest first. The first is its assigned cell.

        This is a vectorised multi-sequence traversal. With both codebooks sorted by distance, the
        rank pair (i, j) comes after the i * j - 1 pairs that are no larger in either rank, so only
        pairs with i * j <= visits need to be merged.
        """
        n_codewords = len(self.codebooks[0])
        ranks = np.arange(1, min(n_codewords, self.visits) + 1)
        rank_pairs = np.nonzero(np.outer(ranks, ranks) <= self.visits)
        cells = []
        for block in _split_into_blocks(
            pad_or_truncate(unit_vectors, self.width),
            max(n_codewords, len(rank_pairs[0])),
        ):
            cell_ids = 0
            cell_distances = 0.0
            halves = np.array_split(block, 2, axis=1)
            for half, codebook, rank_indices in zip(halves, self.codebooks, rank_pairs):
                distances = _codeword_distances(half, codebook)
                codeword_ids = np.argsort(distances, axis=1, kind="stable")[
                    :, rank_indices
                ]
                cell_ids = cell_ids * n_codewords + codeword_ids
                cell_distances = cell_distances + np.take_along_axis(
                    distances, codeword_ids, axis=1
                )
            nearest = np.argsort(cell_distances, axis=1, kind="stable")[
                :, : self.visits
            ]
            cells.append(np.take_along_axis(cell_ids, nearest, axis=1))
        return np.concatenate(cells)

    def recall_at(self, sample: np.ndarray, cosine: float) -> float:
        """Estimate recall for pairs with exactly this cosine similarity.

        A pair is found if either vector probes the other's assigned cell. Each vector is paired
        with a copy rotated towards another sample vector, since real neighbours differ along the
        directions in which the data vary.
        """
        noise = np.random.default_rng(0).normal(scale=1e-3, size=sample.shape)
        orthogonal = np.roll(sample, 1, axis=0) + noise
        orthogonal -= sample * np.sum(orthogonal * sample, axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        rotated = cosine * sample + math.sqrt(1 - cosine**2) * orthogonal
        cells = self.nearest_cells(sample)
        rotated_cells = self.nearest_cells(rotated)
        return float(
            np.mean(
                ((cells == rotated_cells[:, :1]) | (rotated_cells == cells[:, :1])).any(
                    axis=1
                )
            )
        )


def probe_mask(assigned_cells: np.ndarray, probed_cells: np.ndarray) -> np.ndarray:
    """Return a mask whose entry (i, j) is true if `probed_cells[j]` contains `assigned_cells[i]`."""
    unique_cells, inverse = np.unique(assigned_cells, return_inverse=True)
    indices = np.searchsorted(unique_cells, probed_cells).clip(
        max=len(unique_cells) - 1
    )
    rows, columns = np.nonzero(unique_cells[indices] == probed_cells)
    mask = np.zeros((len(unique_cells), len(probed_cells)), bool)
    mask[indices[rows, columns], rows] = True
    return mask[inverse]


def pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad the vectors to `width` dimensions."""
    return np.pad(vectors[:, :width], [(0, 0), (0, max(width - vectors.shape[1], 0))])


def _split_into_blocks(rows: np.ndarray, entries_per_row: int) -> list[np.ndarray]:
    return np.array_split(rows, 1 + len(rows) * entries_per_row // _BLOCK_ENTRIES)


def _codeword_distances(vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, minus each vector's squared norm."""
    return np.sum(codebook**2, axis=1) - 2 * vectors @ codebook.T


def _fit_kmeans(vectors: np.ndarray, n_clusters: int, n_iter: int = 10) -> np.ndarray:
    codebook = vectors[:n_clusters].copy()
    for _ in range(n_iter):
        blocks = _split_into_blocks(vectors, len(codebook))
        assignments = np.concatenate(
            [_codeword_distances(block, codebook).argmin(axis=1) for block in blocks]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(assignments, minlength=len(codebook))
        np.add.at(sums, assignments, vectors)
        codebook[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codebook
