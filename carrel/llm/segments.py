"""Inner product bounds from the per-segment means and standard deviations of two vectors.

A segment of n components decomposes into its mean and a zero-sum residual. Given the means, only
the residual term is unknown, so by Cauchy-Schwarz the inner product of two segments lies within

    n * (mean * mean' ± deviation * deviation').

Splitting a segment can only tighten the bound, so searches run from coarse to fine (Hwang, Han
and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding", 2012).
"""

from dataclasses import dataclass

import numpy as np

# Components per segment at the finest level, and segments merged at each coarser level.
MIN_SEGMENT_SIZE = 2
COARSENING_FACTOR = 4

# Bounds are widened by this fraction of the vectors' magnitude, well above float64 rounding error.
BOUND_TOLERANCE = 1e-9

# Compute products pair by pair once at most this fraction of a block's pairs remain candidates.
SPARSE_THRESHOLD = 1 / 32


@dataclass(frozen=True)
class Summary:
    """Segment `means` and standard `deviations` per vector, scaled by sqrt(segment size)."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, segment_size: int) -> "Summary":
        """Summarise segments of `segment_size` components; the last may be shorter."""
        starts = np.arange(0, vectors.shape[1], segment_size)
        sizes = np.diff(starts, append=vectors.shape[1])
        means = np.add.reduceat(vectors, starts, axis=1, dtype=float) / sizes
        residuals = vectors - np.repeat(means, sizes, axis=1)
        return cls(
            means * np.sqrt(sizes),
            np.sqrt(np.add.reduceat(residuals**2, starts, axis=1)),
        )

    @property
    def points(self) -> np.ndarray:
        """Embeddings that preserve vector norms and never increase pairwise distances."""
        return np.hstack([self.means, self.deviations])


def build_summaries(vectors: np.ndarray) -> list[Summary]:
    """Summarise the vectors at every resolution, from a single segment to the finest level."""
    segment_sizes = [MIN_SEGMENT_SIZE]
    while segment_sizes[-1] < vectors.shape[1]:
        segment_sizes.append(segment_sizes[-1] * COARSENING_FACTOR)
    return [Summary.of(vectors, size) for size in reversed(segment_sizes)]


def masked_inner_products(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute pairwise row inner products. Entries not selected by `mask` may be left as zero."""
    if np.count_nonzero(mask) > SPARSE_THRESHOLD * mask.size:
        return np.dot(left, right.T)
    products, (rows, columns) = np.zeros(mask.shape), np.nonzero(mask)
    products[rows, columns] = np.einsum("pd,pd->p", left[rows], right[columns])
    return products
