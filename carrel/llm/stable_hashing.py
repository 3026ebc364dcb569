"""Multi-probe locality-sensitive hashing (LSH) for Euclidean distance.

Each hash quantises a Gaussian (hence 2-stable) projection into intervals, and a table's bucket is a
tuple of such hashes (Datar, Immorlica, Indyk and Mirrokni, 2004). A neighbour outside the query's
bucket most likely lies across the boundaries nearest to the query, so adjacent buckets are probed
in order of boundary distance (Lv, Josephson, Wang, Charikar and Li, "Multi-probe LSH", 2007).
"""

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

# Number of candidate perturbations that each query ranks per probe.
SHORTLIST_FACTOR = 3


@dataclass(frozen=True)
class HashTables:
    """LSH tables that are deterministic given their settings, so each task can rebuild them.

    When `hashes` is 0, each table has a single bucket and the search is exact.
    """

    tables: int = 1
    hashes: int = 0
    width: float = 1.0
    probes: int = 1

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket in each table as a table-specific 64-bit id."""
        return self._locate(points)[0]

    def probed_buckets(self, points: np.ndarray) -> np.ndarray:
        """Return probes per point and table: its own bucket, then the likeliest adjacent ones."""
        base_buckets, offsets, multipliers = self._locate(points)
        distances = np.concatenate([offsets, 1 - offsets], axis=-1)
        boundary_order = np.argsort(distances, axis=-1)
        perturbations = _build_perturbation_sets(
            self.hashes, SHORTLIST_FACTOR * self.probes
        )
        costs = (
            np.square(np.take_along_axis(distances, boundary_order, -1)) @ perturbations
        )
        bucket_deltas = (
            np.concatenate([-multipliers, multipliers])[boundary_order] @ perturbations
        )
        probe_order = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
        return base_buckets[..., None] + np.take_along_axis(
            bucket_deltas, probe_order, -1
        )

    def _locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bucket ids, fractional offsets within intervals, and per-hash id multipliers."""
        rng = np.random.default_rng(0)
        directions = rng.standard_normal((points.shape[1], self.tables * self.hashes))
        projections = points @ directions / self.width + rng.random(
            self.tables * self.hashes
        )
        intervals, offsets = np.divmod(
            projections.reshape(len(points), self.tables, self.hashes), 1
        )
        multipliers = rng.integers(1 << 62, size=self.hashes)
        table_salts = rng.integers(1 << 62, size=self.tables)
        return (
            intervals.astype(np.int64) @ multipliers + table_salts,
            offsets,
            multipliers,
        )


def _build_perturbation_sets(num_hashes: int, max_sets: int) -> np.ndarray:
    """Return the boundary sets with the lowest expected crossing cost, as 0/1 columns.

    Boundaries are indexed by distance from the point, so the j-th is about j times as far as the
    nearest. The j-th boundaries from either end share an interval and cannot both be crossed.
    """
    num_boundaries = 2 * num_hashes
    perturbations, heap = [], [(0, ())]
    while heap and len(perturbations) < max_sets:
        _, candidate = heappop(heap)
        if not any(num_boundaries - 1 - j in candidate for j in candidate):
            perturbations.append(np.isin(np.arange(num_boundaries), candidate))
        next_boundary = candidate[-1] + 1 if candidate else 0
        if next_boundary < num_boundaries:
            for successor in {
                (*candidate, next_boundary),
                (*candidate[:-1], next_boundary),
            }:
                heappush(heap, (sum((j + 1) * (j + 2) for j in successor), successor))
    return np.array(perturbations, np.int64).T
