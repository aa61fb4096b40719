"""Find vectors with high cosine similarity by counting collisions in one-dimensional random projections.

Projected onto a Gaussian direction, two unit vectors at distance `d` differ by `N(0, d^2)`. They *collide* if one
falls in a window centered on the other. Close pairs collide in many projections and distant pairs in few. The binomial
distribution gives the count that a pair at the threshold reaches with the target recall (Huang, Feng, Zhang,
Fang and Ng, "Query-aware locality-sensitive hashing", 2015).

A window covers a fixed fraction of the vectors, so collision counting alone is quadratic. Large groups are therefore
first bucketed by random-hyperplane LSH, using as many independent hash tables as the target recall requires.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from adtally.llm.arrays import parent_row_indices, concat_ranges

_VALUES_PER_CHECK = 2**20


@dataclass(frozen=True)
class CollisionCounting:
    threshold: float = 0.98
    # Probability of finding a pair exactly at the threshold. It rises quickly for more similar pairs.
    recall: float = 0.999
    projections: int = 64
    # Upper bound on the average number of vectors per LSH bucket.
    cell_vectors: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.min_collisions > 0
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, with enough projections for that recall"
            )

    @property
    def window(self) -> float:
        """The half-width of the collision window: half the distance of a pair at the threshold."""
        return math.sqrt(2 - 2 * self.threshold) / 2 + 1e-7

    @cached_property
    def min_collisions(self) -> int:
        """The highest collision threshold that stays within this step's half of the false-negative budget."""
        collision_prob = math.erf(0.5 / math.sqrt(2))
        trials = self.projections
        miss_prob = 0.0
        for count in range(trials):
            miss_prob += (
                math.comb(trials, count)
                * collision_prob**count
                * (1 - collision_prob) ** (trials - count)
            )
            if miss_prob > (1 - self.recall) / 2:
                return count
        return trials

    def cuts(self, group_size: int) -> tuple[int, int]:
        """Return the number of LSH tables and the number of sign bits per table for a group of this size."""
        num_bits = max(0, math.ceil(math.log2(group_size / self.cell_vectors)))
        miss_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** num_bits
        return (
            math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if miss_prob else 1
        ), num_bits

    def cells(self, vectors: np.ndarray, num_tables: int, num_bits: int) -> np.ndarray:
        """Return each vector's bucket ID in each LSH table."""
        planes = np.random.default_rng([self.seed, 0]).standard_normal(
            (vectors.shape[1], num_tables * num_bits)
        )
        sign_bits = (_rescale_vectors(vectors) @ planes > 0).reshape(
            len(vectors), num_tables, num_bits
        )
        return sign_bits @ (1 << np.arange(num_bits))

    def candidates(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct pairs of row indices with at least `min_collisions` collisions."""
        size = len(vectors)
        scaled = _rescale_vectors(vectors)
        directions = np.random.default_rng([self.seed, 1]).standard_normal(
            (self.projections, vectors.shape[1])
        )
        collisions = np.zeros(size * size, np.uint16)
        successors = np.arange(1, size + 1)
        for positions in directions @ scaled.T / np.linalg.norm(scaled, axis=1):
            order = np.argsort(positions)
            # Windows are symmetric, so each vector only needs to scan forward.
            counts = (
                np.searchsorted(
                    positions[order], positions[order] + self.window, "right"
                )
                - successors
            )
            collisions[
                (order * size)[parent_row_indices(counts)]
                + order[concat_ranges(successors, counts)]
            ] += 1
        collisions = collisions.reshape(size, size)
        return np.nonzero(np.triu(collisions + collisions.T >= self.min_collisions))

    def verify(
        self, vectors: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose double-precision cosine similarity meets the threshold."""
        scaled = _rescale_vectors(vectors)
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        is_similar = np.zeros(len(left), bool)
        batch_size = max(1, _VALUES_PER_CHECK // vectors.shape[1])
        for start in range(0, len(left), batch_size):
            a = left[start : start + batch_size]
            b = right[start : start + batch_size]
            cosines = np.einsum("ij,ij->i", scaled[a], scaled[b]) / np.sqrt(
                squared_norms[a] * squared_norms[b]
            )
            is_similar[start : start + batch_size] = cosines >= self.threshold
        return is_similar


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two so squares do not overflow or underflow. Cosines are unchanged."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)
