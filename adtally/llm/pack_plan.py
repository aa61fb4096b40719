"""Plan sequence packing using only the histogram of chunk lengths.

A pattern is a combination of up to three lengths that fills a sequence exactly. Non-negative least squares (NNLS)
finds the repeat counts that best match the histogram (Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing
without cross-contamination", 2021). The counts are rounded down and capped by the available chunks, and the remainder
is packed with best-fit decreasing. Time and memory depend only on the capacity, not on the number of chunks.
"""

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

MAX_CAPACITY = 4096

# The fit converges once no pattern's summed residual exceeds this many chunks, which is comparable to rounding error.
_TOLERANCE = 0.5
_STEPS_PER_LENGTH = 4
_NEGLIGIBLE, _ALMOST_WHOLE = 1e-9, 1e-3
_ROUNDING_FACTORS = (1, 0.9, 0.7, 0.4, 0.1)


class Layout(NamedTuple):
    """A layout shared by `repeats` sequences. `contents` holds its ordered (chunk length, chunk count) pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def plan_layouts(histogram: np.ndarray) -> list[Layout]:
    """Return layouts holding exactly `histogram[n]` chunks of each length `n`, from 1 to the capacity (last index).

    NNLS only considers exact patterns, so it can use up short chunks that would have nearly filled the gap next to
    a long one. Counts for three-chunk patterns are therefore scaled by several factors, and the best plan is kept.
    """
    patterns = enumerate_exact_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    patterns, repeats = patterns[repeats > 0], repeats[repeats > 0]
    scaled_repeats = [
        np.where(patterns[:, 2] > 0, factor, 1) * repeats
        for factor in _ROUNDING_FACTORS
    ]
    plans = [
        _build_rounded_plan(patterns, counts, histogram) for counts in scaled_repeats
    ]
    return min(plans, key=lambda layouts: sum(layout.repeats for layout in layouts))


def _build_rounded_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> list[Layout]:
    remaining = histogram.astype(np.int64)
    layouts = []
    for index in np.argsort(-repeats, kind="stable"):
        length_counts = Counter(length for length in patterns[index].tolist() if length)
        max_repeats = min(
            remaining[length] // count for length, count in length_counts.items()
        )
        if rounded := int(min(repeats[index] + _ALMOST_WHOLE, max_repeats)):
            layouts.append(Layout(tuple(length_counts.items()), rounded))
            for length, count in length_counts.items():
                remaining[length] -= count * rounded
    return layouts + best_fit_decreasing(remaining)


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all non-increasing triples of observed lengths that sum to the capacity. Length 0 is an unused slot."""
    capacity = len(histogram) - 1
    usable = histogram > 0
    usable[0] = True
    first, second = (
        grid.ravel()
        for grid in np.meshgrid(*[np.flatnonzero(usable).astype(np.int32)] * 2)
    )
    third = capacity - first - second
    descending = (first >= second) & (second >= third) & (third >= 0)
    patterns = np.column_stack(
        [first[descending], second[descending], third[descending]]
    ).astype(np.int64)
    return patterns[usable[patterns[:, 2]]]


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Return the non-negative repeat counts that minimize squared error against the histogram.

    Uses the Lawson-Hanson active-set method, which selects no more patterns than there are lengths, so rounding
    loss is small. Every iterate is feasible, and chunks the fit does not cover are still packed afterwards.
    """
    repeats = np.zeros(len(patterns))
    target = np.concatenate([[0.0], histogram[1:]])
    active = _ActivePatterns(patterns, target)
    columns = np.ascontiguousarray(patterns.T)
    tolerance = max(_TOLERANCE, target.mean() * 1e-6)
    for _ in range(_STEPS_PER_LENGTH * len(histogram) if len(patterns) else 0):
        fitted = np.bincount(
            patterns[active.members].ravel(),
            np.repeat(repeats[active.members], 3),
            len(target),
        )
        residual = np.concatenate([[0.0], (target - fitted)[1:]])
        gain = sum(residual.take(column) for column in columns)
        if gain.max() <= tolerance or not active.add(int(gain.argmax())):
            break
        while len(negative := np.flatnonzero((solution := active.solution()) < 0)):
            current = repeats[active.members]
            step_sizes = current[negative] / (current[negative] - solution[negative])
            repeats[active.members] = np.maximum(
                current + step_sizes.min() * (solution - current), 0
            )
            repeats[active.remove(negative[step_sizes.argmin()])] = 0
        repeats[active.members] = solution
    return repeats


class _ActivePatterns:
    """The active set of patterns, with an incrementally updated inverse of their Gram matrix."""

    def __init__(self, patterns: np.ndarray, target: np.ndarray):
        self._patterns, self._wanted = patterns, target
        self._inverse = np.zeros((len(target), len(target)))
        self.members = np.zeros(0, np.int64)

    def solution(self) -> np.ndarray:
        """Return the unconstrained least-squares counts for the active patterns, which may be negative."""
        size = len(self.members)
        return self._inverse[:size, :size] @ self._wanted[
            self._patterns[self.members]
        ].sum(axis=1)

    def add(self, pattern: int) -> bool:
        """Add a pattern, or return False if it is linearly dependent, meaning its gain was only rounding error."""
        size = len(self.members)
        column = np.bincount(self._patterns[pattern], minlength=len(self._wanted))
        column[0] = 0
        inner_products = column[self._patterns[self.members]].sum(axis=1)
        projection = self._inverse[:size, :size] @ inner_products
        schur_complement = column @ column - inner_products @ projection
        if schur_complement < _NEGLIGIBLE or size == len(self._wanted):
            return False
        self._inverse[size, :] = self._inverse[:, size] = 0
        self._add_square(np.append(projection, -1), schur_complement)
        self.members = np.append(self.members, pattern)
        return True

    def remove(self, index: int) -> int:
        """Remove and return the active pattern at `index`, moving the last one into its position."""
        last = len(self.members) - 1
        pattern = self.members[index]
        self._add_square(
            self._inverse[index, : last + 1].copy(), -self._inverse[index, index]
        )
        self._inverse[index, :] = self._inverse[last, :]
        self._inverse[:, index] = self._inverse[:, last]
        self.members[index] = self.members[last]
        self.members = self.members[:last]
        return pattern

    def _add_square(self, vector: np.ndarray, divisor: float) -> None:
        """Apply a sparse rank-one update to the inverse. Most patterns share no length, so few rows change."""
        rows = np.flatnonzero(np.abs(vector) > _NEGLIGIBLE**1.5)
        self._inverse[rows, : len(vector)] += np.outer(vector[rows] / divisor, vector)


def best_fit_decreasing(histogram: np.ndarray) -> list[Layout]:
    """Run best-fit decreasing bin packing on groups of identical sequences rather than one chunk at a time."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[Layout]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                (
                    space
                    for space in range(length, capacity)
                    if by_free_space.get(space)
                ),
                capacity,
            )
            contents, repeats = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else Layout((), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            filled = min(repeats, remaining // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                Layout((*contents, (length, per_sequence)), filled)
            )
            if contents and filled < repeats:
                by_free_space[free_space].append(Layout(contents, repeats - filled))
            remaining -= per_sequence * filled
    return [
        layout for space in sorted(by_free_space) for layout in by_free_space[space]
    ]
