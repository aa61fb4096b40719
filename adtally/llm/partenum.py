"""Generate PartEnum signatures. Any two sufficiently similar sets are guaranteed to share at least one.

The shingle domain is partitioned into *parts*, and each part into *cells*. A signature hashes a set's elements in
one part with a few cells omitted, for every choice of omitted cells. Sets that differ in only `k` elements cannot
differ much in every part, so with enough parts, some part has all its differences in the cells one signature omits
(Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

The allowed Hamming distance grows with set size, so each size *band* has its own number of parts. A pair is matched
in the band of its smaller set, so a set also emits signatures for the band below if it could have a match there.
More parts are used than one shared signature requires. This redundancy lets each set prune its most frequent
signatures, which come from empty cells and boilerplate, without introducing false negatives.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from math import comb

import numpy as np

from adtally.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from adtally.llm.shingles import ShingleSets, max_distance

_FIRST_BAND, _LARGEST_SET = 8, 2**31
# Use 25% more parts than the guarantee requires, plus a constant margin for the smallest sets.
_PART_FACTOR, _EXTRA_PARTS = 1.25, 4


@dataclass(frozen=True)
class PartEnum:
    # Jaccard threshold: sets are similar if `100 * intersection >= percent * union`.
    percent: int = 80
    cells_per_part: int = 3
    omitted_cells: int = 1

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and 0 <= self.omitted_cells < self.cells_per_part
        ):
            raise ValueError(
                "percent must be from 1 to 100, and a signature must keep a cell"
            )

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size in each band, spaced so that similar sets fall in the same or adjacent bands."""
        max_sizes = [_FIRST_BAND]
        ratio = max(100 / self.percent, 1.6)
        while max_sizes[-1] < _LARGEST_SET:
            max_sizes.append(int((max_sizes[-1] + 1) * ratio))
        return np.array(max_sizes)

    def memberships(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return set indices and bands: each non-empty set's own band, plus the one below if it could match there."""
        own_bands = np.searchsorted(self.band_tops, sizes)
        min_bands = np.searchsorted(self.band_tops, -(-sizes * self.percent // 100))
        non_empty = np.flatnonzero(sizes)
        cross_band = np.flatnonzero(min_bands < own_bands)
        return np.concatenate([non_empty, cross_band]), np.concatenate(
            [own_bands[non_empty], min_bands[cross_band]]
        )

    def spare(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return how many signatures a set can prune: one less than the minimum shared with any match in the band.

        If every set prunes this many from the end of a global ordering, each pair keeps its first shared signature.
        """
        num_parts = self._parts(bands)
        distance = self._reach(sizes, bands)
        part_bound = num_parts * (self.omitted_cells + 1) - distance
        changed_per_diff = comb(self.cells_per_part - 1, self.omitted_cells)
        cell_bound = (
            num_parts * comb(self.cells_per_part, self.omitted_cells)
            - distance * changed_per_diff
        )
        return np.maximum(part_bound, cell_bound) - 1

    def signatures(
        self, sets: ShingleSets
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all signatures as parallel arrays of set index, band and 64-bit signature hash."""
        set_indices, bands = self.memberships(sets.sizes)
        sizes = sets.sizes[set_indices]
        num_parts = self._parts(bands)
        hashes = sets.hashes[concat_ranges(sets.offsets[set_indices], sizes)]
        # Cells are hash ranges. Sets are sorted, so each cell is a contiguous run, fingerprinted by its sum.
        cell_counts = num_parts * self.cells_per_part
        cells = (
            (hashes >> 32) * np.repeat(cell_counts.astype(np.uint64), sizes) >> 32
        ).astype(np.int64)
        cells += np.repeat(lengths_to_offsets(cell_counts)[:-1], sizes)
        cell_offsets = lengths_to_offsets(
            np.bincount(cells, minlength=cell_counts.sum())
        )
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
        cell_sums = np.diff(prefix_sums[cell_offsets]).reshape(-1, self.cells_per_part)

        subsets = list(
            combinations(
                range(self.cells_per_part), self.cells_per_part - self.omitted_cells
            )
        )
        part_ids = concat_ranges(bands << 40, num_parts).astype(np.uint64) * np.uint64(
            len(subsets)
        )
        signature_hashes = [
            mix64(
                sum(
                    (cell_sums[:, cell] for cell in subset),
                    mix64(part_ids + np.uint64(subset_index + 1)),
                )
            )
            for subset_index, subset in enumerate(subsets)
        ]
        counts = num_parts * len(subsets)
        return (
            np.repeat(set_indices, counts),
            np.repeat(bands, counts),
            np.column_stack(signature_hashes).ravel(),
        )

    def _reach(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between a set and any match in the band."""
        max_sizes = self.band_tops[bands]
        return max_distance(
            sizes,
            np.where(sizes <= max_sizes, sizes * 100 // self.percent, max_sizes),
            self.percent,
        )

    def _parts(self, bands: np.ndarray) -> np.ndarray:
        min_parts = (self._reach(self.band_tops[bands], bands) + 1) / (
            self.omitted_cells + 1
        )
        return np.ceil(min_parts * _PART_FACTOR).astype(np.int64) + _EXTRA_PARTS
