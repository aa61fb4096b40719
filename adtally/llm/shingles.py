"""Convert texts to sets of hashed word shingles and compare them by exact Jaccard similarity.

ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer words than the shingle width
yields one shingle of all its words, and a text with no words yields none. Shingles are represented by 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from adtally.llm.arrays import (
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    mix64,
)
from adtally.llm.words import split_words

# An odd multiplier (the 64-bit golden ratio constant) that makes shingle hashes sensitive to word order.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets in a flat array. Set `i` is `hashes[offsets[i]:offsets[i + 1]]`, sorted in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        return [xxhash.xxh3_128_digest(self[index]) for index in range(len(self))]


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the distinct `width`-word shingles of each full text."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct()),
        np.uint64,
        len(words.vocabulary),
    )
    # Zero padding completes a short text's only shingle and prevents shingles from crossing text boundaries.
    lengths = np.diff(words.offsets)
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]

    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    multisets = ShingleSets(
        mix64(rolling_hashes[concat_ranges(starts[:-1], counts)]),
        lengths_to_offsets(counts),
    )
    for index in range(len(multisets)):
        multisets[index].sort()
    is_first = np.ones(len(multisets.hashes) + 1, bool)
    is_first[1:-1] = multisets.hashes[1:] != multisets.hashes[:-1]
    is_first[multisets.offsets] = True
    return ShingleSets(
        multisets.hashes[is_first[:-1]],
        lengths_to_offsets(is_first[:-1])[multisets.offsets],
    )


def max_distance(size, other_size, percent: int):
    """Return the maximum Hamming distance at which two sets satisfy `100 * intersection >= percent * union`."""
    return (size + other_size) * (100 - percent) // (100 + percent)


def find_spanning_edges(sets: ShingleSets, percent: int) -> np.ndarray:
    """Return the edges of a spanning forest of the similarity graph, as pairs of set indices.

    The traversal skips visited sets. The Hamming distance between two parity sketches is a lower bound on the
    distance between their sets, which prunes most remaining pairs before the exact comparison.
    """
    sizes = sets.sizes
    sketches = _build_parity_sketches(sets)
    edges = []
    unvisited, frontier = np.arange(len(sets)), []
    while len(unvisited):
        node, unvisited = (
            (frontier.pop(), unvisited) if frontier else (unvisited[0], unvisited[1:])
        )
        max_distances = max_distance(sizes[node], sizes[unvisited], percent)
        is_similar = (
            np.bitwise_count(sketches[unvisited] ^ sketches[node]).sum(
                axis=1, dtype=np.int64
            )
            <= max_distances
        )
        for index in np.flatnonzero(is_similar):
            is_similar[index] = (
                _hamming_distance(sets[node], sets[unvisited[index]])
                <= max_distances[index]
            )
        frontier += unvisited[is_similar].tolist()
        edges += [(node, neighbor) for neighbor in unvisited[is_similar]]
        unvisited = unvisited[~is_similar]
    return np.array(edges, np.int64).reshape(-1, 2)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> int:
    intersection_size = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return len(left) + len(right) - 2 * intersection_size


def _build_parity_sketches(sets: ShingleSets) -> np.ndarray:
    width = len(sets.hashes) * _SKETCH_BITS_PER_SHINGLE // (64 * len(sets)) + 1
    sketches = np.zeros(len(sets) * width, np.uint64)
    indices = parent_row_indices(sets.sizes) * width + (
        (sets.hashes >> 32) * np.uint64(width) >> 32
    ).astype(np.int64)
    np.bitwise_xor.at(sketches, indices, np.uint64(1) << (sets.hashes & np.uint64(63)))
    return sketches.reshape(len(sets), width)
