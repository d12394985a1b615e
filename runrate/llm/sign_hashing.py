"""Random-hyperplane locality-sensitive hashing (LSH) for cosine similarity.

A vector's sketch has one sign bit for each of ``SKETCH_BITS`` hyperplanes. A hyperplane separates
two vectors with probability angle / pi, so the Hamming distance between their sketches is binomial.
Each table buckets on its own random subset of the bits. Sketches alone therefore determine whether
two vectors are a candidate pair and in which tables they collide.
"""

import math
from bisect import bisect_left

import numpy as np

SKETCH_BITS = 256
VECTORS_PER_BUCKET = 64

# Fraction of the false-negative budget (1 - recall) allocated to the Hamming distance filter.
_MISS_BUDGET_FRACTION = 0.1


class LshTables:
    """LSH tables sized to find a pair at cosine ``threshold`` with probability ``recall``."""

    def __init__(
        self, n_vectors: int, threshold: float, recall: float, seed: int
    ) -> None:
        n_bits, n_tables = choose_table_shape(n_vectors, threshold, recall)
        self._seed = seed
        self._max_distance = max_hamming_distance(threshold, recall)
        self._bits = (
            np.random.RandomState(seed)
            .rand(n_tables, SKETCH_BITS)
            .argsort()[:, :n_bits]
        )
        is_selected = np.zeros((n_tables, SKETCH_BITS), bool)
        np.put_along_axis(is_selected, self._bits, True, axis=1)
        self._masks = np.packbits(is_selected, axis=1).view(np.uint64)

    def hyperplanes(self, width: int) -> np.ndarray:
        """Return the hyperplane normals as columns, for vectors of dimension ``width``."""
        return np.random.RandomState([self._seed, width]).randn(width, SKETCH_BITS)

    def codes(self, sign_bits: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each table, given its sign bit for every hyperplane."""
        bit_weights = 2 ** np.arange(self._bits.shape[1])
        return np.column_stack(
            [sign_bits[:, bits] @ bit_weights for bits in self._bits]
        )

    def are_close(self, sketches: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of sketches (rows of bytes) within the Hamming distance limit."""
        signs = 2 * np.unpackbits(sketches, axis=1).astype(np.float32) - 1
        return signs @ signs.T >= SKETCH_BITS - 2 * self._max_distance

    def unmet_before(
        self, table_idx: int, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the pairs of ``sketches`` row indices that do not collide in any earlier table."""
        words = sketches.view(np.uint64)
        for mask in self._masks[:table_idx]:
            if not len(left):
                break
            buckets_differ = ((words[left] ^ words[right]) & mask).any(axis=1)
            left = left[buckets_differ]
            right = right[buckets_differ]
        return left, right


def choose_table_shape(
    n_vectors: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Choose the bits per table to keep buckets small, and the table count to reach ``recall``."""
    n_bits = max((n_vectors // VECTORS_PER_BUCKET).bit_length(), 1)
    distances = range(max_hamming_distance(threshold, recall) + 1)
    pmf = _hamming_distance_pmf(threshold)[distances]
    n_subsets = math.comb(SKETCH_BITS, n_bits)
    miss_probs = np.array(
        [1 - math.comb(SKETCH_BITS - d, n_bits) / n_subsets for d in distances]
    )
    return n_bits, bisect_left(
        range(2**31), recall, key=lambda n: pmf @ (1 - miss_probs**n)
    )


def max_hamming_distance(threshold: float, recall: float) -> int:
    """Return the maximum Hamming distance allowed between the sketches of a candidate pair."""
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    tail_probs = np.cumsum(_hamming_distance_pmf(threshold)[::-1])
    return int(np.sum(tail_probs > _MISS_BUDGET_FRACTION * (1 - recall))) - 1


def _hamming_distance_pmf(cosine: float) -> np.ndarray:
    """Return the probability of each sketch Hamming distance, from 0, at this cosine similarity."""
    p_flip = math.acos(cosine) / math.pi
    n = SKETCH_BITS
    return np.array(
        [math.comb(n, d) * p_flip**d * (1 - p_flip) ** (n - d) for d in range(n + 1)]
    )
