"""Exact Jaccard similarity join within one tile, using set relations to skip redundant work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(PVLDB 2017). Each set is an array of token ids in the join's global order. Sets are sorted by
ascending size.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from runrate.llm.batches import sizes_to_offsets, concat_ranges, run_start_mask


def min_required_overlap(size: int | np.ndarray, ratio: Fraction) -> int | np.ndarray:
    """Return ``ceil(ratio * size)`` using integer arithmetic."""
    return -(-size * ratio.numerator // ratio.denominator)


class BlockIndex:
    """Inverted index of set prefixes, with postings blocked by set size and sorted by position.

    Two sets can only be similar if both have enough tokens remaining from their first shared token.
    All sets in a block require the same overlap with a probe, so once a posting fails this
    positional filter, the rest of the block is skipped.
    """

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction) -> None:
        sizes = np.array([len(tokens) for tokens in sets])
        lengths = sizes - min_required_overlap(sizes, threshold) + 1
        self._sizes = sizes
        self._stride = int(sizes.max()) + 1
        self._prefixes = [
            tokens[:length] for tokens, length in zip(sets, lengths, strict=True)
        ]
        self._share_of_both = threshold / (1 + threshold)

        set_ids = np.repeat(np.arange(len(sets)), lengths)
        positions = concat_ranges(0, lengths)
        tokens = np.concatenate(self._prefixes)
        blocks = tokens * self._stride + sizes[set_ids]
        order = np.lexsort((positions, blocks))
        start_mask = run_start_mask(blocks[order])
        self._owners = set_ids[order]
        self._tokens = tokens[order]
        self._blocks = blocks[order][start_mask]
        self._block_starts = np.flatnonzero(start_mask)
        self._entries = (np.cumsum(start_mask) - 1) * self._stride + positions[order]

    def probe(self, set_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the set ids and tokens of postings that pass the length and positional filters.

        Only sets at least as large as the probe set are considered.
        """
        prefix = self._prefixes[set_id]
        size = self._sizes[set_id]
        ratio = self._share_of_both
        tokens_left = size - np.arange(len(prefix))
        max_sizes = tokens_left * ratio.denominator // ratio.numerator - size
        base_keys = prefix * self._stride
        first = self._blocks.searchsorted(base_keys + size)
        end = self._blocks.searchsorted(
            base_keys + np.minimum(max_sizes + 1, self._stride)
        )
        blocks = concat_ranges(first, np.maximum(end - first, 0))

        sizes = self._blocks[blocks] % self._stride
        starts = self._block_starts[blocks]
        last_position = sizes - min_required_overlap(size + sizes, ratio)
        skip_from = self._entries.searchsorted(
            blocks * self._stride + last_position, "right"
        )
        postings = concat_ranges(starts, skip_from - starts)
        return self._owners[postings], self._tokens[postings]


class OverlapCounter:
    """Computes a set's overlap with all other sets incrementally from the nearest cached set.

    Only tokens in the symmetric difference are looked up, which is cheap for near duplicates.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sets = sets
        self._sizes = np.array([len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        self._holders = np.repeat(np.arange(len(sets)), self._sizes)[np.argsort(tokens)]
        self._list_sizes = np.bincount(tokens)
        self._list_starts = sizes_to_offsets(self._list_sizes)
        self._known: dict[int, np.ndarray] = {}
        self._nearest, self._distance = np.full(len(sets), -1), self._sizes.copy()

    def of(self, set_id: int) -> np.ndarray:
        tokens = self._sets[set_id]
        nearest = int(self._nearest[set_id])
        if nearest < 0:
            overlaps = self._count_holders(tokens)
        else:
            added = np.setdiff1d(tokens, self._sets[nearest], assume_unique=True)
            removed = np.setdiff1d(self._sets[nearest], tokens, assume_unique=True)
            overlaps = self._known[nearest] + self._count_holders(added)
            overlaps -= self._count_holders(removed)
        self._known[set_id] = overlaps
        distance = len(tokens) + self._sizes - 2 * overlaps
        is_closer = distance < self._distance
        self._nearest[is_closer], self._distance[is_closer] = (
            set_id,
            distance[is_closer],
        )
        return overlaps

    def _count_holders(self, tokens: np.ndarray) -> np.ndarray:
        postings = concat_ranges(self._list_starts[tokens], self._list_sizes[tokens])
        return np.bincount(self._holders[postings], minlength=len(self._sets))


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    threshold: Fraction,
    is_owned: np.ndarray,
    join_sides: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find similar set pairs on different ``join_sides`` whose first shared token this tile owns.

    ``is_owned`` is a boolean mask indexed by token id.
    """
    index = BlockIndex(sets, threshold)
    overlaps = OverlapCounter(sets)
    sizes = np.array([len(tokens) for tokens in sets])
    overlap_ratio = threshold / (1 + threshold)
    sentinel = len(is_owned)
    is_owned = np.append(is_owned, False)
    is_similar = np.zeros((len(sets), len(sets)), bool)
    for set_id in range(len(sets) - 1):
        first_shared = np.full(len(sets), sentinel)
        np.minimum.at(first_shared, *index.probe(set_id))
        first_shared[: set_id + 1] = sentinel
        candidates = is_owned[first_shared] & (join_sides != join_sides[set_id])
        if candidates.any():
            min_overlaps = min_required_overlap(sizes[set_id] + sizes, overlap_ratio)
            is_similar[set_id] = candidates & (overlaps.of(set_id) >= min_overlaps)
    return np.nonzero(is_similar)
