"""Patience diff: align two sequences, anchoring on items that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import groupby, pairwise
from operator import itemgetter


def align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Return index pairs of matching items, increasing in both sequences.

    Matches the common prefix and suffix, then the longest common subsequence of the remaining items
    that are unique on both sides. Each gap between these anchors is aligned in the same way.
    ``None`` matches itself but is never an anchor.
    """
    matches = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a_start, a_end, b_start, b_end = gaps.pop()
        while a_start < a_end and b_start < b_end and a[a_start] == b[b_start]:
            matches.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_end and b_start < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        unique_a, unique_b = _unique_item_positions(
            a, a_start, a_end
        ), _unique_item_positions(b, b_start, b_end)
        if anchors := _longest_increasing_subsequence(
            [(pos, unique_b[x]) for x, pos in unique_a.items() if x in unique_b]
        ):
            matches += anchors
            boundaries = [(a_start - 1, b_start - 1), *anchors, (a_end, b_end)]
            for (i, j), (next_i, next_j) in pairwise(boundaries):
                gaps.append((i + 1, next_i, j + 1, next_j))
    return sorted(matches)


def align_moves(
    a: Sequence[Hashable], b: Sequence[Hashable], matches: Sequence[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return index pairs of equal items that are missing from ``matches`` because they moved.

    An item that is unique among the unmatched items on both sides anchors a block, which is extended
    over adjacent unmatched items that are equal. No index is used twice.
    """
    unmatched_a = dict(enumerate(a))
    unmatched_b = dict(enumerate(b))
    for i, j in matches:
        del unmatched_a[i], unmatched_b[j]
    unique_a = _unique_item_positions(
        [unmatched_a.get(pos) for pos in range(len(a))], 0, len(a)
    )
    unique_b = _unique_item_positions(
        [unmatched_b.get(pos) for pos in range(len(b))], 0, len(b)
    )
    moves = []
    stack = [
        (pos, unique_b[item]) for item, pos in unique_a.items() if item in unique_b
    ]
    while stack:
        i, j = stack.pop()
        if i in unmatched_a and j in unmatched_b and a[i] == b[j]:
            del unmatched_a[i], unmatched_b[j]
            moves.append((i, j))
            stack += [(i - 1, j - 1), (i + 1, j + 1)]
    return sorted(moves)


def align_repeats(
    a: Sequence[Hashable], b: Sequence[Hashable], matches: Sequence[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return index pairs for items of ``a`` that occur in ``b`` but are missing from ``matches``.

    These items repeat on one side, so they could not be anchors. Each extends the preceding block,
    or else starts a new one at its first occurrence in ``b``. Indices of ``b`` may be reused.
    """
    first_in_b = {
        item: pos for pos, item in reversed(list(enumerate(b))) if item is not None
    }
    a_to_b, repeats = dict(matches), []
    for i, item in enumerate(a):
        if i not in a_to_b:
            next_j = a_to_b.get(i - 1, len(b)) + 1
            j = (
                next_j
                if next_j < len(b) and b[next_j] == item
                else first_in_b.get(item)
            )
            if j is not None:
                a_to_b[i] = j
                repeats.append((i, j))
    return repeats


def find_common_blocks(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int, int, bool]]:
    """Return matching blocks that cover every item of ``a`` that also occurs in ``b``.

    Each block is a tuple of (start in ``a``, size, start in ``b``, in-order flag). The flag is false
    for moved or repeated blocks. No block starts or ends with ``None``.
    """
    in_order = align(a, b)
    out_of_order = []
    if len(in_order) < len(a):
        out_of_order = align_moves(a, b, in_order)
        out_of_order += align_repeats(a, b, in_order + out_of_order)
    blocks = []
    for pairs, is_in_order in ((in_order, True), (sorted(out_of_order), False)):
        keyed_positions = ((i, (i - rank, j - i)) for rank, (i, j) in enumerate(pairs))
        for (_, offset), run in groupby(keyed_positions, itemgetter(1)):
            if positions := [i for i, _ in run if a[i] is not None]:
                start = positions[0]
                blocks.append(
                    (start, positions[-1] - start + 1, start + offset, is_in_order)
                )
    return sorted(blocks)


def _unique_item_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions: dict[Hashable, int | None] = {None: None}
    for pos in range(start, end):
        positions[items[pos]] = None if items[pos] in positions else pos
    return {item: pos for item, pos in positions.items() if pos is not None}


def _longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, pos) in enumerate(pairs):
        pile = bisect_left(pile_tops, pos, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]
