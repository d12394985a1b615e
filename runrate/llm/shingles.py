"""Vectorized hashing of words and shingles for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from runrate.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    get_text_buffers,
)

# The remaining high bits of a signed long are reserved for the shingle's frequency class.
SHINGLE_BITS = 59

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, word lengths in bytes, and each text's offsets into those arrays.

    Words are split on ASCII whitespace, and ASCII letters are lowercased.
    """
    data, text_offsets = get_text_buffers(pc.ascii_lower(texts))
    # Surround each text with spaces, with eight at the end to keep 8-byte reads in bounds.
    data = np.insert(data, np.append(text_offsets, [len(data)] * 7), ord(" "))
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        content = _mix_bits(
            uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        return _mix_bits(content + bytes_left.view(np.uint64) * _GOLDEN_RATIO_64)

    hashes = hash_blocks(starts, lengths)
    if len(long_words := np.flatnonzero(lengths > 8)):
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        extra_hashes = hash_blocks(
            starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        )
        hashes[long_words] += np.add.reduceat(
            extra_hashes, sizes_to_offsets(n_extra_blocks)[:-1]
        )
    return (
        hashes,
        lengths,
        np.searchsorted(starts, text_offsets + np.arange(len(text_offsets))),
    )


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a ``SHINGLE_BITS``-bit hash for each sliding window of ``width`` words."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    combined = word_hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_RATIO_64
        combined += word_hashes[offset : offset + n_windows]
    return (_mix_bits(combined) >> np.uint64(64 - SHINGLE_BITS)).view(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    word_hashes, _, offsets = hash_words(texts)
    windows = window_hashes(word_hashes, width)
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            shingles = np.sort(windows[start : end - width + 1])
            sets.append(shingles[run_start_mask(shingles)])
        else:
            sets.append(window_hashes(word_hashes[start:end], max(end - start, 1)))
    return sets


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values
