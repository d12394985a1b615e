"""Document-level features that separate prose from low-quality text in space-delimited languages."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from runrate.llm.batches import run_start_mask, iter_text_slices, get_text_buffers
from runrate.llm.shingles import hash_words, window_hashes

_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [np.isin(range(256), list(members)) for members in _BYTE_CLASSES.values()], float
)

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "stutter_share",
    "distinct_trigram_share",
    "mean_line_bytes",
    "distinct_line_share",
    "finished_line_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All features are 0 for an empty text."""
    rows = []
    for batch_slice in iter_text_slices(texts):
        data, text_offsets = get_text_buffers(texts[batch_slice])
        word_hashes, lengths, word_offsets = hash_words(texts[batch_slice])
        for byte_span, word_span in zip(
            pairwise(text_offsets), pairwise(word_offsets), strict=True
        ):
            content = data[slice(*byte_span)]
            word_slice = slice(*word_span)
            word_features = _word_features(word_hashes[word_slice], lengths[word_slice])
            rows.append(
                _byte_features(content) + word_features + _line_features(content)
            )
    return np.array(rows, float).reshape(len(texts), len(FEATURES))


def _byte_features(content: np.ndarray) -> list[float]:
    counts = np.bincount(content, minlength=256)
    size = max(len(content), 1)
    probs = counts[counts > 0] / size
    return [*(_BYTE_CLASS_MASKS @ counts / size), -(probs * np.log2(probs)).sum()]


def _word_features(word_hashes: np.ndarray, lengths: np.ndarray) -> list[float]:
    count = max(len(word_hashes), 1)
    return [
        len(word_hashes),
        lengths.sum() / count,
        np.count_nonzero(lengths <= 3) / count,
        _distinct_ratio(word_hashes),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / count,
        _distinct_ratio(window_hashes(word_hashes, min(3, count))),
    ]


def _line_features(content: np.ndarray) -> list[float]:
    lines = list(filter(None, map(bytes.strip, content.tobytes().split(b"\n"))))
    count = max(len(lines), 1)
    n_terminal_punct = sum(line[-1] in b'.!?"' for line in lines)
    return [
        sum(map(len, lines)) / count,
        len(set(lines)) / count,
        n_terminal_punct / count,
    ]


def _distinct_ratio(hashes: np.ndarray) -> float:
    return np.count_nonzero(run_start_mask(np.sort(hashes))) / max(len(hashes), 1)
