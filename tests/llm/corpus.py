"""Helpers for building small test corpora. All texts, addresses and vectors are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from runrate.sources.tables import literal_table

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ren tu sa vé on dir el".split()
_VOCABULARY = [
    a + b + c for c in ["", *_SYLLABLES] for b in ["", *_SYLLABLES] for a in _SYLLABLES
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]

# Edge cases for word splitting, case folding and byte handling.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\u00a0no\u00a0break\u2003space \x85 \x1c\x00",
    "\u212aelvin \u0130stanbul \u03a3\u039f\u03a3 Stra\u00dfe e\u0301 \u0301 \U0001f600\U0001f600",
    "\n\nline\r\nline\r\n\nline\n",
)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return literal_table(spark, "doc_id long, text string", rows)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def prose(seed: object, n_words: int = 60) -> str:
    """Generate synthetic sentences with Zipf-distributed word frequencies."""
    rng = random.Random(str(seed))
    words = rng.choices(_VOCABULARY, _ZIPF_WEIGHTS, k=n_words)
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Apply ``n_edits`` random word replacements, deletions or duplications to the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[rng.choice(_VOCABULARY)], [], [words[pos]] * 2]
        )
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def groups_of(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """For each row, return the minimum ID in its connected component and the row's degree.

    ``edges`` contains pairs of row indices, not IDs.
    """
    components = [{row} for row in range(len(ids))]
    degrees = [0] * len(ids)
    for a, b in edges:
        degrees[a] += 1
        degrees[b] += 1
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    non_null_ids = (
        [ids[row] for row in group if ids[row] is not None] for group in components
    )
    return [
        (min(group, default=None), degree)
        for group, degree in zip(non_null_ids, degrees)
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.builders.collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
