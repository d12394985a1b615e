"""Column expressions for text processing. All of them run in the JVM."""

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    from_json,
    lit,
    regexp_extract_all,
    sha2,
    substring,
    transform,
    translate,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so results don't depend on the Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def digest(content: Column) -> Column:
    """Return a 16-byte content hash. An 8-byte hash would collide across billions of documents."""
    return substring(unhex(sha2(content, 256)), 1, 16)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal from nested lists and dicts in one JVM call rather than one per item."""
    return from_json(lit(json.dumps(value)), data_type)


def array_sum(items: Column, func: Callable[[Column], Column]) -> Column:
    """Sum ``func`` over the elements of an array as a double. An empty array sums to 0."""
    return aggregate(items, lit(0.0), lambda acc, x: acc + func(x))
