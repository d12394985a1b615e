"""Quality filters for documents that are short, repetitive, or dissimilar to a trusted subset.

Similarity is measured as a log-likelihood ratio. Unigrams and bigrams are hashed into buckets and
counted over both the trusted documents and the full (raw) corpus. A document's score is the mean of
log(trusted probability / raw probability) over its n-grams. Only built-in DataFrame functions are
used, with one pass for counting and one for scoring.
"""

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from runrate.llm.expressions import (
    WORD_PATTERN,
    nested_literal,
    document_text,
    find_all_matches,
    array_sum,
)
from runrate.llm.joins import restore_columns, namespace_columns
from runrate.operators.relational import lookup_join

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Tokenize punctuation runs separately so a word maps to the same feature with or without them.
_PUNCTUATION = re.escape(string.punctuation)
TOKEN_PATTERN = f"[^{string.whitespace}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"

# Broadcast up to this many trusted ids. Above the limit, the join shuffles the document text.
MAX_BROADCAST_IDS = 4_000_000

# Must be a power of two, since window hashes are built by doubling.
WINDOW_WORDS = 8

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_log_ratios(
    docs: DataFrame,
    trusted_docs: DataFrame,
    n_buckets: int = 2**14,
    smoothing: float = 10.0,
) -> list[float]:
    """Compute each n-gram bucket's log probability ratio of trusted documents to all ``docs``.

    A document is trusted if its ``doc_id`` is in ``trusted_docs``. Trusted counts are smoothed with
    an average of ``smoothing`` pseudocounts per bucket, proportional to the raw counts. Log ratios
    are therefore near 0 with little trusted text, and exactly 0 with none. Null and duplicate
    trusted ids are ignored; duplicate documents are counted each time.
    """
    if n_buckets.bit_count() != 1:
        raise ValueError("n_buckets must be a power of two")
    trusted_ids = (
        trusted_docs.select("doc_id", lit(1).alias("is_trusted")).dropna().distinct()
    )
    if trusted_ids.count() <= MAX_BROADCAST_IDS:
        trusted_ids = broadcast(trusted_ids)
    flagged_df = lookup_join(
        docs.select("doc_id", "text"), trusted_ids, ["doc_id"], "left"
    )
    counts = (
        flagged_df.select("is_trusted", _token_hashes().alias("tokens"))
        .select("is_trusted", explode(_ngrams(col("tokens"))).alias("ngram"))
        .groupBy(_bucket(col("ngram"), n_buckets))
        .agg(F.count("is_trusted"), F.count("*"))
        .collect()
    )
    trusted_total = sum(row[1] for row in counts)
    raw_total = sum(row[2] for row in counts)
    pseudocount = smoothing * n_buckets
    log_ratios = [0.0] * n_buckets
    for bucket, trusted_count, raw_count in counts:
        raw_prob = raw_count / raw_total
        trusted_prob = (trusted_count + pseudocount * raw_prob) / (
            trusted_total + pseudocount
        )
        log_ratios[bucket] = round(math.log(trusted_prob / raw_prob), 6)
    return log_ratios


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = -0.15,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document, based on its ``text``.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by an eight-word window that occurs more than once.
    - ``base_failed``: too few words, or more than ``max_repeat_percent`` of them repeated.
    - ``log_ratio``: the mean of ``log_ratios`` over the n-grams.
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``. The default
      threshold is negative because scores in a clean corpus are distributed around 0.

    Null or empty text gets 0 for every metric and is not kept. A value equal to a threshold passes.
    Results depend only on the text, so duplicate rows get the same result.
    """
    text = document_text()
    tokenized_df = namespace_columns(
        docs,
        words=find_all_matches(text, WORD_PATTERN),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        n_symbols=regexp_count(text, lit(SYMBOL_PATTERN)),
        tokens=_token_hashes(),
    )
    counts_df = tokenized_df.withColumns(
        {
            "n_words": size("words"),
            "word_chars": length(concat_ws("", "words")),
            "n_dup_lines": _count_duplicates(col("lines")),
            "words": transform("words", lambda word: xxhash64(word)),
            "ngrams": _ngrams(col("tokens")),
        }
    )
    ratio_lookup = nested_literal(list(log_ratios), "array<double>")
    total = array_sum(
        col("ngrams"), lambda ngram: ratio_lookup[_bucket(ngram, len(log_ratios))]
    )
    metrics = struct(
        *(col(name).cast("long").alias(name) for name in _COUNT_COLUMNS),
        (total / greatest(size("ngrams"), lit(1))).alias("log_ratio"),
    )
    # Use a generator so Spark does not inline and recompute the metrics in a downstream filter.
    exploded_df = _with_repeat_words(counts_df).withColumn(
        "measures", explode(array(metrics))
    )
    metrics_df = exploded_df.drop(*_COUNT_COLUMNS).select("*", "measures.*")
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    kept = ~failed & (col("log_ratio") >= min_log_ratio)
    return restore_columns(
        metrics_df, *_COUNT_COLUMNS, "log_ratio", base_failed=failed, kept=kept
    )


def _bucket(ngram: Column, n_buckets: int) -> Column:
    return ngram.bitwiseAND(n_buckets - 1)


def _token_hashes() -> Column:
    return transform(
        find_all_matches(document_text(), TOKEN_PATTERN), lambda token: F.hash(token)
    )


def _ngrams(tokens: Column) -> Column:
    return concat(tokens, _merge_window_hashes(tokens, 1))


def _merge_window_hashes(hashes: Column, width: int) -> Column:
    """Combine hashes of sliding windows of ``width`` items into hashes of windows twice as wide.

    Each item's hash ends up shifted by its position in the window. Spark evaluates lambda bodies in
    interpreted mode, so this is several times faster than rehashing.
    """
    count = greatest(size(hashes) - width, lit(0))
    heads = F.slice(hashes, 1, count)
    tails = F.slice(hashes, width + 1, count)
    return zip_with(
        heads, tails, lambda head, tail: head.bitwiseXOR(shiftleft(tail, width))
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _with_repeat_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, computed from the word hashes in ``words``.

    Sorts the windows to make duplicates adjacent, then measures the union of their spans. Each
    intermediate column is referenced more than once by the next step, which prevents Spark from
    inlining it into a lambda.
    """
    windows = col("windows")
    sorted_windows = col("ordered")
    starts = col("starts")
    rows = rows.withColumnRenamed("words", "windows")
    for level in range(WINDOW_WORDS.bit_length() - 1):
        rows = rows.withColumn("windows", _merge_window_hashes(windows, 2**level))

    def is_duplicate(window: Column, i: Column) -> Column:
        prev_window = get(sorted_windows, i - 1)
        next_window = get(sorted_windows, i + 1)
        return (prev_window["hash"] == window["hash"]) | (
            next_window["hash"] == window["hash"]
        )

    def count_non_overlapping_words(start: Column, i: Column) -> Column:
        return least(get(starts, i + 1) - start, lit(WINDOW_WORDS))

    indexed = transform(
        windows, lambda value, i: struct(value.alias("hash"), i.alias("start"))
    )
    n_covered = aggregate(
        transform(starts, count_non_overlapping_words), lit(0), lambda acc, x: acc + x
    )
    return (
        rows.withColumn(
            "ordered", when(_count_duplicates(windows) > 0, sort_array(indexed))
        )
        .withColumn(
            "starts", sort_array(F.filter(sorted_windows, is_duplicate)["start"])
        )
        .withColumn("n_repeat_words", coalesce(n_covered, lit(0)))
    )
