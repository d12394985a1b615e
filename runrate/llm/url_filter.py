"""Allow or block URLs using rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path, trained on
a small table of labelled URLs. Feature extraction and scoring use DataFrame functions, and
inference requires no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    lit,
    pmod,
    regexp_extract,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
)

from runrate.llm.expressions import (
    nested_literal,
    lower_ascii,
    evaluate_once,
    array_sum,
)
from runrate.llm.joins import restore_columns, namespace_columns
from runrate.llm.sampling import sample_by_hash

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on L2-normalised n-gram buckets that predicts whether to block a URL."""

    weights: Sequence[float]
    bias: float

    def block_probability(self, host: Column, path: Column) -> Column:
        def log_odds(weight_array: Column, buckets: Column) -> Column:
            l2_norm = sqrt(greatest(F.size(buckets), lit(1)))
            return (
                self.bias
                + array_sum(buckets, lambda bucket: weight_array[bucket]) / l2_norm
            )

        weights = nested_literal(list(self.weights), "array<double>")
        buckets = _ngram_buckets(host, path, len(self.weights))
        odds = exp(
            evaluate_once(
                weights,
                lambda weight_array: evaluate_once(
                    buckets, partial(log_odds, weight_array)
                ),
            )
        )
        return 1 - 1 / (1 + odds)


def apply_url_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``host`` and ``path`` parsed from ``url``, and the matching ``rule`` and ``verdict``.

    ``rules`` maps a host and path prefix, such as ``example.org/news/``, to a verdict. A rule
    matches that host and its subdomains. The longest rule takes precedence, with ties broken
    alphabetically. Rule and verdict are null if no rule matches. A URL that is null or lacks
    ``://`` has an empty host and path.
    """
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError(f"rules must map host/path to {ALLOW!r} or {BLOCK!r}")
    host, path = _extract_host_and_path()
    rule_matches = (
        when(_matches_rule(rule), lit([rule, rules[rule]]))
        for rule in sorted(rules, key=lambda rule: (-len(rule), rule))
    )
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    annotated = namespace_columns(pages, host=host, path=path).withColumn(
        "best", best_match
    )
    return restore_columns(
        annotated, "host", "path", rule=col("best")[0], verdict=col("best")[1]
    )


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 4000,
    n_buckets: int = 2**14,
    l2_penalty: float = 1e-4,
) -> UrlModel:
    """Fit a URL classifier on a DataFrame with ``url`` and ``verdict`` columns.

    Drops duplicates and rows with nulls, then samples at most ``max_examples`` rows by hash. With
    no training examples, the model predicts a probability of 0.5 for every URL.
    """
    valid_examples = labelled.select("url", "verdict").dropna().distinct()
    buckets = _ngram_buckets(*_extract_host_and_path(), n_buckets).alias("buckets")
    examples = (
        sample_by_hash(valid_examples, "url", max_examples)
        .select(buckets, "verdict")
        .collect()
    )
    *weights, bias = _fit_logistic(examples, n_buckets, l2_penalty).round(6).tolist()
    return UrlModel(weights, bias)


def filter_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel
) -> DataFrame:
    """Run ``apply_url_rules``, add ``block_probability`` and fill missing verdicts from the model.

    If no rule matches, a probability above 0.5 blocks the page; exactly 0.5 allows it. An empty
    host and path have no n-grams, so their score depends only on the bias. Duplicate rows get the
    same verdict.
    """
    probability = model.block_probability(col("host"), col("path"))
    predicted_verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return (
        apply_url_rules(pages, rules)
        .withColumn("block_probability", probability)
        .withColumn("verdict", coalesce("verdict", predicted_verdict))
    )


def _extract_host_and_path() -> tuple[Column, Column]:
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return lower_ascii(host), path


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    in_domain = (col("host") == host) | col("host").endswith(f".{host}")
    return in_domain & col("path").startswith(slash + path)


def _ngram_buckets(host: Column, path: Column, n_buckets: int) -> Column:
    """Return the distinct hash buckets of a URL's character n-grams.

    Host and path are hashed separately, each with start and end markers.
    """

    def hash_ngrams(field: str, characters: Column, size: int) -> Column:
        def hash_to_bucket(_: Column, index: Column) -> Column:
            ngram_hash = xxhash64(
                lit(field), *(characters[index + k] for k in range(size))
            )
            return pmod(ngram_hash, lit(n_buckets)).cast("int")

        return transform(F.slice(characters, size, F.size(characters)), hash_to_bucket)

    def hash_field(field: str, value: Column) -> Column:
        return evaluate_once(
            split(concat(lit("^"), value, lit("$")), ""),
            lambda characters: concat(
                *(hash_ngrams(field, characters, n) for n in NGRAM_SIZES)
            ),
        )

    return array_union(hash_field("host", host), hash_field("path", path))


def _fit_logistic(
    examples: Sequence[Row], n_buckets: int, l2_penalty: float, n_steps: int = 200
) -> np.ndarray:
    """Minimise the L2-regularised log loss with Nesterov accelerated gradient descent.

    Returns the weights followed by the bias.
    """
    bucket_counts = np.array([len(example.buckets) for example in examples], int)
    row_indices = np.repeat(np.arange(len(examples)), bucket_counts)
    buckets = np.fromiter(
        chain.from_iterable(example.buckets for example in examples), int
    )
    scales = 1 / np.sqrt(np.maximum(bucket_counts, 1))
    labels = np.array([example.verdict == BLOCK for example in examples], float)

    def gradient(params: np.ndarray) -> np.ndarray:
        log_odds = params[-1] + scales * np.bincount(
            row_indices, params[buckets], len(examples)
        )
        errors = (1 / (1 + np.exp(-log_odds)) - labels) / max(len(examples), 1)
        weight_gradient = np.bincount(
            buckets, (errors * scales)[row_indices], n_buckets
        )
        return np.append(weight_gradient, errors.sum()) + l2_penalty * params

    # With unit-norm features and a bias, the log loss gradient has a Lipschitz constant <= 0.5.
    step_size = 1 / (0.5 + l2_penalty)
    current = previous = np.zeros(n_buckets + 1)
    for step in range(n_steps):
        lookahead = current + step / (step + 3) * (current - previous)
        previous = current
        current = lookahead - step_size * gradient(lookahead)
    return current
