import random
import re
from collections import Counter

import pytest

from runrate.llm import quality_rules
from runrate.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tests.builders import collect_sorted, settings, collect_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_numbered_documents,
    prose,
    split_words,
)

NEUTRAL_WEIGHTS = [0.0]


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "#\n"], k=size)) for size in range(0, 400, 5)
    ]
    passage = prose(2, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "x " * 8,
        "x " * 9,
        f"{passage} {prose(3, 80_000)} {passage}",
    ]
    scored_df = apply_quality_rules(
        make_numbered_documents(spark, texts), NEUTRAL_WEIGHTS
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [
        (doc_id, *brute_force_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted(scored_df, "doc_id", *metric_cols, "base_failed") == expected


def test_keeps_documents_exactly_at_threshold(spark):
    def make_number_text(start, count):
        return " ".join(str(number) for number in range(start, start + count))

    repeated_text = f"{make_number_text(0, 9)} {make_number_text(0, 9)}"
    texts = [
        make_number_text(0, 19),
        make_number_text(0, 20),
        *(f"{repeated_text} {make_number_text(100, n)}" for n in (41, 42)),
    ]
    scored_df = apply_quality_rules(
        make_numbered_documents(spark, texts), NEUTRAL_WEIGHTS, min_log_ratio=0.0
    )
    assert collect_sorted(scored_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, False),
        (3, True),
    ]


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    docs_df = make_numbered_documents(spark, ["a b", "a c"])
    trusted_df = make_documents(spark, [(0, None), (0, None), (None, None), (99, None)])
    # Smoothing adds three pseudo-counts to the three trusted n-grams. The trusted vs. corpus
    # probabilities are then 2/6 vs. 2/6 for "a", 1.5/6 vs. 1/6 for "b" and "a b", and
    # 0.5/6 vs. 1/6 for "c" and "a c".
    log_ratios = fit_log_ratios(docs_df, trusted_df, n_buckets=1024, smoothing=3 / 1024)
    scores = collect_values(apply_quality_rules(docs_df, log_ratios), "log_ratio")
    assert scores == pytest.approx([2 / 3 * -0.693147, 2 / 3 * 0.405465])


@pytest.mark.parametrize("n_junk", [0, 40])
def test_drops_junk_and_keeps_clean_text_outside_trusted_set(spark, n_junk):
    clean_texts = [prose(seed, 400) for seed in range(400)]
    junk_texts = [
        prose(-seed, 400).replace(" ", ("$$$ ", " | ")[seed % 2])
        for seed in range(n_junk)
    ]
    docs_df = make_numbered_documents(spark, clean_texts + junk_texts)
    scored_df = apply_quality_rules(
        docs_df, fit_log_ratios(docs_df, docs_df.filter("doc_id < 200"))
    )
    assert collect_values(scored_df.filter("kept"), "doc_id") == list(range(400))


def test_log_ratios_are_unchanged_when_trusted_ids_exceed_broadcast_limit(
    spark, monkeypatch
):
    docs_df = make_numbered_documents(spark, map(prose, range(20)))
    expected = fit_log_ratios(docs_df, docs_df.filter("doc_id < 5"))
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_IDS", 4)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert fit_log_ratios(docs_df, docs_df.filter("doc_id < 5")) == expected


def test_only_base_rules_apply_without_trusted_documents(spark):
    docs_df = make_numbered_documents(spark, [prose(1), "too short"])
    scored_df = apply_quality_rules(docs_df, fit_log_ratios(docs_df, docs_df.limit(0)))
    assert collect_sorted(scored_df, "doc_id", "log_ratio", "kept") == [
        (0, 0.0, True),
        (1, 0.0, False),
    ]
