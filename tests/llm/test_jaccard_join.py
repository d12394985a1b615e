import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runrate.llm.jaccard_join import jaccard_groups
from runrate.llm.shingles import shingle_sets
from runrate.llm.skip_join import BlockIndex, OverlapCounter, find_similar_pairs
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    groups_of,
    sort_rows,
    lower_ascii,
    prose,
    split_words,
)


def shingle_set(text, width):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_pairs(sets, threshold):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def brute_force_groups(rows, width, threshold):
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingle_set(text, width) for _, text in rows]
    groups = groups_of(ids, brute_force_pairs(sets, Fraction(str(threshold))))
    return sort_rows(
        (doc_id, len(shingles), *group)
        for doc_id, shingles, group in zip(ids, sets, groups)
    )


def make_edge_case_corpus():
    """Build ``(doc_id, text)`` rows that exercise near-duplicate detection.

    Includes exact duplicates, a dense cluster, a chain of near-duplicates, shared boilerplate,
    pairs at the similarity threshold, edge-case texts, and null or duplicate IDs.
    """
    cluster_text = prose("dense", 120)
    chain = [prose("chain", 150)]
    long_text = prose("long", 60_000)
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 2, step))
    numbers = [str(number) for number in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(prose(seed, 5 + seed) for seed in range(60)),
        *(apply_random_edits(cluster_text, seed % 5, seed) for seed in range(150)),
        *[prose("copied")] * 150,
        *chain,
        *(
            f"{prose('boilerplate', 40)} {prose(seed, seed % 12)}"
            for seed in range(120)
        ),
        *(" ".join(numbers[:size]) for size in range(1, 30)),
        "ONE",
        long_text,
        apply_random_edits(long_text, 500, 0),
    ]
    random.Random(0).shuffle(texts)
    id_edge_cases = [
        (None, cluster_text),
        (None, "alone"),
        (None, None),
        (3, texts[3]),
        (4, "same id only"),
    ]
    return [*enumerate(texts), *id_edge_cases]


@pytest.mark.parametrize(
    "width, threshold, texts_per_part", [(5, 0.8, 256), (2, 0.6, 16)]
)
def test_groups_and_links_match_brute_force(spark, width, threshold, texts_per_part):
    rows = make_edge_case_corpus()
    docs_df = make_documents(spark, rows).repartition(7)
    groups_df = jaccard_groups(docs_df, width, threshold, texts_per_part)
    actual = collect_sorted(
        groups_df, "doc_id", "n_shingles", "component_id", "n_links"
    )
    assert actual == brute_force_groups(rows, width, threshold)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAb é\n\x00", max_size=40), min_size=1), st.integers(1, 5))
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed = [
        set(hashes.tolist())
        for hashes in shingle_sets(pa.array(["cut off", *texts])[1:], width)
    ]
    unhashed = [shingle_set(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_skip_join_finds_each_pair_exactly_once_across_token_partitions(
    sets, threshold
):
    sets.sort(key=len)
    arrays = [np.array(sorted(tokens)) for tokens in sets]
    is_even = np.arange(12) % 2 == 0
    actual = [
        pair
        for is_owned in (is_even, ~is_even)
        for pair in zip(
            *find_similar_pairs(arrays, threshold, is_owned, np.arange(len(sets)))
        )
    ]
    assert sorted(actual) == brute_force_pairs(sets, threshold)


def test_probe_skips_entries_that_fail_position_filter():
    # Token 5 is in all three prefixes. Sets of size 10 need an overlap of 9, so the set that has
    # it in third position can't match.
    sets = [
        np.arange(5, 15),
        np.array([0, *range(5, 14)]),
        np.array([1, 2, *range(5, 13)]),
    ]
    candidate_ids, _ = BlockIndex(sets, Fraction(4, 5)).probe(0)
    assert set(candidate_ids.tolist()) == {0, 1}


def test_overlap_counter_looks_up_only_differing_tokens_for_near_duplicate(monkeypatch):
    counter = OverlapCounter([np.arange(100), np.arange(1, 101), np.arange(50, 150)])
    assert counter.of(0).tolist() == [100, 99, 50]
    looked_up = []
    original_count = counter._count_holders
    monkeypatch.setattr(
        counter,
        "_count_holders",
        lambda tokens: looked_up.extend(tokens) or original_count(tokens),
    )
    assert counter.of(1).tolist() == [99, 100, 51]
    assert looked_up == [100, 0]
