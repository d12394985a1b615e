import random
from collections import Counter

import numpy as np
import pytest

from runrate.llm.mixing import (
    BLOCK_UNITS,
    LANDING_UNITS,
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    explode_copies,
    assign_round_robin_weights,
    with_source_targets,
)
from runrate.sources.tables import literal_table
from tests.builders import collect_sorted


def make_source_documents(spark, rows):
    return literal_table(spark, "doc_id long, source string, text string", rows)


def weights(spark, **by_source):
    return literal_table(spark, "source string, weight double", by_source.items())


def test_flight_phase_preserves_totals_and_mean_inclusion_probabilities():
    rng = random.Random(0)
    word_counts = [rng.choice([0, 7, 7, rng.randrange(5000)]) for _ in range(80)]
    doc_counts = [rng.choice([1, 1, 3]) for _ in word_counts]
    initial_probs = [rng.random() for _ in word_counts]
    trials = [list(initial_probs) for _ in range(1500)]
    for probs in trials:
        run_flight_phase(probs, word_counts, doc_counts, rng)
        assert sum(0 < prob < 1 for prob in probs) <= LANDING_UNITS
    assert 0 <= np.min(trials) and np.max(trials) <= 1
    for counts in (word_counts, doc_counts):
        assert np.dot(trials, counts) == pytest.approx(np.dot(initial_probs, counts))
    assert np.mean(trials, axis=0) == pytest.approx(initial_probs, abs=0.05)


def test_landing_phase_picks_closest_word_total_then_closest_document_count():
    probs = [1.0, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5]
    run_landing_phase(probs, [999, 40, 30, 25, 20, 15, 10], [1] * 7)
    assert probs in ([1, 1, 0, 0, 1, 0, 1], [1, 0, 1, 1, 0, 1, 0])


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = make_source_documents(
        spark, [(0, source, "") for source in ("b", None, "é", "a10", "a2", "Z", "b")]
    )
    expected = [(None, 2), ("Z", 3), ("a10", 1), ("a2", 2), ("b", 3), ("é", 1)]
    assert collect_sorted(assign_round_robin_weights(docs_df, (3, 1, 2))) == expected


def test_round_robin_weights_continue_across_partitions(spark):
    sources = [*sorted(f"site {number}" for number in range(5000)), None]
    docs_df = make_source_documents(
        spark, [(0, source, "") for source in sources[::-1] + sources[:1] * 2500]
    )
    expected = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    assert (
        dict(collect_sorted(assign_round_robin_weights(docs_df, (3, 1, 2)))) == expected
    )


@pytest.mark.parametrize(
    "total_share, expected",
    [
        (0.1, [60, 20, 20, 0, 0]),
        (1.0, [200, 300, 500, 0, 0]),
        (5.0, [200, 300, 1400, 0, 0]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(spark, total_share, expected):
    word_counts = {"a": 100, "b": 150, "c": 700, "d": 0, "e": 50}
    sizes_df = literal_table(
        spark, "source string, source_size long", word_counts.items()
    )
    targets_df = with_source_targets(
        sizes_df, weights(spark, a=3, b=1, c=1, d=9), total_share, max_copies=2
    )
    assert [
        target for _, target in collect_sorted(targets_df, "source", "target")
    ] == pytest.approx(expected)


def test_every_source_meets_its_target_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 3 * BLOCK_UNITS + ["mid"] * 3000 + ["small"] * 40 + [None] * 2500
    )
    rows = [
        (n, source, "w " * int(rng.lognormvariate(3, 1)))
        for n, source in enumerate(sources)
    ]
    docs_df = make_source_documents(spark, rows)
    weights_df = literal_table(
        spark,
        "source string, weight double",
        [("hot", 2), ("mid", 3), ("small", 0.03), (None, 9)],
    )
    mixed_rows, repartitioned_rows = (
        mix_sources(input_df, weights_df, 1.2, max_copies=2).orderBy("doc_id").collect()
        for input_df in (docs_df, docs_df.repartition(5))
    )
    assert mixed_rows == repartitioned_rows

    targets = {row.source: row.target for row in mixed_rows}
    assert sum(targets.values()) == pytest.approx(
        1.2 * sum(row.size for row in mixed_rows)
    )
    for source, target in targets.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        rate = target / sum(row.size for row in source_rows)
        assert (
            {row.copies for row in source_rows}
            == {np.floor(rate), np.ceil(rate)}
            <= {0, 1, 2}
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, abs=10
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=2
        )


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, "a", "w w")] * 2,
        (None, "a", "w w w w"),
        (2, "wordless", None),
        (3, "wordless", " "),
        (4, "unlisted", "w " * 8),
    ]
    mixed_df = mix_sources(
        make_source_documents(spark, rows),
        weights(spark, a=1, wordless=1),
        0.75,
        max_copies=2,
    )
    actual = collect_sorted(
        mixed_df, "doc_id", "size", "source_size", "target", "copies"
    )
    null_id_copies = actual[0][-1]
    assert null_id_copies in (1, 2)
    assert actual == [
        (None, 4, 8, 12.0, null_id_copies),
        *[(1, 2, 8, 12.0, 3 - null_id_copies)] * 2,
        (2, 0, 0, 0.0, 0),
        (3, 0, 0, 0.0, 0),
        (4, 8, 8, 0.0, 0),
    ]
    assert Counter(row.doc_id for row in explode_copies(mixed_df).collect()) == {
        None: null_id_copies,
        1: 2 * (3 - null_id_copies),
    }
