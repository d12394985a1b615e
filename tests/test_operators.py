"""Tests comparing generic operators with brute-force implementations on random, skewed data."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, unix_seconds

from runrate.functions.money import to_rounded_amount, to_precise_amount
from runrate.operators.actions import run_concurrently
from runrate.operators.forest import find_roots, find_roots_per_key
from runrate.operators.intervals import period_totals, roll_forward, spans_to_steps
from runrate.operators.order_statistics import exact_median
from runrate.operators.relational import lookup_join
from runrate.operators.sequences import find_next_higher, with_previous, with_session
from runrate.sources.tables import literal_table
from tests.builders import BASE_TIME, collect_sorted, settings

KEYS = ("hot", "hot", "hot", "a", "b", None)


@pytest.fixture
def rng():
    return random.Random(1)


def random_timestamp(rng, max_seconds: int):
    return BASE_TIME + timedelta(seconds=10 * rng.randrange(max_seconds // 10))


class TestMoney:
    @staticmethod
    def total(spark, amounts, agg_expr, partitions=1):
        df = literal_table(spark, "amount double", zip(amounts)).repartition(partitions)
        return df.select(agg_expr).first()[0]

    @pytest.mark.parametrize("partitions", [1, 7])
    def test_totals_match_decimal_arithmetic(self, spark, rng, partitions):
        micros = [rng.randrange(-(10**12), 10**13) for _ in range(300)]
        amounts = [m / 10**6 for m in micros]
        amount = to_rounded_amount("amount")
        assert (
            self.total(spark, amounts, amount.sum(), partitions) == sum(micros) / 10**6
        )
        assert self.total(spark, amounts, amount.sum_in_micros(), partitions) == sum(
            micros
        )

    def test_amounts_are_rounded_half_up_before_summing(self, spark):
        amounts = [0.0078125, 0.0000004, 0.0000004]
        assert self.total(spark, amounts, to_rounded_amount("amount").sum()) == 0.007813
        assert self.total(
            spark, amounts, to_precise_amount("amount").sum()
        ) == pytest.approx(0.0078133, abs=2e-12)

    def test_sum_in_micros_can_exceed_64_bits(self, spark):
        total = self.total(
            spark,
            [4e12] * 1000 + [0.000001],
            to_rounded_amount("amount").sum_in_micros(),
        )
        assert total == Decimal(4 * 10**21 + 1)

    @pytest.mark.parametrize("absurd", [1e19, 1e30, 1.7e308])
    def test_extreme_amount_does_not_fail_job_or_corrupt_other_totals(
        self, spark, absurd
    ):
        rows = [(1, 4, 0.1), (2, 3, absurd), (2, 4, 0.2)]
        spans_df = literal_table(spark, "since int, until int, amount double", rows)
        totals = collect_sorted(
            period_totals(spans_df, [], arr=to_rounded_amount("amount")),
            "period",
            "arr",
        )
        assert totals == [(1, 0.1), (2, pytest.approx(absurd, rel=1e-15)), (3, 0.3)]


class TestIntervals:
    def test_overlapping_spans_are_split_into_steps(self, spark):
        spans_df = literal_table(
            spark, "since int, until int, x double", [(1, 5, 100), (3, 9, 20)]
        )
        assert collect_sorted(
            spans_to_steps(spans_df, [], arr=to_rounded_amount("x"))
        ) == [
            (1, 3, 100, 0, 100),
            (3, 5, 120, 100, 20),
            (5, 9, 20, 120, -100),
            (9, None, 0, 20, -20),
        ]

    def test_adjacent_spans_with_equal_totals_merge_into_one_step(self, spark):
        rows = [(1, 3, 0.7), (1, 3, 0.7), (3, 5, 1.4)]
        spans_df = literal_table(spark, "since int, until int, x double", rows)
        assert collect_sorted(
            spans_to_steps(spans_df, [], arr=to_rounded_amount("x")), "since", "arr"
        ) == [(1, 1.4), (5, 0)]

    def test_period_totals_match_sums_of_exploded_spans(self, spark, rng):
        spans = [
            (rng.choice(KEYS), since, since + rng.randint(-2, 9), rng.randint(1, 5))
            for since in rng.choices(range(-20, 60), k=120)
        ]
        expected = Counter()
        for key, since, until, seats in spans:
            expected.update({(key, period): seats for period in range(since, until)})

        spans_df = literal_table(
            spark, "key string, since int, until int, n int", spans
        )
        totals = collect_sorted(
            period_totals(spans_df, ["key"], seats=col("n")), "key", "period", "seats"
        )
        assert {
            (key, period): seats for key, period, seats in totals if seats
        } == expected

    def test_empty_periods_have_zero_flows_and_forward_filled_balances(self, spark):
        events_df = literal_table(spark, "since int, n int", [(1, 2), (1, 3), (3, -1)])
        periods_df = roll_forward(
            events_df, {"flow": events_df.n}, {"balance": events_df.n}, keep_last=True
        )
        assert collect_sorted(periods_df) == [(1, 5, 5), (2, 0, 5), (3, -1, 4)]


class TestOrderStatistics:
    @pytest.mark.parametrize("max_band_rows", [1_000_000, 2])
    def test_median_is_exact_regardless_of_band_size(self, spark, rng, max_band_rows):
        groups = {
            "close": [100 + rng.random() / 10**7 for _ in range(100)],
            "spread": [10 ** rng.uniform(-3, 9) for _ in range(101)],
            "tied": [5.0] * 30 + [7.0] * 30,
            None: [0.25],
        }
        pairs = [(key, value) for key, values in groups.items() for value in values]
        prices_df = literal_table(spark, "key string, price double", pairs)
        medians = dict(
            collect_sorted(exact_median(prices_df, ["key"], "price", max_band_rows))
        )
        assert medians == {
            key: statistics.median(values) for key, values in groups.items()
        }


class TestForest:
    @staticmethod
    def lineage(parents, node):
        """Return the path from a node to its root, or an empty list if it reaches a cycle."""
        path = [node]
        while parents[path[-1]] is not None:
            if parents[path[-1]] in path:
                return []
            path.append(parents[path[-1]])
        return path

    def test_roots_depths_and_subtrees(self, spark, rng):
        parents = {0: None, 100: 101, 101: 100, 102: None} | {
            n: n - 1 for n in range(1, 100)
        }
        parents |= {
            n: rng.choice((None, 7, 7, 100, rng.randrange(n))) for n in range(103, 300)
        }
        paths = {node: self.lineage(parents, node) for node in sorted(parents)}
        subtree_weights = Counter()
        for node, path in paths.items():
            subtree_weights.update(dict.fromkeys(path, node))

        rows = [(node, parent, node) for node, parent in parents.items()]
        roots_df = find_roots(
            literal_table(spark, "node int, parent int, weight double", rows)
        )
        assert collect_sorted(roots_df, "node", "root", "depth", "subtree") == [
            (
                (node, path[-1], len(path) - 1, subtree_weights[node])
                if path
                else (node, None, None, None)
            )
            for node, path in paths.items()
        ]

    def test_roots_are_resolved_independently_per_key(self, spark, rng):
        forests = {
            "chain": {0: None} | {n: n - 1 for n in range(1, 66)},
            "random": {n: rng.choice([None, *range(n + 1, 40)]) for n in range(40)},
            "single": {3: None},
        }
        rows = [
            (key, n, parent, -n)
            for key, parents in forests.items()
            for n, parent in parents.items()
        ]
        nodes_df = literal_table(
            spark, "key string, node int, parent int, value int", rows
        )
        paths = {(key, n): self.lineage(forests[key], n) for key, n, *_ in rows}
        assert collect_sorted(find_roots_per_key(nodes_df, ["key"])) == [
            (key, node, len(path) - 1, -path[-1])
            for (key, node), path in sorted(paths.items())
        ]


class TestSequences:
    def test_previous_row_is_found_within_and_across_buckets(self, spark, rng):
        events = [
            (rng.choice(KEYS), random_timestamp(rng, 30), event_id)
            for event_id in range(300)
        ]
        expected, last_by_key = {}, {}
        for key, _, event_id in sorted(events, key=lambda event: event[1:]):
            expected[event_id], last_by_key[key] = last_by_key.get(key), event_id

        events_df = literal_table(spark, "key string, at timestamp, no int", events)
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            lagged_df = with_previous(events_df, ["key"], ["at", "no"], ["no"])
            assert dict(collect_sorted(lagged_df, "no", "previous.no")) == expected

    def test_new_session_starts_only_when_inactivity_exceeds_gap(self, spark, rng):
        gap = timedelta(seconds=60)
        events = [
            (rng.choice(KEYS), random_timestamp(rng, 6000), event_id)
            for event_id in range(300)
        ]
        expected = {}
        last_by_key = {}
        sessions = Counter()
        for key, event_time, event_id in sorted(events, key=lambda event: event[1]):
            sessions[key] += event_time - last_by_key.get(key, event_time) > gap
            expected[event_id], last_by_key[key] = sessions[key], event_time

        events_df = literal_table(spark, "key string, at timestamp, no int", events)
        assert (
            dict(
                collect_sorted(
                    with_session(events_df, ["key"], "at", gap), "no", "session_no"
                )
            )
            == expected
        )

    def test_find_next_higher_matches_brute_force_search(self, spark, rng):
        def generate_events(count):
            return [
                (
                    rng.choice(KEYS),
                    random_timestamp(rng, 1200),
                    rng.randrange(40),
                    event_id,
                )
                for event_id in range(count)
            ]

        probes = generate_events(250)
        candidates = generate_events(150)
        matches = defaultdict(list)
        for key, event_time, level, event_id in probes:
            for candidate_key, candidate_time, candidate_level, _ in candidates:
                if (
                    candidate_key == key
                    and candidate_time >= event_time
                    and candidate_level > level
                ):
                    matches[event_id].append(candidate_time.timestamp())

        schema = "key string, at timestamp, level int, no int"
        result_df = find_next_higher(
            literal_table(spark, schema, probes),
            literal_table(spark, schema, candidates),
            ["key"],
        )
        assert collect_sorted(result_df.select("no", unix_seconds("found_at"))) == [
            (event_id, min(matches[event_id], default=None)) for *_, event_id in probes
        ]


def test_lookup_matches_null_keys(spark):
    keys_df = literal_table(spark, "key int", [(None,), (0,), (1,)])
    lookup_df = literal_table(
        spark, "key int, name string", [(None, "none"), (0, "zero")]
    )
    assert collect_sorted(lookup_join(keys_df, lookup_df, ["key"], "left")) == [
        (None, "none"),
        (0, "zero"),
        (1, None),
    ]


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
