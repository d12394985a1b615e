"""Test sketch estimates and stratified samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from runrate.metrics import queries, sketches
from runrate.models.staging import read_staged
from runrate.quality.profiling import audit_sample
from tests.builders import collect_sorted, staged, subscription
from tests.comparison import sql_rows


@pytest.fixture(params=["generated", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def test_approx_distinct_accounts_are_within_tolerance_per_period(spark, data_dir):
    exact = sql_rows(
        """SELECT grain, date_trunc(grain, date_month)::DATE::TEXT, product_line,
                  count(DISTINCT account_id)
           FROM live, unnest(['month', 'quarter', 'year']) t(grain)
           WHERE account_id IS NOT NULL AND arr_usd > 0 GROUP BY ALL""",
        data_dir,
    )
    estimates = collect_sorted(queries.approx_paying_accounts(spark, data_dir))
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.03, abs=1
    )


def test_stored_sketches_match_sketches_of_duplicated_input(
    spark, warehouse, small_dir
):
    queries.approx_paying_accounts(spark, small_dir, warehouse.root)
    stored_df = warehouse.table(sketches.SKETCH_TABLE).read()
    staged_df = read_staged(spark, small_dir)
    recomputed_df = sketches.monthly_account_sketches(
        staged_df.union(staged_df).repartition(5)
    )
    assert collect_sorted(
        sketches.paying_accounts_by_period(stored_df)
    ) == collect_sorted(sketches.paying_accounts_by_period(recomputed_df))


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    amounts = dict(
        sql_rows(
            "SELECT date_month::TEXT, list(arr::DOUBLE ORDER BY arr) FROM account_arr "
            "WHERE arr > 0 GROUP BY ALL",
            data_dir,
        )
    )
    quantiles_by_month = defaultdict(list)
    for month, percentile, count, arr in collect_sorted(
        queries.approx_arr_quantiles(spark, data_dir)
    ):
        target_rank = count * percentile / 100
        tolerance = count / 500 + 1
        assert count == len(amounts[month])
        assert bisect_left(amounts[month], arr) - tolerance <= target_rank
        assert bisect_right(amounts[month], arr) + tolerance >= target_rank
        quantiles_by_month[month].append(arr)
    assert quantiles_by_month.keys() == amounts.keys()
    assert all(
        len(values) == 5 and values == sorted(values)
        for values in quantiles_by_month.values()
    )


class TestAuditSample:
    COLUMNS = (
        "account_id",
        "subscription_id",
        "product_line",
        "start_date",
        "end_date",
        "arr_usd",
    )

    def test_samples_up_to_twenty_rows_per_stratum(self, spark, odd_dir):
        staged_df = read_staged(spark, odd_dir)
        sample_df = audit_sample(staged_df)
        assert Counter(collect_sorted(sample_df, *self.COLUMNS)) <= Counter(
            collect_sorted(staged_df, *self.COLUMNS)
        )

        stratum_sizes = Counter(
            collect_sorted(staged_df.selectExpr("product_line", "year(start_date)"))
        )
        draws = collect_sorted(
            sample_df, "product_line", "start_year", "draw_no", "stratum_rows", "weight"
        )
        assert draws == [
            (*stratum, draw_index + 1, size, size / min(size, 20))
            for stratum, size in stratum_sizes.items()
            for draw_index in range(min(size, 20))
        ]

    def test_sample_is_independent_of_row_order(self, spark, odd_dir):
        staged_df = read_staged(spark, odd_dir)
        shuffled_df = staged_df.repartition(5, "end_date").sortWithinPartitions(
            "arr_usd"
        )
        assert collect_sorted(audit_sample(staged_df)) == collect_sorted(
            audit_sample(shuffled_df)
        )

    def test_duplicate_and_unique_rows_have_equal_sampling_probability(self, spark):
        n_strata, sample_size, rows = 300, 4, []
        for stratum in range(n_strata):
            ids = ["copy"] * 10 + [f"single {number}" for number in range(20)]
            product_line = f"line {stratum}"
            rows += [
                subscription(
                    1, "2024-01", "2024-02", 1, id=i, product_line=product_line
                )
                for i in ids
            ]

        n_duplicates = (
            audit_sample(staged(spark, *rows), sample_size)
            .filter("subscription_id = 'copy'")
            .count()
        )
        n_draws = n_strata * sample_size
        assert n_duplicates == pytest.approx(
            n_draws / 3, abs=4 * math.sqrt(n_draws * 2 / 9)
        )
