"""Test the ML models for accuracy on a holdout period and for data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from runrate.learning import anomalies, churn, clusters, forecast, lifetime_value
from runrate.learning.queries import BACKTEST_DATE
from runrate.metrics.accounts import earned_revenue
from runrate.models.calendar import REPORT_DATE
from runrate.models.staging import read_staged
from runrate.sources.tables import read_table
from tests.builders import collect_sorted, staged, subscription, table, collect_values
from tests.comparison import sql_rows


@pytest.fixture(scope="module")
def history(spark, data_root):
    return read_staged(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def accounts(spark, data_root):
    return read_table(spark, str(data_root / "sf0.1"), "accounts")


@pytest.fixture(scope="module")
def scores(history, accounts):
    return (
        churn.churn_backtest(history, accounts, BACKTEST_DATE)
        .sort("account_id")
        .toPandas()
    )


@pytest.fixture(scope="module")
def months(history):
    forecast_df = forecast.forecast_arr(history, BACKTEST_DATE)
    return forecast_df.sort("product_line", "date_month").toPandas()


def roc_auc(labels, scores) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].mean() - (n_positive + 1) / 2) / n_negative


class TestChurn:
    def test_scores_meet_auc_and_calibration_targets_on_holdout_year(self, scores):
        assert scores.churn_probability.between(0, 1).all()
        assert roc_auc(scores.churned, scores.churn_probability) >= 0.7
        assert scores.churn_probability.mean() == pytest.approx(
            scores.churned.mean(), abs=0.04
        )

    def test_trains_on_less_than_one_year_of_history(self, history, accounts):
        recent_df = history.where("start_date >= '2024-01-01'")
        scores = churn.churn_backtest(recent_df, accounts, BACKTEST_DATE).toPandas()
        assert roc_auc(scores.churned, scores.churn_probability) >= 0.65
        assert scores.churn_probability.mean() == pytest.approx(
            scores.churned.mean(), abs=0.08
        )

    def test_renewal_probability_defaults_to_half_without_training_data(self, spark):
        staged_df = staged(
            spark,
            subscription(1, "2024-07-01", "2025-12-31", 1),
            subscription(2, "2024-07-01", "2025-12-30", 1),
            subscription(3, "2024-07-01", "2024-12-31", 1),
            subscription(4, "2024-07-01", "2025-06-30", 1),
            subscription(4, "2024-07-01", "2025-06-30", 1, product_line=None),
        )
        scores_df = churn.predict_churn(
            staged_df, table(spark, "accounts", []), BACKTEST_DATE
        )
        assert collect_sorted(scores_df) == [(1, 0), (2, 0.5), (3, 0.75), (4, 0.353553)]

    def test_future_rows_and_statuses_do_not_leak_into_scores(
        self, scores, history, accounts
    ):
        as_of_df = history.where(col("start_date") <= BACKTEST_DATE).withColumn(
            "status", lit("?")
        )
        as_of_scores = (
            churn.churn_backtest(as_of_df, accounts, BACKTEST_DATE)
            .sort("account_id")
            .toPandas()
        )
        assert np.allclose(
            as_of_scores.churn_probability, scores.churn_probability, rtol=0, atol=2e-6
        )

    def test_customers_and_labels_match_reference_sql(self, spark, odd_dir):
        staged_df = read_staged(spark, odd_dir)
        accounts_df = read_table(spark, odd_dir, "accounts")
        expected = sql_rows(
            """SELECT account_id,
                      sum(arr_usd) FILTER ('2024-12-31' BETWEEN start_date AND end_date) AS arr,
                      NOT bool_or('2025-12-31' BETWEEN start_date AND end_date)
               FROM paid GROUP BY account_id HAVING arr > 0""",
            odd_dir,
        )
        actual_df = churn.churn_backtest(staged_df, accounts_df, BACKTEST_DATE).drop(
            "churn_probability"
        )
        assert np.allclose(collect_sorted(actual_df), sorted(expected), rtol=1e-12)


class TestForecast:
    def test_is_accurate_on_holdout_year(self, months):
        assert len(months) == 36
        assert (
            months.forecast_arr - months.actual_arr
        ).abs().sum() < months.actual_arr.sum() / 15
        assert months.forecast_arr.between(months.lower_arr, months.upper_arr).all()
        assert (
            months.actual_arr.between(months.lower_arr, months.upper_arr).mean() >= 0.6
        )

    def test_future_deals_do_not_leak_into_forecast(self, months, history):
        as_of_df = history.where(col("deal_close_date") <= BACKTEST_DATE).repartition(3)
        forecast_df = forecast.forecast_arr(as_of_df, BACKTEST_DATE).sort(
            "product_line", "date_month"
        )
        forecast_columns = ["forecast_arr", "lower_arr", "upper_arr"]
        assert forecast_df.toPandas()[forecast_columns].equals(months[forecast_columns])

    def test_extrapolates_steady_new_business(self, spark):
        starts = [
            f"{year}-{month:02d}"
            for year in range(2018, 2026)
            for month in range(1, 13)
        ]
        staged_df = staged(
            spark, *(subscription(1, start, "2030-12-31", 10) for start in starts)
        )
        result = (
            forecast.forecast_arr(staged_df, BACKTEST_DATE)
            .sort("date_month")
            .toPandas()
        )
        desktop_rows = result[result.product_line == "Desktop"]
        assert list(desktop_rows.actual_arr) == list(range(850, 970, 10))
        assert np.allclose(result.forecast_arr, result.actual_arr)


class TestClusters:
    def test_produces_five_compact_clusters(self, history):
        customers = clusters.cluster_customers(history, REPORT_DATE).toPandas()
        features = customers[clusters.FEATURE_COLUMNS]
        standardized = (features - features.mean()) / features.std(ddof=0)
        centroids = standardized.groupby(customers.cluster_no).mean()
        distances = (
            (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)

        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert (distances.argmin(axis=1) == customers.cluster_no).mean() >= 0.98
        assert distances.min(axis=1).sum() <= 0.4 * (standardized**2).to_numpy().sum()

    def test_produces_five_clusters_from_three_compact_groups(self, spark):
        amounts = ([1200, 12_000, 120_000][n % 3] + n * 0.01 for n in range(300))
        rows = (
            subscription(n, "2025-01", "2026-06", arr) for n, arr in enumerate(amounts)
        )
        customers = clusters.cluster_customers(
            staged(spark, *rows), REPORT_DATE
        ).toPandas()
        centroids = customers.groupby("cluster_no").log_arr.mean()
        nearest = np.abs(
            customers.log_arr.to_numpy()[:, None] - centroids.to_numpy()
        ).argmin(axis=1)
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert (nearest == customers.cluster_no).mean() >= 0.98

    def test_features_match_reference_sql(self, spark, odd_dir):
        expected = sql_rows(
            """SELECT account_id, ln(sum(arr_usd) FILTER (runs)),
                      count(DISTINCT product_line) FILTER (runs),
                      DATE '2025-12-31' - min(start_date)
               FROM (SELECT *, '2025-12-31' BETWEEN start_date AND end_date AS runs FROM paid)
               GROUP BY account_id HAVING bool_or(runs)""",
            odd_dir,
        )
        features_df = clusters.build_customer_features(
            read_staged(spark, odd_dir), REPORT_DATE
        )
        assert np.allclose(collect_sorted(features_df), sorted(expected), rtol=1e-12)

    @pytest.mark.parametrize("count", [1, 3])
    def test_identical_customers_share_a_cluster(self, spark, count):
        staged_df = staged(
            spark, *(subscription(n, "2025-01", "2026-06", 10) for n in range(count))
        )
        cluster_ids = collect_values(
            clusters.cluster_customers(staged_df, REPORT_DATE), "cluster_no"
        )
        assert len(cluster_ids) == count and len(set(cluster_ids)) == 1


class TestLifetimeValue:
    def test_first_year_prediction_is_close_to_actual_revenue(self, history, accounts):
        revenue_by_account = (
            earned_revenue(history)
            .where("year(date_month) = 2025")
            .groupBy("account_id")
        )
        customers = (
            lifetime_value.lifetime_value(history, accounts, BACKTEST_DATE)
            .join(
                revenue_by_account.agg(F.sum("revenue").alias("earned")),
                "account_id",
                "left",
            )
            .fillna({"earned": 0})
            .toPandas()
        )
        predicted = customers.expected_revenue_next_year
        assert predicted.sum() == pytest.approx(customers.earned.sum(), rel=0.1)
        assert predicted.rank().corr(customers.earned.rank()) > 0.85
        assert (customers.lifetime_value >= predicted / 1.1).all()

    def test_projection_without_history_uses_default_rates(self, spark):
        staged_df = staged(spark, subscription(1, "2025-06-01", "2027-05-31", 100))
        ltv_df = lifetime_value.lifetime_value(
            staged_df, table(spark, "accounts", []), REPORT_DATE, discount_rate=0
        )
        # One contracted year (100), followed by 50% annual ARR churn: 75 + 37.5 + ... = 150.
        assert collect_values(ltv_df, "lifetime_value") == [100 + 150]

    def test_matches_long_horizon_iterative_projection(self, history, accounts):
        customers = lifetime_value.lifetime_value(
            history, accounts, REPORT_DATE, 0.05, 0.75
        ).toPandas()
        customers = customers[customers.churn_probability < 0.99]
        arr = customers.expected_arr_next_year / (1 - customers.churn_probability)
        terminal_arr = arr * customers.expansion**3
        p_active = 1 - customers.churn_probability
        p_lapsed = customers.churn_probability
        expected_ltv = customers.expected_revenue_next_year / 1.05**0.5
        for year in range(1, 400):
            opening_arr = p_active * arr
            p_churn = p_active * customers.later_churn
            p_active = p_active - p_churn + p_lapsed * customers.return_rate
            p_lapsed = p_churn
            arr = terminal_arr - 0.75 * (terminal_arr - arr)
            expected_ltv += (opening_arr + p_active * arr) / 2 / 1.05 ** (year + 0.5)
        assert np.allclose(customers.lifetime_value, expected_ltv, rtol=1e-8)

    def test_rates_are_estimated_from_full_history(self, spark):
        staged_df = staged(spark, subscription(1, "1994-06-01", "2026-05-31", 100))
        ltv_df = lifetime_value.lifetime_value(
            staged_df, table(spark, "accounts", []), REPORT_DATE
        )
        # Thirty churn-free years halve the default rate globally, then again for this segment.
        assert collect_values(ltv_df, "later_churn") == [0.125]


def test_anomaly_scoring_flags_typos_and_large_churn_but_not_seasonality(
    spark, history, accounts
):
    typo_id, seasonal_id, churned_id = -1, -2, -3
    injected_df = staged(
        spark,
        subscription(typo_id, "2023-01-01", "2023-12-31", 5_000),
        subscription(typo_id, "2024-01-01", "2024-12-31", 500_000),
        subscription(churned_id, "2022-01-01", "2023-12-31", 5_000_000),
        subscription(seasonal_id, "2018-01-01", "2025-12-31", 5_000),
        *(
            subscription(seasonal_id, f"{y}-06", f"{y}-09", 495_000)
            for y in range(2019, 2026)
        ),
    )
    scores = anomalies.score_movements(
        history.unionByName(injected_df), accounts
    ).toPandas()
    upgrades = scores[scores.change_category == "upgrade"]
    assert list(upgrades[upgrades.account_id == typo_id].needs_review) == [True]
    assert (
        list(upgrades[upgrades.account_id == seasonal_id].needs_review) == [False] * 7
    )
    (churn_event,) = scores[
        (scores.account_id == churned_id) & scores.is_final_departure
    ].itertuples()
    assert (str(churn_event.date_month), churn_event.needs_review) == (
        "2024-01-01",
        True,
    )
    assert scores.needs_review.mean() < 0.02
