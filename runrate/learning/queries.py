"""Queries that run the machine learning models on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.learning import anomalies, churn, clusters, forecast, lifetime_value
from runrate.models.calendar import REPORT_DATE
from runrate.models.staging import read_staged
from runrate.sources.tables import read_table

# Predict from one year before the export so that results can be compared with actuals.
BACKTEST_DATE = REPORT_DATE.replace(year=REPORT_DATE.year - 1)


def churn_scores(
    spark: SparkSession, data_dir: str, as_of: date = BACKTEST_DATE
) -> DataFrame:
    """Return each customer's predicted one-year churn probability and the actual outcome."""
    accounts = read_table(spark, data_dir, "accounts")
    return churn.churn_backtest(read_staged(spark, data_dir), accounts, as_of)


def arr_forecast(
    spark: SparkSession, data_dir: str, as_of: date = BACKTEST_DATE
) -> DataFrame:
    """Forecast month-end ARR per product line one year ahead, alongside actuals."""
    return forecast.forecast_arr(read_staged(spark, data_dir), as_of)


def account_clusters(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Group current customers into five clusters by size, tenure and product breadth."""
    return clusters.cluster_customers(read_staged(spark, data_dir), as_of)


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate each customer's future revenue from churn, expansion and reactivation rates."""
    accounts = read_table(spark, data_dir, "accounts")
    return lifetime_value.lifetime_value(read_staged(spark, data_dir), accounts, as_of)


def arr_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each ARR movement is for its account and the account's peer group."""
    accounts = read_table(spark, data_dir, "accounts")
    return anomalies.score_movements(read_staged(spark, data_dir), accounts)
