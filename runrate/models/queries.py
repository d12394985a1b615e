"""Entry points that run the core models and reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from runrate.models import calendar, monthly, reports
from runrate.models.staging import STAGED_TABLE, read_staged
from runrate.sources.warehouse import Warehouse


def staged_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid subscriptions with staged column names.

    Rows with missing or inverted dates, or whose ARR is missing, negative or not finite, are
    dropped, and free plans get an ARR of zero. The result is registered as the temp view
    ``stg_subscriptions`` for downstream jobs and SQL.
    """
    read_staged(spark, data_dir).createOrReplaceTempView(STAGED_TABLE)
    return spark.table(STAGED_TABLE)


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting calendar, with bounds derived from the data.

    One row per month, from the earliest staged start month up to, but excluding, the latest staged
    end month.
    """
    return calendar.month_spine(read_staged(spark, data_dir))


def subscription_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staged subscription and month in which it is active at month end.

    This is the grain for drilling down from an account's month to its contracts. ARR is repeated
    in full, neither prorated nor multiplied by seats.
    """
    return calendar.subscription_months(read_staged(spark, data_dir))


def account_monthly_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ARR as a continuous monthly series.

    The series runs from the account's first to its last active month with gaps zero-filled, so
    ``previous_month_arr`` always refers to the previous calendar month.
    """
    return monthly.series_from_steps(
        monthly.account_steps(read_staged(spark, data_dir))
    )


def monthly_arr_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly ARR fact directly from the export, without storing it.

    One row per account and month with its ARR, the month-over-month change, and a category:
    new, upgrade, downgrade, churn, reactivation or no_change.
    """
    return monthly.monthly_fact(read_staged(spark, data_dir))


def fact_with_final_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly fact with a final churn row for accounts that leave permanently.

    The base fact ends at an account's last active month. If the account was still paying then, this
    adds one zero-ARR month flagged ``is_synthetic``, provided it falls within the calendar.
    """
    return monthly.fact_with_final_churn(read_staged(spark, data_dir))


def product_line_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly fact per account and product line.

    Each of an account's product lines is a separate series with its own categories, which exposes
    movements that cancel out in the account's total.
    """
    return monthly.product_line_fact(read_staged(spark, data_dir))


def bi_monthly_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the month, ARR and category of every row in the stored fact table, oldest first."""
    return reports.monthly_report(_load_or_build_fact(spark, data_dir, warehouse_dir))


def dashboard_kpis(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return total ARR and paying customers for the latest month in the stored fact table.

    That month is determined by the latest contract end date, so it is usually in the future.
    """
    return reports.headline_kpis(_load_or_build_fact(spark, data_dir, warehouse_dir))


def dashboard_arr_series(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return monthly ARR and account totals from the stored fact table for the dashboard chart.

    Months with no accounts are zero-filled so that a line chart doesn't interpolate across them.
    """
    return reports.arr_series(_load_or_build_fact(spark, data_dir, warehouse_dir))


def _load_or_build_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    return monthly.load_or_build_fact(Warehouse(spark, warehouse_dir), data_dir)
