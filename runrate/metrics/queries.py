"""Entry points that run the revenue metrics on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.metrics import (
    accounts,
    concentration,
    movements,
    portfolio,
    renewals,
    retention,
    sketches,
)
from runrate.models.calendar import REPORT_DATE
from runrate.models.staging import read_staged
from runrate.sources.tables import read_table
from runrate.sources.warehouse import Warehouse


def arr_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ARR waterfall from each month's opening balance to its closing balance.

    Each account's change is classified as new, reactivation, upgrade, downgrade, churn or lapsed.
    An account that stops paying counts as churn if it becomes active again later or stays on a free
    plan, and as lapsed if it leaves permanently.
    """
    return movements.arr_bridge(read_staged(spark, data_dir))


def churn_with_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each month in which an account stops paying as a late renewal, win-back or loss.

    Resuming payment within two months is a late renewal; resuming after that is a win-back.
    """
    return movements.churn_with_grace(read_staged(spark, data_dir))


def quarterly_arr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account counts and ARR by quarter and movement, comparing quarter-ends only.

    A renewal that is a few weeks late within a quarter therefore doesn't count as churn.
    """
    return movements.quarterly_movements(read_staged(spark, data_dir))


def arr_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account counts and ARR by ARR band transition between consecutive Decembers.

    Band 0 is no ARR; the boundaries between bands 1 to 4 are $1,000, $10,000 and $100,000.
    """
    return movements.band_migration(read_staged(spark, data_dir))


def seat_price_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose retained customers' ARR change into seat and price effects.

    For each month and product line, returns current and prior-month seats and ARR, and the value
    of the current seats at prior-month prices.
    """
    return movements.seat_price_decomposition(read_staged(spark, data_dir))


def cross_sell_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retained customers' monthly cross-sells, upsells, downsells and drops by product."""
    return movements.cross_sell_movements(read_staged(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transitions between an account's consecutive movements, such as downgrade to churn.

    Months without change are skipped. Each pair of categories has a count, its share of all
    transitions from the first category, and the mean gap in months.
    """
    return movements.category_transitions(read_staged(spark, data_dir))


def top_arr_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with the ten largest ARR gains and ten largest losses in each month."""
    return movements.top_movers(read_staged(spark, data_dir))


def revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net, gross and customer retention for accounts paying a year earlier.

    Net retention includes expansion; gross retention caps each account at its prior-year ARR.
    """
    return retention.revenue_retention(read_staged(spark, data_dir))


def customer_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly customer waterfall: opening, new, reactivated, lost and closing counts.

    A customer is a paying account. The churn rate is lost customers divided by opening customers.
    """
    return retention.customer_churn_rates(read_staged(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paying accounts and ARR by cohort (first paid month) and cohort age in months.

    ``arr_ratio`` is a cohort's ARR divided by its initial ARR.
    """
    return retention.cohort_retention(read_staged(spark, data_dir))


def survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the share of customers paying continuously, by segment and tenure in months.

    Customers that have not yet churned are right-censored: they count only while observed.
    """
    accounts_df = read_table(spark, data_dir, "accounts")
    return retention.survival_curve(read_staged(spark, data_dir), accounts_df, as_of)


def free_to_paid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return free-to-paid conversions and time to convert by signup month."""
    return retention.free_to_paid_conversion(read_staged(spark, data_dir))


def renewal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of expiring ARR that was renewed, by month and product line.

    A term counts as renewed if a paid term for the same account and product line ends later and
    starts between 30 days before and 60 days after the expiry date.
    """
    return renewals.renewal_rates(read_staged(spark, data_dir))


def renewals_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List terms expiring within 90 days with no booked renewal, for account manager follow-up.

    Each row includes the days until expiry and how much of the account's ARR is at risk.
    """
    return renewals.renewals_at_risk(read_staged(spark, data_dir), as_of)


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each paid term back to the original term in its renewal chain.

    ``renewals`` is the length of the chain, and ``arr_ratio`` measures ARR growth along it.
    """
    return renewals.renewal_chains(read_staged(spark, data_dir))


def arr_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ARR, MRR, ARR per customer, growth rates and a trailing 12-month average."""
    return portfolio.growth_trend(read_staged(spark, data_dir))


def arr_by_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of monthly ARR and distinct paying accounts by product line, segment and region.

    ``grouping_level`` distinguishes subtotals from null dimension values. It is a bitmask of the
    rolled-up dimensions: 4 for product line, 2 for segment and 1 for region.
    """
    accounts_df = read_table(spark, data_dir, "accounts")
    return portfolio.segment_rollup(read_staged(spark, data_dir), accounts_df)


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly account counts and ARR by product combination, such as ``Desktop+Web``."""
    return portfolio.product_mix(read_staged(spark, data_dir))


def daily_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ARR, active subscriptions and paying accounts to show intra-month changes."""
    return portfolio.daily_arr(read_staged(spark, data_dir))


def bookings_and_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal counts and ARR by booking month rather than service month.

    ``backdated_arr`` was signed after its start date; ``backlog_arr`` is signed but not started.
    """
    return portfolio.bookings_and_backlog(read_staged(spark, data_dir))


def account_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account with its active range, paid periods, peak ARR and revenue."""
    return accounts.lifetime_summary(read_staged(spark, data_dir))


def coverage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's continuous periods of paid coverage, with the preceding gap in days.

    This exposes short gaps that don't span a month-end.
    """
    return accounts.merge_coverage_periods(read_staged(spark, data_dir))


def peak_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak daily seats, first peak date and days at peak per account and product line."""
    return accounts.peak_seats(read_staged(spark, data_dir))


def earned_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue accrued daily, aggregated by account and month with a running total."""
    return accounts.earned_revenue(read_staged(spark, data_dir))


def account_family_arr(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each account's root in the ownership hierarchy, its own ARR and its subtree ARR."""
    accounts_df = read_table(spark, data_dir, "accounts")
    return accounts.account_hierarchy_arr(
        read_staged(spark, data_dir), accounts_df, as_of
    )


def top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten accounts by ARR, with their ARR share and previous rank."""
    accounts_df = read_table(spark, data_dir, "accounts")
    return concentration.top_accounts(read_staged(spark, data_dir), accounts_df)


def arr_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each month's ARR is concentrated in the largest accounts."""
    return concentration.concentration(read_staged(spark, data_dir))


def approx_paying_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct paying accounts by product line and month, quarter or year (~1% error).

    Distinct counts aren't additive across months, but sketches can be merged. Monthly sketches are
    written to ``paying_account_sketches``, and all estimates are derived from that table alone.
    """
    monthly_sketches = sketches.monthly_account_sketches(read_staged(spark, data_dir))
    stored_sketches = (
        Warehouse(spark, warehouse_dir)
        .table(sketches.SKETCH_TABLE)
        .replace(monthly_sketches)
    )
    return sketches.paying_accounts_by_period(stored_sketches)


def approx_arr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 25th, 50th, 75th, 90th and 99th percentiles of customer ARR for each month."""
    return sketches.arr_quantiles(read_staged(spark, data_dir))
