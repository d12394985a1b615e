"""Entry points that run each streaming job over all available input in a data directory.

When rerun with the same ``warehouse_dir``, a job resumes from its checkpoint and reads new files.
"""

from pyspark.sql import DataFrame, SparkSession

from runrate.models.staging import read_raw
from runrate.sources.tables import stream_table
from runrate.sources.warehouse import Warehouse
from runrate.streaming.activity import AccountSessions, ArrDropAlerts, RenewalMatching
from runrate.streaming.intake import ChangeRouting, CsvIngest
from runrate.streaming.totals import DailyBookings, PortfolioArr, QualityWindows


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse incoming CSV lines and append each to the appropriate output table.

    Returns per-file counts of malformed, clean, quarantined and unaccounted lines. This job streams
    from the table of CSV lines; ``runrate ingest`` does the same for a directory of CSV files.
    """
    lines = stream_table(spark, data_dir, "subscription_csv_lines")
    return CsvIngest(Warehouse(spark, warehouse_dir)).catch_up(lines)


def stream_validate_route(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate and route every incoming insert and update using the staging rules.

    The route is ``clean``, the name of each rule that the change fails, or ``unaccounted``.
    """
    return ChangeRouting(Warehouse(spark, warehouse_dir)).catch_up(
        _stream_changes(spark, data_dir)
    )


def stream_portfolio_arr(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update month-end ARR and subscription counts per product line between full exports."""
    job = PortfolioArr(Warehouse(spark, warehouse_dir))
    job.start_from(read_raw(spark, data_dir))
    return job.catch_up(_stream_changes(spark, data_dir))


def stream_quality_windows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count invalid and late changes per 24-hour sliding window to detect source issues early.

    A window sets ``alert`` if more than 5% of its changes fail a source rule.
    """
    return QualityWindows(Warehouse(spark, warehouse_dir)).catch_up(
        _stream_changes(spark, data_dir)
    )


def stream_daily_bookings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate new subscriptions, distinct accounts and booked ARR per day and product line.

    Inserts arriving over 24 hours late are stored separately, so daily totals stabilize quickly.
    """
    return DailyBookings(Warehouse(spark, warehouse_dir)).catch_up(
        _stream_changes(spark, data_dir)
    )


def stream_account_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each account's changes so that a multi-row deal appears as one event.

    A session ends after 30 minutes of inactivity. Each reports its change count, subscription count
    and newly booked ARR.
    """
    return AccountSessions(Warehouse(spark, warehouse_dir)).catch_up(
        _stream_changes(spark, data_dir)
    )


def stream_arr_drop_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Alert on every change that deletes a paid subscription or reduces its ARR by at least 50%.

    Each change is compared with the previous one in event time. If that one arrives late, the alert
    is updated or retracted.
    """
    return ArrDropAlerts(Warehouse(spark, warehouse_dir)).catch_up(
        _stream_changes(spark, data_dir)
    )


def stream_renewal_matching(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return every expiry with its renewal timestamp, if any, to detect lapses early.

    A renewal is an insert for the same account and product line, with a later end date, made within
    30 days before or after the expiry.
    """
    return RenewalMatching(Warehouse(spark, warehouse_dir)).catch_up(
        _stream_changes(spark, data_dir)
    )


def _stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "subscription_changes")
