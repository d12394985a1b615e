"""Data quality jobs that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from runrate.functions.validity import is_valid_subscription
from runrate.models import reports
from runrate.models.calendar import calendar_months
from runrate.models.monthly import load_or_build_fact
from runrate.models.staging import read_raw, read_staged
from runrate.operators.actions import compact_partitions
from runrate.quality import (
    duplicates,
    profiling,
    quarantine,
    reconciliation,
    remediation,
    suites,
)
from runrate.quality.checks import raise_on_errors
from runrate.sources.tables import read_table
from runrate.sources.warehouse import Warehouse


def quarantine_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return raw rows with inverted dates or negative ARR for the ingestion team to fix.

    Each rule's failures overwrite its audit table. The result is the union of all audit tables in
    the warehouse, with the rule name as ``quarantine_reason`` and the original values. An existing
    quarantine table is also refreshed, excluding rows that fixes have resolved.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    remediation.refresh_quarantine(warehouse, read_raw(spark, data_dir))
    return quarantine.combine_audits(warehouse)


def late_close_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and return deals that closed after their start date.

    The rule is disabled by default and does not remove rows from staging. ``days_late`` is how far
    a deal was backdated, and ``still_staged`` indicates whether it still counts as revenue.
    """
    failures = remediation.refresh_quarantine(
        Warehouse(spark, warehouse_dir),
        read_raw(spark, data_dir),
        [quarantine.LATE_CLOSE_RULE],
    )
    return failures.withColumns(
        {
            "days_late": datediff("deal_close_date", "start_date"),
            "still_staged": is_valid_subscription().eqNullSafe(True),
        }
    )


def bi_quarantine_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the stored quarantine rows by reason, in descending order of count.

    The export is audited only if the warehouse has no quarantine yet.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not quarantine.has_quarantine(warehouse):
        quarantine.audit_rules(warehouse, read_raw(spark, data_dir))
    return reports.quarantine_counts(quarantine.read_quarantine(warehouse))


def quarantine_arr_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ARR excluded by inverted dates, assuming start and end were simply swapped.

    For each month, report the excluded paid rows, their ARR, the affected accounts, and how many of
    those accounts have no other active subscription and therefore appear to have churned.
    """
    return quarantine.quarantined_arr_by_month(read_raw(spark, data_dir))


def quarantine_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how long rule violations persist across billing extracts.

    Returns one row per subscription and violated rule, with the extracts that contain the violation
    and whether it is now open (and for how many days), repaired or no longer present.
    """
    return quarantine.quarantine_aging(
        read_table(spark, data_dir, "subscription_extracts")
    )


def quarantine_remediation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the ingestion team's latest fix to each quarantined row and return the outcomes.

    Rows that become valid are added to the staged table, and voided rows are dropped. Rows with no
    fix, or that are still invalid, remain in the quarantine table. Later audits and builds of the
    same warehouse reapply these fixes.
    """
    fixes = read_table(spark, data_dir, "subscription_fixes")
    warehouse = Warehouse(spark, warehouse_dir)
    return remediation.remediate(warehouse, read_raw(spark, data_dir), fixes).select(
        "account_id",
        "subscription_id",
        "fix_id",
        "outcome",
        "start_date",
        "end_date",
        "arr_usd",
    )


def staging_check_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the two source rules and the twelve staging checks, and report failures per check.

    Failing rows overwrite the warehouse's audit tables. A check's status is pass, warn or error.
    With ``strict``, an error raises ``ChecksFailed`` once all checks have run; warnings never do.
    """
    results = suites.audit_staging(
        Warehouse(spark, warehouse_dir), read_raw(spark, data_dir)
    )
    if strict:
        raise_on_errors(results)
    return results.drop("model_name", "check_kind")


def model_check_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the four monthly models, run their 24 checks and summarize by model and check kind.

    The checks detect nulls, duplicate keys, negative ARR and unknown categories. Failing rows
    overwrite the warehouse's audit tables. With ``strict``, any failure raises ``ChecksFailed``.
    """
    staged = read_staged(spark, data_dir)
    models = suites.monthly_models(staged, calendar_months(staged))
    results = suites.audit_models(Warehouse(spark, warehouse_dir), models)
    if strict:
        raise_on_errors(results)
    return suites.results_by_kind(results)


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a null account, subscription id, quantity, product line or status.

    A row appears once per null column, identified by ``column_name``.
    """
    return suites.missing_values(read_staged(spark, data_dir))


def duplicate_subscription_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription ids that are duplicated in staging, with their row counts."""
    return suites.UNIQUE_ID_CHECK.failures(read_staged(spark, data_dir))


def accepted_values_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged product lines and statuses outside the accepted values, with row counts.

    Matching is exact, so case differences, whitespace padding and homoglyphs are also reported.
    """
    return suites.unexpected_values(read_staged(spark, data_dir))


def duplicate_subscription_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a subscription id has multiple active rows, which inflates ARR.

    Each result includes the row count and total ARR. Null ids are grouped as a single id.
    """
    return duplicates.find_duplicate_months(read_staged(spark, data_dir))


def subscription_dedup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate staged subscriptions by id, keeping the row with the latest deal close date.

    Discarded duplicates and rows with a null id are written to ``discarded_subscriptions``.
    """
    return duplicates.deduplicate(
        Warehouse(spark, warehouse_dir), read_staged(spark, data_dir)
    )


def masked_id_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates that a uniqueness check misses because masking has altered the id.

    An id with up to three non-hex characters is paired with every unmasked id in the same account
    that matches at all other positions, or with null if there is no match.
    """
    return duplicates.masked_id_matches(read_raw(spark, data_dir))


def row_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count raw rows by disposition to verify that none are lost.

    A row with a missing date or an unusable ARR is neither staged nor quarantined. Such rows are
    written to ``unaccounted_subscriptions``.
    """
    raw = read_raw(spark, data_dir)
    unaccounted_table = Warehouse(spark, warehouse_dir).table(
        reconciliation.UNACCOUNTED_TABLE
    )
    unaccounted_table.replace(compact_partitions(reconciliation.unaccounted_rows(raw)))
    return reconciliation.count_by_disposition(raw)


def fact_tie_out(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile monthly ARR in the stored fact table against the export.

    The export total is computed independently of the account-level aggregation. ``difference``
    excludes ARR with no account, so any nonzero value means the fact table is stale or corrupt.
    """
    fact = load_or_build_fact(Warehouse(spark, warehouse_dir), data_dir)
    return reconciliation.reconcile_monthly_arr(fact, read_staged(spark, data_dir))


def uncounted_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid paid subscriptions excluded from the monthly fact table, with the reason.

    They have no account, span no month end, or are active only after the calendar ends.
    """
    return reconciliation.uncounted_subscriptions(read_staged(spark, data_dir))


def unknown_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing accounts missing from the accounts table, with row counts and date ranges."""
    accounts = read_table(spark, data_dir, "accounts")
    return reconciliation.unknown_accounts(read_raw(spark, data_dir), accounts)


def status_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions that an extract marks active after they end or expired before they end."""
    extracts = read_table(spark, data_dir, "subscription_extracts")
    return reconciliation.status_date_conflicts(extracts)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, distinct values, skew and maximum string length."""
    return profiling.column_profile(read_raw(spark, data_dir))


def seat_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors in ARR, such as cents entered as dollars.

    A subscription is flagged if its price per seat is over ten times, or under a tenth of, the
    exact median for its product line and start year.
    """
    return profiling.seat_price_outliers(read_staged(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample twenty staged rows per product line and start year for manual audit.

    The sample is deterministic. ``weight`` is the number of rows that each sampled row represents.
    """
    return profiling.audit_sample(read_staged(spark, data_dir))
