"""Load, merge and month-end close jobs that run on a directory of input tables.

When rerun with the same ``warehouse_dir``, a job resumes where it stopped without reprocessing.
"""

from pyspark.sql import DataFrame, SparkSession

from runrate.models.staging import read_raw
from runrate.plans import (
    change_merge,
    csv_intake,
    extracts,
    full_build,
    history,
    point_in_time,
)
from runrate.plans.corrections import rebuild_with_fixes
from runrate.plans.gated_build import build_new_extracts
from runrate.quality.checks import raise_on_errors
from runrate.sources.tables import read_table
from runrate.sources.warehouse import Warehouse


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the full build on a Parquet export and return the results of its 38 checks.

    Overwrites the staging, quarantine, audit and fact tables. With ``strict``, a failed staging
    check leaves the fact table unchanged, and any failed error-level check raises ``ChecksFailed``.
    """
    options = full_build.BuildOptions(stop_on_error=strict)
    result = full_build.build(
        Warehouse(spark, warehouse_dir), read_raw(spark, data_dir), options
    )
    if strict:
        raise_on_errors(result.check_results)
    return result.check_results


def remediated_fact_rebuild(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Propagate the ingestion team's fixes to the fact table and return the resulting changes.

    Builds the warehouse, releases the corrected rows from quarantine, then audits and rebuilds it.
    Returns each account month whose ARR increased, with both amounts and the ``effect``:
    ``month_added`` (new to the account's series), ``zero_lifted`` (previously zero) or ``raised``.
    """
    fixes = read_table(spark, data_dir, "subscription_fixes")
    return rebuild_with_fixes(
        Warehouse(spark, warehouse_dir), read_raw(spark, data_dir), fixes
    )


def csv_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each input CSV file in full or not at all, and return the new raw table.

    A file with any malformed line is rejected and recorded in ``refused_files``. Values that match
    their column types are loaded unchanged; further validation is left to staging.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    return csv_intake.load_whole_files(warehouse, _lines(spark, data_dir)).accepted


def csv_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every well-formed line of the input CSV files and return the rejected lines.

    Valid lines overwrite the raw table. The rest are written unchanged to ``rejected_lines`` with
    the reason: ``structure``, or the first column whose value doesn't match its type.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    return csv_intake.load_good_lines(warehouse, _lines(spark, data_dir)).turned_away


def gated_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the fact table for each new extract that passes the staging checks.

    Reports keep reading the last good fact table while an extract is blocked. Returns the build
    log, with one row per extract: its warnings and failed checks, the extract being served, and
    the size of its fact table.
    """
    return build_new_extracts(
        Warehouse(spark, warehouse_dir), _read_extracts(spark, data_dir)
    )


def subscription_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of the extracted subscriptions for point-in-time lookups.

    A new version starts when any value changes or a removed subscription reappears. ``valid_to``
    is the date of the first extract without the version, or null if the version is current.
    """
    return history.update_history(
        Warehouse(spark, warehouse_dir), _read_extracts(spark, data_dir)
    )


def closed_month_ledger(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Record each account's ARR as of every month-end extract in an append-only ledger.

    Each entry has the closing ARR, the previous closing ARR and the movement between them.
    Entries are never restated.
    """
    return history.close_months(
        Warehouse(spark, warehouse_dir), _read_extracts(spark, data_dir)
    )


def extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change log for a billing system that only delivers full extracts.

    Returns one row per extract and subscription that was added, removed or changed since the
    previous extract, with the changed columns and the ARR before and after.
    """
    return extracts.extract_diff(_read_extracts(spark, data_dir))


def arr_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restatements: completed months whose reported ARR changed in the next extract.

    Returns one row per extract, account and month, with the ARR before and after.
    """
    return extracts.restatements(_read_extracts(spark, data_dir))


def subscription_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the change log into a stored copy of the export, batched by arrival month.

    Each batch writes only the ids that it changes. Returns the current raw table, each row with
    the change that produced it.
    """
    store = change_merge.SubscriptionStore(Warehouse(spark, warehouse_dir))
    store.start_from(read_raw(spark, data_dir))
    change_merge.merge_change_log(store, _read_changes(spark, data_dir))
    return store.read()


def incremental_fact_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the change log to the stored fact table, rebuilding only the affected accounts.

    A missing fact table is first built from the export. The result matches a full rebuild.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    store = change_merge.SubscriptionStore(warehouse)
    store.start_from(read_raw(spark, data_dir))
    change_merge.refresh_fact(warehouse, store)
    change_merge.merge_new_days(warehouse, store, _read_changes(spark, data_dir))
    fact = change_merge.refresh_fact(warehouse, store)
    return fact.select("account_id", "date_month", "monthly_arr", "change_category")


def arr_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the effect of late-arriving changes on each day's reported ARR.

    For every day of the change log, ``arr_as_known`` applies the changes received by the end of
    that day, and ``arr_in_hindsight`` applies all changes made by then.
    """
    return point_in_time.daily_arr_as_known(
        read_raw(spark, data_dir), _read_changes(spark, data_dir)
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscription_csv_lines")


def _read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscription_extracts")


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscription_changes")
