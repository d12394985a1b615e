"""Publish the fact table for each extract that passes its data quality checks."""

import logging
from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from runrate.functions.dates import month_number
from runrate.models.monthly import FACT_TABLE, account_steps, fact_from_steps
from runrate.models.staging import stage_subscriptions, with_staged_names
from runrate.operators.actions import compact_partitions
from runrate.operators.relational import cumulative_window, union_all
from runrate.plans.extracts import filter_extracts, pending_extracts
from runrate.quality.checks import ERROR, failing_rows
from runrate.quality.quarantine import SOURCE_RULES, audit_table
from runrate.quality.suites import SUITES
from runrate.sources.scratch import materialize
from runrate.sources.tables import literal_table
from runrate.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BUILD_LOG_TABLE = "build_log"

_LOG_SCHEMA = "extract_date date, warn_rows bigint, failed_checks int, fact_rows bigint"
_EXTRACT_KEY = ["extract_date"]


def build_new_extracts(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Validate pending extracts and publish the fact table for each that passes, oldest first.

    Warnings never block publishing. A blocked extract leaves the published fact table unchanged. An
    extract counts as processed once it is in the build log, which is written last and returned.

    Extracts in a backlog share scans and shuffles, but each is validated and built independently.
    """
    build_log = warehouse.table(BUILD_LOG_TABLE)
    pending = pending_extracts(extracts, build_log)
    if not pending:
        return read_build_log(warehouse)

    warn_rows, failed_checks = _audit_extracts(warehouse, extracts, pending)
    facts = _build_facts(
        filter_extracts(extracts, *(day for day in pending if not failed_checks[day]))
    )
    for day in pending:
        fact_rows = None
        if failed_checks[day]:
            log.warning(
                "extract %s is blocked by %d failed checks", day, failed_checks[day]
            )
        else:
            fact = filter_extracts(facts, day).drop(*_EXTRACT_KEY)
            fact_rows = warehouse.table(FACT_TABLE).replace(fact).count()
        entry = (day, warn_rows[day], failed_checks[day], fact_rows)
        build_log.append(
            literal_table(warehouse.spark, _LOG_SCHEMA, [entry]), day.isoformat()
        )
    return read_build_log(warehouse)


def read_build_log(warehouse: Warehouse) -> DataFrame:
    """Return each processed extract's outcome and the extract being served afterward."""
    entries = warehouse.table(BUILD_LOG_TABLE).read_or_empty(_LOG_SCHEMA)
    is_published = col("failed_checks") == 0
    serving = F.max(when(is_published, col("extract_date"))).over(
        cumulative_window([], "extract_date")
    )
    return entries.select(
        "extract_date",
        "warn_rows",
        "failed_checks",
        is_published.alias("published"),
        serving.alias("serving_extract"),
        "fact_rows",
    )


def _audit_extracts(
    warehouse: Warehouse, extracts: DataFrame, extract_dates: Sequence[date]
) -> tuple[Counter[date], Counter[date]]:
    """Store the given extracts' failing rows; count warning rows and failed checks per extract."""
    checks = SUITES["staging"]
    batch = filter_extracts(extracts, *extract_dates)
    failures = union_all(
        [
            failing_rows(with_staged_names(batch), SOURCE_RULES, _EXTRACT_KEY),
            failing_rows(stage_subscriptions(batch), checks, _EXTRACT_KEY),
        ]
    )
    audited_dates = literal_table(
        warehouse.spark, "extract_date date", zip(extract_dates)
    ).coalesce(1)
    table = audit_table(warehouse, "extracts")
    stored_failures = table.patch(
        compact_partitions(failures), _EXTRACT_KEY, vacate=audited_dates
    )

    blocking_checks = {check.name for check in checks if check.severity == ERROR}
    warn_rows, failed_checks = Counter(), Counter()
    for day, check_name, count in (
        stored_failures.groupBy(*_EXTRACT_KEY, "check_name").count().collect()
    ):
        if check_name in blocking_checks:
            failed_checks[day] += 1
        else:
            warn_rows[day] += count
    return warn_rows, failed_checks


def _build_facts(extracts: DataFrame) -> DataFrame:
    """Build the fact rows for each extract, using that extract's own calendar."""
    staged = stage_subscriptions(extracts)
    horizons = staged.groupBy(*_EXTRACT_KEY).agg(
        month_number(F.max("end_date")).alias("horizon")
    )
    # Safe to broadcast: at most one horizon per calendar day.
    staged_with_horizon = staged.join(broadcast(horizons), _EXTRACT_KEY)
    steps = account_steps(
        staged_with_horizon, col("horizon"), keys=["account_id", *_EXTRACT_KEY]
    )
    return fact_from_steps(materialize(steps, partition_by=_EXTRACT_KEY), *_EXTRACT_KEY)
