"""Apply the ingestion team's fixes to quarantined rows.

The export is never modified. Fixes are persisted in the warehouse instead, and are reapplied
whenever its staged table or quarantine table is published.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnull, when

from runrate.functions.validity import (
    INVERTED_DATES,
    NEGATIVE_ARR,
    should_quarantine,
    is_valid_subscription,
)
from runrate.models.staging import (
    STAGED_TABLE,
    clean_subscriptions,
    stage_subscriptions,
    with_staged_names,
)
from runrate.operators.actions import run_concurrently, compact_partitions
from runrate.operators.relational import first_per_group, lookup_join, union_all
from runrate.quality.checks import Check
from runrate.quality.quarantine import (
    QUARANTINE_TABLE,
    SOURCE_RULES,
    audit_rules,
    build_quarantine_rows,
    source_rule,
)
from runrate.schemas import STAGED_COLUMNS, SUBSCRIPTION_KEY
from runrate.sources.tables import literal_table
from runrate.sources.warehouse import Table, Warehouse

FIXES_TABLE = "remediation_fixes"
OUTCOMES_TABLE = "remediation_outcomes"

# A fix may resolve the violation but leave a date or ARR missing. Such rows must stay quarantined.
_INCOMPLETE_AFTER_FIX_RULE = source_rule(
    "incomplete_after_fix", f"({INVERTED_DATES} OR {NEGATIVE_ARR}) IS NOT TRUE"
)


def apply_fixes(raw: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply the latest fix per subscription id to rows that violate a rule, adding ``outcome``.

    The outcome is ``open`` if there is no fix, ``voided`` if the fix voids the row, ``released`` if
    the corrected row is valid, and ``still_invalid`` otherwise.
    """
    is_void = col("decision") == "void"

    def apply_correction(column: str) -> Column:
        return when(is_void, col(column)).otherwise(coalesce(f"new_{column}", column))

    latest_fixes = first_per_group(
        fixes, SUBSCRIPTION_KEY, [desc("submitted_at"), desc("fix_id")]
    )
    outcome = (
        when(isnull("fix_id"), "open")
        .when(is_void, "voided")
        .when(is_valid_subscription(), "released")
        .otherwise("still_invalid")
    )
    return (
        lookup_join(
            with_staged_names(raw).filter(should_quarantine()),
            latest_fixes,
            SUBSCRIPTION_KEY,
            "left",
        )
        .withColumns(
            {
                name: apply_correction(name)
                for name in ("start_date", "end_date", "arr_usd")
            }
        )
        .select(*STAGED_COLUMNS, "fix_id", outcome.alias("outcome"))
    )


def remediate(
    warehouse: Warehouse,
    raw: DataFrame,
    fixes: DataFrame,
    *,
    broken: DataFrame | None = None,
    restage: bool = False,
) -> DataFrame:
    """Store fixes and outcomes, stage released rows and keep unresolved rows in quarantine.

    This is idempotent: all output is derived from the export and the fixes, never from existing
    table contents, so a rerun cannot release a row twice.

    ``broken`` is the export's ``fetch_rule_violations`` result, if already computed. ``restage``
    overwrites the whole staged table instead of upserting, for builds that continue from it.
    """
    warehouse.table(FIXES_TABLE).replace(fixes)
    outcomes = store_fix_outcomes(warehouse, raw if broken is None else broken)
    quarantine_table = warehouse.table(QUARANTINE_TABLE)

    def publish_quarantine() -> None:
        if quarantine_table.exists():
            _replace_reasons(
                quarantine_table, _unresolved_rows(outcomes, SOURCE_RULES), SOURCE_RULES
            )
        else:
            quarantine_table.replace(_unresolved_rows(outcomes, SOURCE_RULES))

    run_concurrently(
        warehouse.spark,
        publish_quarantine,
        lambda: _release_to_staging(warehouse, raw, outcomes, restage),
    )
    return outcomes


def store_fix_outcomes(warehouse: Warehouse, raw: DataFrame) -> DataFrame | None:
    """Apply stored fixes, then write and return the outcomes, or None without a fixes table."""
    fixes_table = warehouse.table(FIXES_TABLE)
    if not fixes_table.exists():
        return None
    return warehouse.table(OUTCOMES_TABLE).replace(
        compact_partitions(apply_fixes(raw, fixes_table.read()))
    )


def staged_after_fixes(outcomes: DataFrame | None, raw: DataFrame) -> DataFrame:
    """Return the union of the export's valid rows and any released rows in ``outcomes``."""
    return (
        stage_subscriptions(raw)
        if outcomes is None
        else union_all(staged_parts_after_fixes(outcomes, raw))
    )


def staged_parts_after_fixes(
    outcomes: DataFrame, raw: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the two parts of ``staged_after_fixes``: originally valid rows and released rows."""
    return stage_subscriptions(raw), _released_rows(outcomes)


def quarantine_after_fixes(
    outcomes: DataFrame | None, failures: DataFrame, rules: Sequence[Check]
) -> DataFrame:
    """Return the failures of ``rules`` that remain after fixes. Only ``SOURCE_RULES`` get fixes."""
    if outcomes is None:
        return failures
    other_failures = failures.filter(
        ~col("quarantine_reason").isin([rule.name for rule in SOURCE_RULES])
    )
    return other_failures.unionByName(_unresolved_rows(outcomes, rules))


def refresh_quarantine(
    warehouse: Warehouse, raw: DataFrame, rules: Sequence[Check] = SOURCE_RULES
) -> DataFrame:
    """Run ``audit_rules`` and replace these rules' rows in the quarantine table, if it exists."""
    failures = audit_rules(warehouse, raw, rules)
    quarantine_table = warehouse.table(QUARANTINE_TABLE)
    if quarantine_table.exists():
        quarantined = quarantine_after_fixes(
            store_fix_outcomes(warehouse, raw), failures, rules
        )
        _replace_reasons(quarantine_table, quarantined, rules)
    return failures


def _released_rows(outcomes: DataFrame) -> DataFrame:
    return clean_subscriptions(
        outcomes.filter("outcome = 'released'").select(*STAGED_COLUMNS)
    )


def _unresolved_rows(outcomes: DataFrame, rules: Sequence[Check]) -> DataFrame:
    unresolved = outcomes.filter("outcome IN ('open', 'still_invalid')").select(
        *STAGED_COLUMNS
    )
    return build_quarantine_rows(
        unresolved,
        [*(rule for rule in rules if rule in SOURCE_RULES), _INCOMPLETE_AFTER_FIX_RULE],
    )


def _replace_reasons(
    quarantine_table: Table, quarantined: DataFrame, rules: Sequence[Check]
) -> None:
    rule_names = [(rule.name,) for rule in (*rules, _INCOMPLETE_AFTER_FIX_RULE)]
    reasons = literal_table(
        quarantine_table.spark, "quarantine_reason string", rule_names
    ).coalesce(1)
    quarantine_table.patch(quarantined, reasons.columns, vacate=reasons)


def _release_to_staging(
    warehouse: Warehouse, raw: DataFrame, outcomes: DataFrame, restage: bool
) -> None:
    """Add released rows to the staged table, by full overwrite or by upserting quarantined ids."""
    staged_table = warehouse.table(STAGED_TABLE)
    if restage or not staged_table.exists():
        staged_table.replace(staged_after_fixes(outcomes, raw))
        return
    quarantined_ids = outcomes.select(*SUBSCRIPTION_KEY).dropna().distinct()
    matching_valid_rows = lookup_join(
        stage_subscriptions(raw), quarantined_ids, SUBSCRIPTION_KEY, "left_semi"
    )
    staged_table.patch(
        matching_valid_rows.unionByName(_released_rows(outcomes)),
        SUBSCRIPTION_KEY,
        vacate=quarantined_ids,
    )
