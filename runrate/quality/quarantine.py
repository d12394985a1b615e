"""Quarantine for raw rows that violate a source rule, stored for the ingestion team to fix.

Source rules only warn. To add one, include another ``source_rule`` in the list passed to a run.
"""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, expr, lit, when

from runrate.functions.dates import date_month
from runrate.functions.money import to_precise_amount
from runrate.functions.validity import (
    CLOSED_LATE,
    INVERTED_DATES,
    NEGATIVE_ARR,
    should_quarantine,
    is_paid,
)
from runrate.models.calendar import with_month_spans
from runrate.models.staging import with_staged_names
from runrate.operators.actions import run_concurrently, compact_partitions
from runrate.operators.intervals import period_totals, spans_to_steps
from runrate.operators.relational import union_all
from runrate.quality.checks import WARN, Check, RowCheck, failing_rows
from runrate.schemas import ACCOUNT_KEY, RAW_COLUMNS, STAGED_FROM_RAW, STAGED_SCHEMA
from runrate.sources.scratch import materialize
from runrate.sources.tables import literal_table
from runrate.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "stg_subscriptions_quarantine"
QUARANTINE_SCHEMA = f"quarantine_reason string, {STAGED_SCHEMA}"


def source_rule(name: str, fails_when: str) -> RowCheck:
    """Create a warn-level rule for raw rows. ``fails_when`` is SQL over the staged column names."""
    return RowCheck(name=name, kind="source_rule", severity=WARN, fails_when=fails_when)


DATE_RULE = source_rule("assert_valid_subscription_dates", INVERTED_DATES)
ARR_RULE = source_rule("assert_no_negative_arr", NEGATIVE_ARR)
LATE_CLOSE_RULE = source_rule("assert_deal_close_before_start", CLOSED_LATE)

# Deals often close after their start date, so the late-close rule is opt-in.
SOURCE_RULES = (DATE_RULE, ARR_RULE)
ALL_RULES = (*SOURCE_RULES, LATE_CLOSE_RULE)


def build_quarantine_rows(
    df: DataFrame, rules: Sequence[Check] = SOURCE_RULES
) -> DataFrame:
    """Return each failing row once per violated rule, with the rule name as ``quarantine_reason``.

    ``df`` must use the staged column names.
    """
    return failing_rows(df, rules).withColumnRenamed("check_name", "quarantine_reason")


def fetch_rule_violations(
    raw: DataFrame, rules: Sequence[Check] = SOURCE_RULES
) -> DataFrame:
    """Fetch the raw rows needed to audit ``rules`` and apply fixes, in a single scan.

    Returns all rows if any rule has no row-level predicate.
    """
    raw = raw.select(*RAW_COLUMNS)
    predicates = [rule.offends() for rule in rules]
    if any(predicate is None for predicate in predicates):
        return raw
    violations = with_staged_names(raw).filter(
        reduce(or_, predicates, should_quarantine())
    )
    return materialize(
        compact_partitions(violations.withColumnsRenamed(STAGED_FROM_RAW))
    )


def audit_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table that stores the failing rows of a rule or of a model's checks."""
    return warehouse.table(f"audit/{name}")


def audit_rules(
    warehouse: Warehouse, raw: DataFrame, rules: Sequence[Check] = SOURCE_RULES
) -> DataFrame:
    """Overwrite each rule's audit table with the raw rows that violate it, and return them all."""
    df = with_staged_names(raw)

    def audit_rule(rule: Check) -> None:
        table = audit_table(warehouse, rule.name)
        if not table.replace(compact_partitions(rule.failures(df))).isEmpty():
            log.warning("rows break the rule %s; see %s", rule.name, table.path)

    run_concurrently(warehouse.spark, *(partial(audit_rule, rule) for rule in rules))
    return combine_audits(warehouse, rules)


def combine_audits(
    warehouse: Warehouse, rules: Sequence[Check] = ALL_RULES
) -> DataFrame:
    """Union the existing audit tables for ``rules``. A row appears once per violated rule."""
    audits = [
        table.read().select(lit(rule.name).alias("quarantine_reason"), "*")
        for rule in rules
        if (table := audit_table(warehouse, rule.name)).exists()
    ]
    return (
        union_all(audits)
        if audits
        else literal_table(warehouse.spark, QUARANTINE_SCHEMA)
    )


def has_quarantine(warehouse: Warehouse) -> bool:
    """Return whether the quarantine table or any source rule's audit table exists."""
    audits = (audit_table(warehouse, rule.name) for rule in ALL_RULES)
    return any(table.exists() for table in (warehouse.table(QUARANTINE_TABLE), *audits))


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Read the quarantine from the last build or remediation, falling back to the audit tables."""
    table = warehouse.table(QUARANTINE_TABLE)
    return table.read() if table.exists() else combine_audits(warehouse)


def quarantined_arr_by_month(raw: DataFrame) -> DataFrame:
    """Return the monthly ARR that rows with inverted dates would add if the dates were swapped.

    ``accounts_at_zero`` counts accounts that appear inactive because no other row covers the month.
    """
    is_quarantined = col("is_hidden")
    start = col("start_date")
    end = col("end_date")
    corrected = (
        with_staged_names(raw)
        .filter("account_id IS NOT NULL")
        .withColumn("is_hidden", expr(INVERTED_DATES))
        .withColumns(
            {
                "start_date": when(is_quarantined, end).otherwise(start),
                "end_date": when(is_quarantined, start).otherwise(end),
            }
        )
    )
    account_steps = spans_to_steps(
        with_month_spans(corrected.filter(is_paid())),
        ACCOUNT_KEY,
        hidden=is_quarantined,
        visible=~is_quarantined,
        arr=to_precise_amount(when(is_quarantined, col("arr_usd"))),
    )
    monthly_totals = period_totals(
        account_steps.filter("hidden > 0"),
        [],
        hidden_rows=col("hidden"),
        hidden_arr=to_precise_amount("arr"),
        accounts=lit(1),
        accounts_at_zero=col("visible") == 0,
    )
    return monthly_totals.filter("accounts > 0").select(
        date_month(), "hidden_rows", "hidden_arr", "accounts", "accounts_at_zero"
    )


def quarantine_aging(
    extracts: DataFrame, rules: Sequence[Check] = SOURCE_RULES
) -> DataFrame:
    """Report, per id and violated rule, when it first failed and whether it still fails.

    The state as of the latest extract is ``open``, ``repaired``, or ``gone`` if the id is absent.
    """
    latest_date = extracts.select(F.max("extract_date")).scalar()
    df = with_staged_names(extracts).filter("subscription_id IS NOT NULL")
    violations = (
        build_quarantine_rows(df, rules)
        .groupBy("subscription_id", "quarantine_reason")
        .agg(
            F.min("extract_date").alias("first_failed"),
            F.max("extract_date").alias("last_failed"),
            count_distinct("extract_date").cast("int").alias("extracts_failed"),
        )
    )
    current_ids = (
        df.filter(col("extract_date") == latest_date)
        .select("subscription_id", lit(True).alias("is_present"))
        .distinct()
    )
    is_open = col("last_failed") == latest_date
    state = when(is_open, "open").when(col("is_present"), "repaired").otherwise("gone")
    return violations.join(current_ids, "subscription_id", "left").select(
        *violations.columns,
        state.alias("state"),
        when(is_open, datediff("last_failed", "first_failed")).alias("age_days"),
    )
