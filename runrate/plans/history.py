"""Tables built from successive extracts: SCD Type 2 subscription history and the close ledger."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from runrate.functions.dates import is_active_on
from runrate.functions.money import to_rounded_amount
from runrate.functions.movements import change_category
from runrate.models.staging import filter_paid, stage_subscriptions
from runrate.operators.relational import union_all
from runrate.plans.extracts import (
    VALUE_COLUMNS,
    filter_extracts,
    pending_extracts,
    deduplicate_extracts,
)
from runrate.schemas import RAW_COLUMNS, RAW_SCHEMA
from runrate.sources.scratch import materialize
from runrate.sources.warehouse import Warehouse

HISTORY_TABLE = "subscription_history"
LEDGER_TABLE = "closed_month_ledger"

_HISTORY_SCHEMA = (
    f"{RAW_SCHEMA}, version_no int, valid_from date, valid_to date, is_latest boolean"
)
_LEDGER_SCHEMA = "extract_date date, account_id bigint, closed_arr double, previous_arr double, movement string"


def update_history(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Merge pending extracts, one at a time, into the SCD Type 2 subscription history.

    A version is valid from the first extract that contains it until the first that no longer does.
    """
    table = warehouse.table(HISTORY_TABLE)
    history = table.read_or_empty(_HISTORY_SCHEMA)
    for extract_date in pending_extracts(extracts, table):
        versions = _changed_versions(
            history, filter_extracts(extracts, extract_date), extract_date
        )
        if table.exists():
            table.patch(
                versions, ["subscription_id", "version_no"], extract_date.isoformat()
            )
        else:
            table.replace(versions, extract_date.isoformat())
        history = table.read()
    return history.select(*RAW_COLUMNS, "version_no", "valid_from", "valid_to")


def close_months(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Append each pending extract's ARR per account, as of its extract date, to the ledger.

    Each extract is compared with the ledger rather than with earlier extracts, so later
    corrections to those extracts have no effect.
    """
    ledger = warehouse.table(LEDGER_TABLE)
    last_close_date = max(map(date.fromisoformat, ledger.labels()), default=None)
    if pending_dates := pending_extracts(extracts, ledger):
        closing_arr = materialize(
            _closing_arr(filter_extracts(extracts, *pending_dates)), ["extract_date"]
        )
        for previous_date, close_date in pairwise([last_close_date, *pending_dates]):
            existing_entries = ledger.read_or_empty(_LEDGER_SCHEMA)
            entries = _ledger_entries(
                filter_extracts(closing_arr, close_date),
                existing_entries,
                previous_date,
            )
            ledger.append(
                entries.select(lit(close_date).alias("extract_date"), "*"),
                close_date.isoformat(),
            )
    return ledger.read_or_empty(_LEDGER_SCHEMA)


def _changed_versions(
    history: DataFrame, extract: DataFrame, extract_date: date
) -> DataFrame:
    """Return the versions an extract expires or inserts, comparing only each id's latest one."""
    latest = history.filter("is_latest").withColumn("known", struct(*VALUE_COLUMNS))
    joined = latest.join(deduplicate_extracts(extract), "subscription_id", "full")
    changed = joined.filter("NOT if(valid_to IS NULL, known, NULL) <=> content")
    versions = changed.withColumn("today", lit(extract_date)).selectExpr(
        "subscription_id",
        """stack(2,
            known, version_no, valid_from, coalesce(valid_to, today), content IS NULL,
            content, coalesce(version_no, 0) + 1, today, NULL, true
        ) AS (content, version_no, valid_from, valid_to, is_latest)""",
    )
    return (
        versions.filter("content IS NOT NULL").select("*", "content.*").drop("content")
    )


def _closing_arr(extracts: DataFrame) -> DataFrame:
    """Return each paying account's ``arr`` as of each extract date."""
    active = filter_paid(stage_subscriptions(extracts)).filter(
        is_active_on(col("extract_date"))
    )
    return active.groupBy("extract_date", "account_id").agg(
        to_rounded_amount("arr_usd").sum().alias("arr")
    )


def _ledger_entries(
    closing_arr: DataFrame, ledger: DataFrame, last_close_date: date | None
) -> DataFrame:
    """Compare each account's closing ARR with the previous close and classify the movement.

    An existing ``opening`` or ``new`` entry is enough to show that an account isn't new.
    """
    in_last_close = col("extract_date") == lit(last_close_date)
    prior_entries = ledger.filter(
        in_last_close | col("movement").isin("opening", "new")
    )
    last_arr = when(in_last_close, col("closed_arr")).alias("last_arr")
    amounts = union_all(
        [
            closing_arr.select("account_id", "arr"),
            prior_entries.select("account_id", "movement", last_arr),
        ]
    )
    accounts = (
        amounts.groupBy("account_id")
        .agg(
            F.max("arr").alias("arr"),
            F.max("last_arr").alias("previous_arr"),
            count("movement").alias("earlier_entries"),
        )
        .filter("arr > 0 OR previous_arr > 0")
        .fillna(0, ["arr", "previous_arr"])
        .withColumn("arr_change", expr("arr - previous_arr"))
    )
    movement = (
        change_category(expr("earlier_entries = 0"))
        if last_close_date
        else lit("opening")
    )
    return accounts.select(
        "account_id",
        col("arr").alias("closed_arr"),
        "previous_arr",
        movement.alias("movement"),
    )
