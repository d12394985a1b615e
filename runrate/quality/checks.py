"""Declarative data quality checks. Each returns its failing rows and passes if there are none.

Conditions are SQL strings, so suites can be declared as constants or read from configuration.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from runrate.functions.dates import month_number
from runrate.operators.actions import compact_partitions
from runrate.operators.relational import filter_by_hash, union_all
from runrate.sources.scratch import materialize
from runrate.sources.tables import literal_table

PASS, WARN, ERROR = "pass", "warn", "error"


class ChecksFailed(Exception):
    """Raised when at least one error-level check has failing rows."""


@dataclass(frozen=True, kw_only=True)
class Check(ABC):
    """Base class for checks on a table. A failed ``error`` check should block a release."""

    name: str
    kind: str
    severity: str = ERROR

    def __post_init__(self) -> None:
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"severity is {WARN!r} or {ERROR!r}, not {self.severity!r}"
            )

    @abstractmethod
    def failures(self, df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Return the failing rows, checking each group of ``scope`` values independently."""

    def offends(self) -> Column | None:
        """Return the row-level violation predicate, or None if the check depends on other rows."""
        return None


@dataclass(frozen=True, kw_only=True)
class RowCheck(Check):
    """Fails for every row that meets the condition ``fails_when``."""

    fails_when: str

    def failures(self, df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        return df.filter(self.offends())

    def offends(self) -> Column:
        return expr(self.fails_when)


@dataclass(frozen=True, kw_only=True)
class AcceptedValues(Check):
    """Fails once per non-null value of ``column`` not in ``values``, with its ``n_records``."""

    column: str
    values: tuple[str, ...]

    def failures(self, df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        invalid_rows = df.filter(self.offends())
        return invalid_rows.groupBy(*scope, self.column).agg(
            count("*").alias("n_records")
        )

    def offends(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True, kw_only=True)
class Unique(Check):
    """Fails once per duplicate combination of ``columns``, with its ``n_records``."""

    columns: tuple[str, ...]
    ignore_nulls: bool = False

    def failures(self, df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        if self.ignore_nulls:
            df = df.dropna(subset=self.columns)
        counts = df.groupBy(*scope, *self.columns).agg(count("*").alias("n_records"))
        return counts.filter("n_records > 1")


class UniquePerMonth(Unique):
    """``Unique`` on a key and a month start date, optimized for long time series.

    A first pass aggregates up to 64 months per key into one narrow row: a count and a bitmask of
    months. Only keys with more rows than set bits are then counted by month.
    """

    def failures(
        self,
        df: DataFrame,
        scope: Sequence[str] = (),
        suspects: DataFrame | None = None,
    ) -> DataFrame:
        """Return the duplicate months. Pass precomputed ``suspects`` to skip the first pass."""
        key_cols = [*scope, *self.columns[:-1]]
        suspects = self.suspects(df, scope) if suspects is None else suspects
        return super().failures(filter_by_hash(df, key_cols, suspects), scope)

    def suspects(
        self, df: DataFrame, scope: Sequence[str] = (), also: Column | None = None
    ) -> DataFrame:
        """Return the ``hash`` of each key with a duplicate month or a row that matches ``also``.

        ``repeats`` flags the former. All other keys are grouped under a null hash, so ``n_rows``
        sums to the table's row count.
        """
        *key_cols, month_col = *scope, *self.columns
        has_duplicates = expr("count(*) > bit_count(bit_or(1L << (month_no & 63)))")
        is_suspect = has_duplicates if also is None else has_duplicates | bool_or(also)
        return materialize(
            df.withColumn("month_no", month_number(month_col))
            .groupBy(xxhash64(*key_cols).alias("hash"), shiftright("month_no", 6))
            .agg(
                is_suspect.alias("is_suspect"),
                has_duplicates.alias("repeats"),
                count("*").alias("n_rows"),
            )
            .groupBy(when(col("is_suspect"), col("hash")).alias("hash"))
            .agg(bool_or("repeats").alias("repeats"), F.sum("n_rows").alias("n_rows"))
        )


class ScreeningResult(NamedTuple):
    """A table's row count, if computed, and its failures in the ``failing_rows`` format."""

    rows_checked: int | None
    failures: DataFrame


def not_null(column: str, severity: str = ERROR) -> RowCheck:
    """Check that ``column`` has no nulls."""
    name = f"not_null_{column}"
    fails_when = f"{column} IS NULL"
    return RowCheck(
        name=name, kind="not_null", severity=severity, fails_when=fails_when
    )


def non_negative(column: str, severity: str = ERROR) -> RowCheck:
    """Check that ``column`` has no negative values."""
    name = f"non_negative_{column}"
    fails_when = f"{column} < 0"
    return RowCheck(
        name=name, kind="non_negative", severity=severity, fails_when=fails_when
    )


def expression_is_true(name: str, condition: str, severity: str = ERROR) -> RowCheck:
    """Check that the SQL ``condition`` is never false; a null result passes."""
    fails_when = f"NOT ({condition})"
    return RowCheck(
        name=name, kind="expression", severity=severity, fails_when=fails_when
    )


def accepted_values(
    column: str, values: Iterable[str], severity: str = ERROR
) -> AcceptedValues:
    """Check that every non-null value of ``column`` exactly matches one of ``values``."""
    return AcceptedValues(
        name=f"accepted_values_{column}",
        kind="accepted_values",
        severity=severity,
        column=column,
        values=tuple(values),
    )


def unique(column: str, severity: str = ERROR) -> Unique:
    """Check that the non-null values of ``column`` are unique."""
    name = f"unique_{column}"
    return Unique(
        name=name,
        kind="unique",
        severity=severity,
        columns=(column,),
        ignore_nulls=True,
    )


def unique_combination(*columns: str, severity: str = ERROR) -> Unique:
    """Check that each combination of ``columns`` is unique, treating nulls as equal."""
    name = f"unique_{'_'.join(columns)}"
    return Unique(name=name, kind="unique", severity=severity, columns=columns)


def unique_per_month(
    column: str, month_col: str = "date_month", severity: str = ERROR
) -> Unique:
    """Check that ``column`` is unique within each month, treating nulls as equal."""
    name = f"unique_{column}_{month_col}"
    return UniquePerMonth(
        name=name, kind="unique", severity=severity, columns=(column, month_col)
    )


def failing_rows(
    df: DataFrame, checks: Sequence[Check], scope: Sequence[str] = ()
) -> DataFrame:
    """Return all failures, tagged with their ``check_name``. Row-level checks share one scan."""
    failures = []
    if row_checks := [check for check in checks if isinstance(check, RowCheck)]:
        failed = df.filter(" OR ".join(f"({check.fails_when})" for check in row_checks))
        names = array(
            *(when(expr(check.fails_when), check.name) for check in row_checks)
        )
        failures.append(
            failed.select(explode(array_compact(names)).alias("check_name"), "*")
        )
    for check in checks:
        if not isinstance(check, RowCheck):
            failures.append(_with_check_name(check, check.failures(df, scope)))
    return union_all(failures)


def screen_table(
    df: DataFrame, checks: Sequence[Check], count_rows: bool = True
) -> ScreeningResult:
    """Like ``failing_rows``, but optimized for a table that is expensive to scan and rarely fails.

    A first pass counts the rows and detects suspect ones. If there are any, they are materialized
    once for all checks. With ``count_rows=False`` the first pass is skipped, unless a
    ``UniquePerMonth`` check needs it. Any other ``Unique`` check needs its own pass.
    """
    predicates = {
        check: predicate
        for check in checks
        if (predicate := check.offends()) is not None
    }
    has_violation = reduce(or_, predicates.values(), lit(False))
    row_count = None
    n_suspects = None
    suspect_rows = df.filter(has_violation)
    if monthly_check := next(
        (check for check in checks if isinstance(check, UniquePerMonth)), None
    ):
        suspects = monthly_check.suspects(df, also=has_violation)
        counts = zeroifnull(F.sum("n_rows")), count("hash"), count_if("repeats")
        row_count, n_suspects, n_duplicate_keys = suspects.select(*counts).first()
        suspect_rows = filter_by_hash(df, monthly_check.columns[:-1], suspects)
        if n_duplicate_keys < n_suspects:
            suspects = materialize(suspects.filter("repeats"))
    elif count_rows:
        row_count, n_suspects = df.select(count("*"), count_if(has_violation)).first()
    suspect_rows = (
        df.limit(0)
        if n_suspects == 0
        else materialize(compact_partitions(suspect_rows))
    )

    failures = []
    if predicates:
        failures.append(
            failing_rows(
                suspect_rows, [check for check in checks if check in predicates]
            )
        )
    if monthly_check:
        failures.append(
            _with_check_name(
                monthly_check, monthly_check.failures(suspect_rows, suspects=suspects)
            )
        )
    if other_checks := [
        check
        for check in checks
        if check not in predicates and check is not monthly_check
    ]:
        failures.append(failing_rows(df, other_checks))
    return ScreeningResult(row_count, union_all(failures))


def check_results(
    failures: DataFrame, suites: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one row per check with its failure count and status: ``pass`` or its severity.

    ``suites`` maps model names to checks. Each failure has a ``model_name`` and a ``check_name``.
    """
    all_checks = literal_table(
        failures.sparkSession,
        "model_name string, check_name string, check_kind string, severity string",
        (
            (model, c.name, c.kind, c.severity)
            for model, checks in suites.items()
            for c in checks
        ),
    )
    join_keys = ["model_name", "check_name"]
    counts = failures.groupBy(*join_keys).agg(count("*").alias("failures"))
    status = when(col("failures") > 0, col("severity")).otherwise(PASS)
    return (
        all_checks.join(counts, join_keys, "left")
        .fillna({"failures": 0})
        .withColumn("status", status)
    )


def raise_on_errors(results: DataFrame) -> None:
    """Raise ``ChecksFailed`` if any of the results has the status ``error``; warnings pass."""
    failed = results.filter(col("status") == ERROR).collect()
    if failed:
        messages = (
            f"{row.model_name}.{row.check_name} ({row.failures})" for row in failed
        )
        raise ChecksFailed(f"failed checks: {', '.join(sorted(messages))}")


def _with_check_name(check: Check, failures: DataFrame) -> DataFrame:
    return failures.select(lit(check.name).alias("check_name"), "*")
