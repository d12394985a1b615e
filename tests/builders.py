"""Test helpers for building input rows and collecting results. All test data is synthetic."""

import itertools
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from runrate.models.staging import stage_subscriptions
from runrate.schemas import RAW_COLUMNS, TABLE_SCHEMAS

HEADER = ",".join(RAW_COLUMNS)
BASE_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = itertools.count(1)


def day(text: str | None) -> date | None:
    """Parse a date such as ``2024-03-15``, or ``2024-03`` as the first of the month."""
    return text and date.fromisoformat(text if len(text) > 7 else f"{text}-01")


def subscription(account_id, start, end, arr, **overrides) -> dict:
    """Build a raw row. ``overrides`` keys are column names without the ``subscription_`` prefix."""
    values = {
        "id": f"s{next(_id_counter)}",
        "quantity": 1,
        "deal_close_date": day(start),
        "product_line": "Desktop",
        "status": "active",
        "start_date": day(start),
        "end_date": day(end),
        "arr_usd": arr,
        **overrides,
    }
    return {
        "account_id": account_id,
        **{f"subscription_{k}": v for k, v in values.items()},
    }


def change(
    change_id: int, op: str, offset_hours: float, row: dict, delay_hours: float = 0
) -> dict:
    """Build a change record with an event time ``offset_hours`` after ``BASE_TIME``."""
    changed_at = BASE_TIME + timedelta(hours=offset_hours)
    received_at = changed_at + timedelta(hours=delay_hours)
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": changed_at,
        "received_at": received_at,
        **row,
    }


def extract(extract_date: str, *rows: dict) -> list[dict]:
    return [{"extract_date": day(extract_date), **row} for row in rows]


def csv_file(name: str, *lines: str) -> list[dict]:
    """Build the numbered line records of a CSV file, prepending the header."""
    return [
        {
            "line_id": next(_id_counter),
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate([HEADER, *lines], start=1)
    ]


def csv_text(rows: Iterable[dict]) -> str:
    """Serialize raw rows as CSV text with a header."""
    lines = (
        ",".join("" if r[c] is None else str(r[c]) for c in RAW_COLUMNS) for r in rows
    )
    return "\n".join([HEADER, *lines, ""])


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow(name, rows))


def raw(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "raw_subscriptions", rows)


def staged(spark: SparkSession, *rows: dict) -> DataFrame:
    return stage_subscriptions(raw(spark, *rows))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table in ``data_dir``."""
    for name, rows in tables.items():
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow(name, rows), path / f"part-{next(_id_counter):06d}.parquet"
        )
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as tuples in row order, with dates as ISO strings."""
    rows = df.select(*columns or "*").collect()
    return [tuple(v.isoformat() if type(v) is date else v for v in row) for row in rows]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Like ``collect_rows``, but sorted with nulls first."""
    return sorted(
        collect_rows(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted(df, column)]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _to_arrow(name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)
