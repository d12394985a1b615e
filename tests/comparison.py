"""Helpers for comparing Spark results with DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from runrate import plain_sql
from runrate.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query with the library's common relations in scope and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(plain_sql.with_common_relations(query)).fetchall()


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, allow_empty: bool = False
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB result.

    Doubles are compared with a tolerance because summation order can differ.
    """
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert len(expected) or allow_empty, "the data gives the query nothing to find"
    assert_same_table(result_df.toArrow(), expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-12,
                equal_nan=True,
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first: "
            f"{actual.take(mismatches[:1]).to_pylist()} != {expected.take(mismatches[:1]).to_pylist()}"
        )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones and sort the rows.

    The low-order digits of doubles can differ between engines, so they are only a tiebreaker.
    """
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    exact_cols = [column for column in columns if not pa.types.is_floating(column.type)]
    float_cols = [column for column in columns if pa.types.is_floating(column.type)]
    sort_keys = [
        *exact_cols,
        *(column.cast(pa.float32()) for column in float_cols),
        *float_cols,
    ]
    names = [str(position) for position in range(len(sort_keys))]
    order = pc.sort_indices(
        pa.table(sort_keys, names), [(name, "ascending") for name in names]
    )
    return pa.table(columns, table.column_names).take(order)
