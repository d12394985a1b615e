"""Ingest delivered CSV lines, rejecting either whole files (strict) or single lines (lenient)."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from runrate.models.staging import RAW_TABLE
from runrate.operators.actions import cached, compact_partitions
from runrate.operators.relational import lookup_join
from runrate.sources.deliveries import select_malformed, parse_lines, select_well_formed
from runrate.sources.warehouse import Warehouse

REFUSED_FILES_TABLE = "refused_files"
REJECTED_LINES_TABLE = "rejected_lines"


class LoadResult(NamedTuple):
    """The stored raw table after a load, and the stored report of rejected files or lines."""

    accepted: DataFrame
    turned_away: DataFrame


def load_whole_files(warehouse: Warehouse, lines: DataFrame) -> LoadResult:
    """Overwrite the raw table with the rows from files that have no malformed lines.

    The report lists each rejected file with its malformed line count and first malformed line.
    """
    with cached(parse_lines(lines)) as parsed:
        errors_by_file = (
            select_malformed(parsed)
            .groupBy("file_name")
            .agg(
                count("*").alias("malformed_lines"),
                F.min("line_no").alias("first_line_no"),
                min_by("reason", "line_no").alias("first_reason"),
            )
        )
        rejected_files = warehouse.table(REFUSED_FILES_TABLE).replace(errors_by_file)
        accepted = lookup_join(
            select_well_formed(parsed), rejected_files, ["file_name"], "left_anti"
        )
        return LoadResult(
            warehouse.table(RAW_TABLE).replace(accepted.drop("line_no")), rejected_files
        )


def load_good_lines(warehouse: Warehouse, lines: DataFrame) -> LoadResult:
    """Overwrite the raw table with all well-formed lines, and report the malformed ones."""
    with cached(parse_lines(lines)) as parsed:
        rejected = warehouse.table(REJECTED_LINES_TABLE).replace(
            compact_partitions(select_malformed(parsed))
        )
        accepted = select_well_formed(parsed).drop("line_no")
        return LoadResult(warehouse.table(RAW_TABLE).replace(accepted), rejected)
