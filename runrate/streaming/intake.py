"""Streaming jobs that validate incoming rows and route them to output tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from runrate.functions.validity import row_destination
from runrate.models.staging import clean_subscriptions, with_staged_names
from runrate.operators.actions import cached, compact_partitions
from runrate.operators.relational import union_all
from runrate.quality.quarantine import build_quarantine_rows
from runrate.sources import deliveries
from runrate.streaming.job import ChangeJob, StreamJob

# Maps each output table to its per-file line count column.
_LINE_COUNTS = {
    "rejects": "malformed_lines",
    "staged": "clean_rows",
    "quarantine": "quarantined_rows",
    "unaccounted": "unaccounted_rows",
}


def split_by_validity(df: DataFrame) -> dict[str, DataFrame]:
    """Split rows with staging column names by output; quarantine gets one row per failed rule."""
    return {
        "staged": clean_subscriptions(df),
        "quarantine": compact_partitions(build_quarantine_rows(df)),
        "unaccounted": compact_partitions(
            df.filter(row_destination() == "unaccounted")
        ),
    }


class ChangeRouting(ChangeJob):
    """Appends every insert and update to ``staged``, ``quarantine`` or ``unaccounted``."""

    name = "change_routing"

    def select(self, changes: DataFrame) -> DataFrame:
        return changes.filter("op != 'delete'")

    def update(self, new_changes: DataFrame, label: str) -> None:
        self.append_each(split_by_validity(new_changes), label)

    def result(self) -> DataFrame:
        routes = {
            "staged": lit("clean"),
            "quarantine": col("quarantine_reason"),
            "unaccounted": lit("unaccounted"),
        }
        routed = union_all(
            self.table(name).read().withColumn("route", route)
            for name, route in routes.items()
        )
        return routed.select(
            "change_id", "route", "subscription_id", "account_id", "arr_usd"
        )


class CsvIngest(StreamJob):
    """Parses numbered CSV lines and appends each to the appropriate output table.

    Malformed lines go to ``rejects``. The result has line counts per file and destination.
    """

    name = "csv_ingest"

    def process(self, batch: DataFrame, label: str) -> None:
        with cached(deliveries.parse_lines(batch)) as parsed:
            self.table("files").append(_line_counts(batch, parsed), label)
            outputs = split_by_validity(
                with_staged_names(deliveries.select_well_formed(parsed))
            )
            outputs["rejects"] = compact_partitions(deliveries.select_malformed(parsed))
            self.append_each(outputs, label)

    def result(self) -> DataFrame:
        by_file = self.table("files").read().groupBy("file_name")
        return by_file.agg(
            *(F.sum(column).alias(column) for column in _LINE_COUNTS.values())
        )


class CsvFolderIngest(CsvIngest):
    """``CsvIngest`` for files read from a landing directory by ``deliveries.stream_lines``.

    Here ``line_id`` is only unique within a batch; file name and line number identify a line.
    """

    name = "csv_folder_ingest"

    def process(self, batch: DataFrame, label: str) -> None:
        with cached(deliveries.with_line_ids(batch)) as lines:
            super().process(deliveries.number_lines(lines), label)


def _line_counts(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count parsed lines per file and destination. The union with ``lines`` keeps empty files."""
    output = when(isnull("reason"), row_destination()).otherwise("rejects")
    routed = with_staged_names(parsed).select("file_name", output.alias("output"))
    counts = (
        count_if(col("output") == table).alias(column)
        for table, column in _LINE_COUNTS.items()
    )
    return (
        union_all([routed, lines.select("file_name")]).groupBy("file_name").agg(*counts)
    )
