"""Base classes for streaming jobs, providing checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from runrate.models.staging import with_staged_names
from runrate.operators.actions import run_concurrently
from runrate.operators.locators import (
    build_pruning_filter,
    build_since_filter,
    with_locators,
    drop_locators,
)
from runrate.sources import filesystem
from runrate.sources.scratch import short_lived_scratch
from runrate.sources.tables import literal_table
from runrate.sources.warehouse import Table, Warehouse


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in the warehouse under ``name``.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID. Every write is
    labelled with that ID, so writes that were already committed are skipped. The checkpoint and
    tables must therefore stay in sync: to rerun a job from scratch, use a new directory.
    """

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.checkpoint = f"{warehouse.root}/{self.name}/checkpoint"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Reduce the stream to the rows and columns that the job needs."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of its last micro-batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or using ``availableNow`` if unset."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.warehouse.spark):
                self.process(batch, f"batch-{batch_id}")

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        spark = self.warehouse.spark
        self.start(stream).awaitTermination()
        if not filesystem.matching_paths(spark, f"{self.checkpoint}/commits/*"):
            # No data has arrived yet. Process an empty batch to initialize the table schemas.
            self.process(literal_table(spark, self.transform(stream).schema), "empty")
        return self.result()

    def table(self, name: str) -> Table:
        """Return the table ``name`` in this job's directory."""
        return self.warehouse.table(f"{self.name}/{name}")

    def append_each(self, outputs: Mapping[str, DataFrame], label: str) -> None:
        """Append to several of the job's tables concurrently."""
        appends = (
            partial(self.table(name).append, df, label) for name, df in outputs.items()
        )
        run_concurrently(self.warehouse.spark, *appends)


class ChangeJob(StreamJob):
    """A change log job that deduplicates its input so each change is processed exactly once.

    Processed changes are stored in the ``seen`` table with locators on the ``located_by`` columns,
    so each batch scans only the relevant part of the history.
    """

    located_by: tuple[str, ...] = ("changed_at",)

    @abstractmethod
    def select(self, changes: DataFrame) -> DataFrame:
        """Filter and project using staging column names; keep ``change_id`` and ``changed_at``."""

    @abstractmethod
    def update(self, new_changes: DataFrame, label: str) -> None:
        """Apply changes not seen in earlier batches. They are already stored in ``seen``."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return self.select(with_staged_names(stream))

    def process(self, batch: DataFrame, label: str) -> None:
        seen = self.table("seen")
        new_changes = batch.distinct()
        if seen.exists():
            # A redelivered change is an exact duplicate, so the original has the same locators.
            candidates = seen.read().filter(
                build_pruning_filter(batch, *self.located_by)
            )
            new_changes = new_changes.join(candidates, "change_id", "left_anti")
        written = seen.append(
            with_locators(new_changes.select(*batch.columns), *self.located_by), label
        )
        self.update(drop_locators(written), label)

    def seen_since(self, timestamp: Column) -> DataFrame:
        """Read changes made at or after a literal ``timestamp``. The scan skips older ones."""
        return (
            self.table("seen")
            .read()
            .filter(build_since_filter("changed_at", timestamp))
        )


def min_timestamp_literal(
    df: DataFrame, timestamp_col: Column | str = "changed_at"
) -> Column:
    """Return the minimum timestamp as a literal, which is null if ``df`` is empty."""
    (micros,) = df.select(unix_micros(F.min(timestamp_col))).first()
    return timestamp_micros(lit(micros).cast("bigint"))
