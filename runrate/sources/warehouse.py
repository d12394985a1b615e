"""Output tables stored as plain Parquet directories, with atomic and idempotent writes.

Every write goes to a new numbered directory and is committed only once Spark has written its
``_SUCCESS`` marker. Readers therefore never see a partial write, a failed job leaves the table
unchanged, and no files are overwritten or deleted::

    fct_monthly_arr/
        000000001_full_export_5d1c09e2/       a full snapshot of the table
        000000002_patch_batch-0_a7f3b810/     the accounts recomputed in one batch

A write may have a *label*, such as a batch ID or an extract date. The label is an idempotency key,
so retrying a step is a no-op. Replacing a table without a label resets its history.

A table supports one writer at a time, using either appends or patches (upserts) on a fixed key.
"""

import logging
import posixpath
import re
import uuid
from collections.abc import Callable, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when
from pyspark.sql.types import StructType

from runrate.operators.locators import (
    located_columns,
    build_pruning_filter,
    sort_by_locators,
    with_locators,
)
from runrate.operators.relational import lookup_join, split_by_bloom_filter, union_all
from runrate.sources import filesystem
from runrate.sources.scratch import scratch_folder
from runrate.sources.tables import literal_table

log = logging.getLogger(__name__)

# Number of appends or patches between periodic compaction checks.
COMPACTION_INTERVAL = 16

# Exceeding either limit triggers compaction. The byte limit applies per ``BASE_UNIT_BYTES`` of the
# base snapshot; otherwise the total rewrite cost would be quadratic in the table size.
MAX_PATCHES = 64
MAX_PATCH_BYTES = 64 * 2**20
BASE_UNIT_BYTES = 64 * 2**20

# Tables with locators use small Parquet pages, since a page is the smallest unit a scan can skip.
_LOCATED_PAGE_ROWS = 500

_FULL, _APPEND, _PATCH = "full", "append", "patch"
_SUCCESS_MARKER_GLOB = "*_*_*_*/_SUCCESS"


class _Write(NamedTuple):
    number: int
    kind: str
    label: str
    folder: str

    @classmethod
    def from_marker(cls, marker: str) -> "_Write":
        folder = posixpath.dirname(marker)
        version, kind, label, _attempt = posixpath.basename(folder).split("_")
        return cls(int(version), kind, label, folder)


class Table:
    """A handle to a stored table, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._finished: list[_Write] = []
        self._schemas: dict[str, StructType] = {}
        self._size_of = cache(partial(filesystem.size_in_bytes, spark))

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._writes())

    def labels(self) -> list[str]:
        """Return the distinct labels of the committed writes, oldest first."""
        return list(
            dict.fromkeys(write.label for write in self._writes() if write.label)
        )

    def last_label(self) -> str | None:
        """Return the most recently committed label, if any."""
        return next(reversed(self.labels()), None)

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Replace the table's contents with ``rows`` and return the written rows."""
        return self._write(_FULL, rows, label)

    def append(self, rows: DataFrame, label: str) -> DataFrame:
        """Append ``rows`` to the table and return the written rows."""
        return self._write(_APPEND, rows, label)

    def patch(
        self,
        rows: DataFrame,
        key: Sequence[str],
        label: str = "",
        vacate: DataFrame | None = None,
        all_vacated: bool = False,
    ) -> DataFrame:
        """Upsert ``rows``, replacing all stored rows whose ``key`` is in ``rows`` or ``vacate``.

        Only the new rows and tombstones for ``vacate`` are written, and the new rows are returned.
        Superseded rows are filtered out at read time (merge-on-read). Set ``all_vacated`` only if
        ``vacate`` contains every key in ``rows``. Readers then get the patched keys from the
        tombstones instead of scanning the rows a second time.
        """
        entries = [
            rows.select("*", lit(True).alias("_present", metadata={"key": list(key)}))
        ]
        if vacate is not None:
            if all_vacated:
                entries[0] = entries[0].withColumn("_key_listed", lit(True))
            keys = with_locators(
                vacate.select(*key), *set(key) & set(located_columns(rows))
            )
            entries.append(keys.withColumn("_present", lit(False)))
        written = self._write(_PATCH, union_all(entries), label)
        return written.filter("_present").drop("_present", "_key_listed", "_write_no")

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        current_writes = self._current_writes()
        if all(write.kind != _PATCH for write in current_writes):
            return self._scan(current_writes)
        return self._compare(current_writes, later=[]).drop("delta")

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return self.read() if self.exists() else literal_table(self.spark, schema)

    def read_with_superseded(self) -> DataFrame:
        """Read the current rows plus some superseded ones. Unlike ``read``, this never joins."""
        return self._entries(self._current_writes()).drop("_write_no")

    def compare_with(self, label: str, changed_only: bool = False) -> DataFrame:
        """Diff a patched table's snapshot as of ``label`` against its current rows.

        ``delta`` is -1 for removed rows, 1 for added rows and 0 for unchanged rows.
        ``changed_only`` drops unchanged rows and avoids shuffling most of them. After a small
        patch, the scan also skips most of them if the key has a locator.
        """
        writes = self._writes()
        # The label's last write is its compaction, if it had one. Earlier files may have expired.
        position = max(i for i, write in enumerate(writes, 1) if write.label == label)
        snapshot = _writes_since_overwrite(writes[:position])
        later = [write for write in writes[position:] if write.kind == _PATCH]
        if not later:
            return self.read().withColumn("delta", lit(0)).filter(lit(not changed_only))
        diff = self._compare(snapshot, later, narrow=changed_only)
        return diff.filter("delta != 0") if changed_only else diff

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by a full write, for a retention policy to expire."""
        base_write = self._current_writes()[0]
        return [
            write.folder for write in self._finished if write.number < base_write.number
        ]

    def _current_writes(self) -> list[_Write]:
        writes = self._writes()
        if not writes:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return _writes_since_overwrite(writes)

    def _writes(self) -> list[_Write]:
        """Return the committed writes since the table's history was last reset, oldest first."""
        while new_writes := self._list_new_writes():
            self._finished = sorted({*self._finished, *new_writes})
        return _writes_since_last(
            self._finished, lambda write: write.kind == _FULL and not write.label
        )

    def _list_new_writes(self) -> list[_Write]:
        """List all commits at first, then only the next version, since commits are immutable."""
        prefix = f"{self._finished[-1].number + 1:09d}" if self._finished else ""
        markers = filesystem.matching_paths(
            self.spark, f"{self.path}/{prefix}{_SUCCESS_MARKER_GLOB}"
        )
        return [_Write.from_marker(marker) for marker in markers]

    def _write(self, kind: str, rows: DataFrame, label: str) -> DataFrame:
        if not re.fullmatch(r"[A-Za-z0-9.-]*", label):
            raise ValueError(
                f"a label is made of letters, digits, dots and dashes: {label!r}"
            )
        writes = self._writes()
        if existing := [write for write in writes if label and write.label == label]:
            log.info("%s already holds %s", self.path, label)
            return self.spark.read.schema(rows.schema).parquet(existing[0].folder)

        write = self._add_folder(
            writes[-1].number + 1 if writes else 1, kind, label, rows
        )
        if self._needs_compaction(_writes_since_overwrite([*writes, write])):
            self._add_folder(write.number + 1, _FULL, label, self.read())
        return self._scan([write])

    def _add_folder(
        self, version: int, kind: str, label: str, rows: DataFrame
    ) -> _Write:
        folder = f"{self.path}/{version:09d}_{kind}_{label}_{uuid.uuid4().hex[:8]}"
        if kind == _PATCH:
            rows = rows.withColumn("_write_no", lit(version))
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        if located_columns(rows):
            rows = sort_by_locators(rows)
            options["parquet.page.row.count.limit"] = _LOCATED_PAGE_ROWS
        rows.write.options(**options).parquet(folder)
        log.info("wrote %s", folder)
        self._schemas[posixpath.basename(folder)] = rows.schema
        return _Write(version, kind, label, folder)

    def _needs_compaction(self, writes: list[_Write]) -> bool:
        """Return whether patches exceed their limits or incremental writes reach the base size."""
        n_patches = sum(write.kind == _PATCH for write in writes)
        n_units = (
            max(1, self._size_of(writes[0].folder) / BASE_UNIT_BYTES)
            if n_patches
            else 1
        )
        if (
            n_patches > MAX_PATCHES
            or self._patch_bytes(writes) > MAX_PATCH_BYTES * n_units
        ):
            return True
        if len(writes) % COMPACTION_INTERVAL:
            return False
        base_size, *incremental_sizes = (
            self._size_of(write.folder) for write in writes
        )
        return sum(incremental_sizes) >= base_size

    def _patch_bytes(self, writes: list[_Write]) -> int:
        return sum(
            self._size_of(write.folder) for write in writes if write.kind == _PATCH
        )

    def _scan(self, writes: list[_Write]) -> DataFrame:
        # Passing the cached schema avoids a Spark job for schema inference.
        schema = self._schemas.get(posixpath.basename(writes[-1].folder))
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(write.folder for write in writes))

    def _entries(self, writes: list[_Write]) -> DataFrame:
        """Read all data rows in ``writes``. ``_write_no`` is the patch version, or 0 otherwise."""
        parts = []
        if non_patches := [write for write in writes if write.kind != _PATCH]:
            parts.append(self._scan(non_patches).withColumn("_write_no", lit(0)))
        if patches := [write for write in writes if write.kind == _PATCH]:
            parts.append(
                self._scan(patches).filter("_present").drop("_present", "_key_listed")
            )
        return union_all(parts)

    def _key_entries(self, writes: list[_Write]) -> DataFrame:
        """Read the entries needed to cover every key of each patch in ``writes``."""
        entries = self._scan([write for write in writes if write.kind == _PATCH])
        if "_key_listed" not in entries.columns:
            return entries
        # Parquet statistics prune the flagged rows. Patches without the column read it as null.
        return entries.filter("_key_listed IS NULL")

    def _compare(
        self, snapshot: list[_Write], later: list[_Write], narrow: bool = False
    ) -> DataFrame:
        """Return the rows visible in ``snapshot`` or after applying the ``later`` patches.

        A row is visible until a newer patch contains its key. ``narrow`` filters out most keys
        that are not in the later patches before the join.
        """
        entries = self._entries([*snapshot, *later])
        patches = self._key_entries([*snapshot, *later])
        key = patches.schema["_present"].metadata["key"]
        if narrow and (pruning_columns := set(key) & set(located_columns(entries))):
            pruning_filter = build_pruning_filter(
                self._key_entries(later), *pruning_columns
            )
            entries = entries.filter(pruning_filter)
            patches = patches.filter(pruning_filter)
        patched_keys = self._key_entries(later) if narrow else patches
        if narrow and snapshot[-1].kind == _PATCH:
            patches, _ = split_by_bloom_filter(patches, key, patched_keys)

        version = col("_write_no")
        cutoff = snapshot[-1].number
        latest_versions = patches.groupBy(*key).agg(
            F.max(when(version <= cutoff, version)).alias("_then"),
            F.max(version).alias("_now"),
        )
        if self._patch_bytes([*snapshot, *later]) <= MAX_PATCH_BYTES:
            versioned = lookup_join(entries, broadcast(latest_versions), key, "left")
        else:
            # There may be too many keys to broadcast, so shuffle the rows that could match them.
            # Rows in the last patch cannot have been superseded, so they skip the join.
            is_last_patch = version == (later or snapshot)[-1].number
            last_patch = entries.filter(is_last_patch).withColumns(
                {"_then": lit(cutoff), "_now": version}
            )
            candidates, unmatched = split_by_bloom_filter(
                entries.filter(~is_last_patch), key, patched_keys
            )
            passthrough = [last_patch] if narrow else [last_patch, unmatched]
            versioned = union_all(
                [lookup_join(candidates, latest_versions, key, "left"), *passthrough]
            )
        was_visible, is_visible = (
            version == coalesce(column, lit(0)) for column in ("_then", "_now")
        )
        return (
            versioned.filter(was_visible | is_visible)
            .withColumn("delta", is_visible.cast("int") - was_visible.cast("int"))
            .drop("_write_no", "_then", "_now")
        )


class Warehouse:
    """A directory of stored tables. ``root`` defaults to a temporary scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else scratch_folder(spark, "warehouse")
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Return a handle to the table ``name``, whether or not it exists yet."""
        return self._tables.setdefault(name, Table(self.spark, f"{self.root}/{name}"))

    def table_names(self) -> list[str]:
        """List the stored table names, such as ``fct_monthly_arr`` or ``audit/staging``."""
        names = set()
        for depth in (1, 2):
            pattern = f"{self.root}/{'*/' * depth}{_SUCCESS_MARKER_GLOB}"
            for marker in filesystem.matching_paths(self.spark, pattern):
                names.add("/".join(marker.split("/")[-2 - depth : -2]))
        return sorted(names)

    def register_views(self) -> None:
        """Register each stored table as a temp view, replacing ``/`` with ``_`` in its name."""
        for name in self.table_names():
            self.table(name).read().createOrReplaceTempView(name.replace("/", "_"))


def _writes_since_last(
    writes: list[_Write], predicate: Callable[[_Write], bool]
) -> list[_Write]:
    start = max((i for i, write in enumerate(writes) if predicate(write)), default=0)
    return writes[start:]


def _writes_since_overwrite(writes: list[_Write]) -> list[_Write]:
    return _writes_since_last(writes, lambda write: write.kind == _FULL)
