"""Scratch storage for intermediate results that must survive executor loss.

Results are written to a per-application folder under the shared ``spark.checkpoint.dir``. Because
DataFrames read these files lazily, they are kept until the application exits unless a job
explicitly cleans them up earlier.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from runrate.sources import filesystem

_app_scratch_folders: dict[str, str] = {}
_intermediate_folders: ContextVar[list[str]] = ContextVar("short_lived")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new folder in scratch space."""
    root = _scratch_root(spark)
    if root not in _app_scratch_folders:
        _app_scratch_folders[root] = filesystem.make_temporary_folder(
            spark, root, "runrate"
        )
    return f"{_app_scratch_folders[root]}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` to scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for deciding whether to broadcast the result.
    """
    return _write_and_reload(
        df, _new_materialization_folder(df.sparkSession), partition_by
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete its intermediate materializations."""
    folder = _new_materialization_folder(spark)
    with short_lived_scratch(spark):
        return _write_and_reload(compute(), folder)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that the current thread materialized inside the ``with`` block."""
    folders: list[str] = []
    token = _intermediate_folders.set(folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in folders:
            filesystem.remove_folder(spark, folder)


def _new_materialization_folder(spark: SparkSession) -> str:
    folder = scratch_folder(spark, "rows")
    _intermediate_folders.get([]).append(folder)
    return folder


def _write_and_reload(
    df: DataFrame, folder: str, partition_by: Sequence[str] | None = None
) -> DataFrame:
    df.write.parquet(folder, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
