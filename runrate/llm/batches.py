"""Helpers for running Python functions on Arrow batches, a few megabytes at a time."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from runrate.functions import ColumnOrName

SLICE_BYTES = 2 * 2**20


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _ship_package_to_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batch slices that each hold about ``SLICE_BYTES`` of ``text``."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[row_slice]) for row_slice in iter_text_slices(batch["text"])
            )

    return map_batches(df, process_slices, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    _ship_package_to_workers(df.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], data_type: str
) -> Callable[..., Column]:
    """Wrap a function on Arrow arrays as a Spark UDF."""
    _ship_package_to_workers(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return arrow_udf(process_batch, data_type)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about ``SLICE_BYTES`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte ``offsets`` without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def _ship_package_to_workers(spark: SparkSession) -> None:
    """Add the repository root to the workers' ``PYTHONPATH``.

    Workers don't inherit ``sys.path``, so they can't otherwise import an uninstalled checkout.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
