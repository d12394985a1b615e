"""Readers for the input tables, each a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from runrate.schemas import TABLE_SCHEMAS

MICRO_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Naive timestamps are interpreted as UTC."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def file_stream(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Return a stream reader for all new files, reading about ``batch_bytes`` per micro-batch."""
    # By default, Spark ignores new files dated more than a week before the latest file.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read an input table as a stream, picking up files as they are added."""
    reader = file_stream(spark, batch_bytes).schema(TABLE_SCHEMAS[name])
    # The streaming file source accepts a single-file table only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def literal_table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence[object]] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame whose size is known to the optimizer.

    Converting through Arrow embeds the rows in the plan. A plain list would become a Python RDD.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
