"""Staging: rename and cast the raw export's columns, and filter out invalid subscriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from runrate.functions.validity import FREE_ARR_THRESHOLD, is_valid_subscription
from runrate.schemas import RAW_COLUMNS, STAGED_FROM_RAW
from runrate.sources.tables import read_table

RAW_TABLE = "raw_subscriptions"
STAGED_TABLE = "stg_subscriptions"


def with_staged_names(raw_df: DataFrame) -> DataFrame:
    """Rename and cast the nine raw columns. Extra columns, such as an extract date, come first."""
    extra_columns = (f"`{name}`" for name in raw_df.columns if name not in RAW_COLUMNS)
    cast_exprs = (
        f"CAST({old} AS {RAW_COLUMNS[old]}) AS {new}"
        for new, old in STAGED_FROM_RAW.items()
    )
    return raw_df.selectExpr(*extra_columns, *cast_exprs)


def clean_subscriptions(df: DataFrame) -> DataFrame:
    """Drop invalid rows and set ARR to zero for free plans. Expects staged column names."""
    arr = col("arr_usd")
    return df.filter(is_valid_subscription()).withColumn(
        "arr_usd", when(arr < FREE_ARR_THRESHOLD, 0).otherwise(arr)
    )


def stage_subscriptions(raw_df: DataFrame) -> DataFrame:
    """Stage raw subscriptions. Quality checks cover duplicates and nulls outside dates and ARR."""
    return clean_subscriptions(with_staged_names(raw_df))


def filter_paid(staged_df: DataFrame) -> DataFrame:
    """Keep staged rows with positive ARR and a non-null ``account_id``."""
    return staged_df.filter("account_id IS NOT NULL AND arr_usd > 0")


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw billing export from ``data_dir``."""
    return read_table(spark, data_dir, RAW_TABLE)


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the billing export from ``data_dir``."""
    return stage_subscriptions(read_raw(spark, data_dir))
