"""Deterministic sampling of training examples."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hashes of ``key``.

    With only a limit, every partition would send ``max_rows`` rows. To avoid that, the row count is
    used to derive a conservative hash cutoff that pre-filters each partition locally.
    """
    normalized_hash = shiftrightunsigned(xxhash64(key), 11) / 2**53
    cutoff = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash < cutoff)
        .orderBy(normalized_hash, *df.columns)
        .limit(max_rows)
    )
