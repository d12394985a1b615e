"""Data profiling for an export: column statistics, price outliers and audit samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    length,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    year,
)

from runrate.operators.order_statistics import exact_median
from runrate.operators.relational import (
    filter_by_hash,
    lookup_join,
    cumulative_window,
    top_n_per_group,
    union_all,
)
from runrate.sources.scratch import materialize

_PEER_GROUP_KEYS = ("product_line", "start_year")
_SAMPLE_COLUMNS = ("account_id", "subscription_id", "start_date", "end_date", "arr_usd")


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: null count, exact distinct count, top value count and max string length.

    Each column is aggregated separately, so with columnar storage the data is still read only once.
    """

    def profile_column(name: str, data_type: str) -> DataFrame:
        counts = df.groupBy(df[name].alias("value")).agg(count("*").alias("n"))
        string_value = (
            col("value") if data_type == "string" else lit(None).cast("string")
        )
        return counts.select(
            lit(name).alias("column_name"),
            expr("coalesce(sum(n), 0) AS row_count"),
            expr("coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("coalesce(max(n) FILTER (WHERE value IS NOT NULL), 0) AS top_count"),
            F.max(length(string_value)).alias("max_length"),
        )

    return union_all(profile_column(name, data_type) for name, data_type in df.dtypes)


def seat_price_outliers(staged: DataFrame, factor: float = 10) -> DataFrame:
    """Return rows whose seat price is more than ``factor`` times above or below the peer median.

    Peers are the paid subscriptions of the same product line that start in the same year.
    """
    prices = staged.filter("arr_usd > 0 AND subscription_quantity > 0").select(
        "account_id",
        "subscription_id",
        "product_line",
        year("start_date").alias("start_year"),
        try_divide("arr_usd", "subscription_quantity").alias("seat_price"),
    )
    medians = materialize(exact_median(prices, _PEER_GROUP_KEYS, "seat_price"))
    price = col("seat_price")
    median = col("peer_median")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        lookup_join(
            prices, medians.withColumnRenamed("median", "peer_median"), _PEER_GROUP_KEYS
        )
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )


def audit_sample(staged: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows without replacement from each stratum (product line and start year).

    Each row gets an exponentially distributed arrival time derived from a hash of its values, and
    the earliest arrivals are sampled. Identical rows share a hash, so they are handled as a group:
    with n copies left, the next one arrives at n times the rate. This gives each copy the same
    selection probability as any other row, regardless of input order.
    """
    population = staged.withColumn("start_year", year("start_date"))
    key_cols = [*_PEER_GROUP_KEYS, *_SAMPLE_COLUMNS]
    row_hash = xxhash64(*key_cols).alias("hash")
    copies = count("*").alias("copies")

    def interarrival_time(copy_no: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(lit(seed), copy_no, "hash"), 12)
        uniform = (bits + 0.5) / 2.0**52
        return -log(uniform) / (col("copies") - copy_no + 1)

    # Only groups whose first copy is among the earliest arrivals can contribute to the sample.
    groups = (
        population.groupBy(row_hash, *_PEER_GROUP_KEYS)
        .agg(copies)
        .withColumn("arrival", interarrival_time(lit(1)))
    )
    candidates = materialize(
        top_n_per_group(groups, _PEER_GROUP_KEYS, ["arrival", "hash"], size)
    )
    copy_numbers = sequence(lit(1), least("copies", lit(size)).cast("int"))
    arrivals = (
        filter_by_hash(population, key_cols, candidates)
        .groupBy(row_hash, *key_cols)
        .agg(copies)
        .withColumn("copy_no", explode(copy_numbers))
        .withColumn(
            "arrival",
            F.sum(interarrival_time(col("copy_no"))).over(
                cumulative_window(key_cols, "copy_no")
            ),
        )
    )
    sample = top_n_per_group(
        arrivals, _PEER_GROUP_KEYS, ["arrival", *_SAMPLE_COLUMNS], size
    )
    strata = population.groupBy(*_PEER_GROUP_KEYS).agg(count("*").alias("stratum_rows"))
    return lookup_join(sample, strata, _PEER_GROUP_KEYS).select(
        *_PEER_GROUP_KEYS,
        col("place").alias("draw_no"),
        "stratum_rows",
        (col("stratum_rows") / least("stratum_rows", lit(size))).alias("weight"),
        *_SAMPLE_COLUMNS,
    )
