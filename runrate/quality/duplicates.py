"""Duplicate subscriptions in an export: detection, deduplication and masked id matching."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    asc_nulls_first,
    bool_or,
    col,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    max_by,
    overlay,
    regexp_count,
    regexp_replace,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from runrate.functions.dates import date_month
from runrate.functions.money import to_precise_amount
from runrate.models.calendar import calendar_horizon, with_active_month_spans
from runrate.operators.actions import compact_partitions
from runrate.operators.intervals import explode_periods, spans_to_steps
from runrate.operators.relational import first_per_group, filter_by_hash, lookup_join
from runrate.schemas import STAGED_COLUMNS, SUBSCRIPTION_KEY
from runrate.sources.scratch import materialize
from runrate.sources.warehouse import Warehouse

DISCARDED_TABLE = "discarded_subscriptions"

# An intact id is 32 hex digits, of which masking replaces at most three. Any split into four
# blocks of eight therefore leaves at least one block unmasked.
_ID_LENGTH, _MAX_MASKED, _BLOCK_LENGTH = 32, 3, 8
_NOT_HEX = "[^0-9a-f]"


def find_duplicate_months(staged: DataFrame) -> DataFrame:
    """Return each id and month with more than one active row, treating null ids as equal."""
    suspect_rows = filter_by_hash(
        staged, SUBSCRIPTION_KEY, _duplicate_or_null_id_hashes(staged)
    )
    spans = with_active_month_spans(suspect_rows, calendar_horizon(staged))
    steps = spans_to_steps(
        spans,
        SUBSCRIPTION_KEY,
        n_records=lit(1),
        total_arr=to_precise_amount("arr_usd"),
    )
    return explode_periods(steps.filter("n_records > 1")).select(
        "subscription_id", date_month(), "n_records", "total_arr"
    )


def deduplicate(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Return the row with the latest close date for each id, with the id's row count as ``copies``.

    The other columns break ties, so the result doesn't depend on row order. Discarded duplicates
    and rows with a null id are stored for review; identical rows appear once, with their ``copies``.
    """
    row_struct = struct(*STAGED_COLUMNS)
    suspect_hashes = _duplicate_or_null_id_hashes(staged)
    suspect_rows = materialize(
        compact_partitions(filter_by_hash(staged, SUBSCRIPTION_KEY, suspect_hashes))
    )
    latest_rows = (
        suspect_rows.filter("subscription_id IS NOT NULL")
        .groupBy(*SUBSCRIPTION_KEY)
        .agg(
            max_by(row_struct, struct("deal_close_date", row_struct)).alias("kept"),
            count("*").alias("copies"),
        )
    )
    n_retained = bool_or(row_struct.eqNullSafe(col("kept"))).cast("int")
    discarded = (
        lookup_join(suspect_rows, latest_rows.drop("copies"), SUBSCRIPTION_KEY, "left")
        .groupBy(*STAGED_COLUMNS)
        .agg((count("*") - n_retained).alias("copies"))
    )
    warehouse.table(DISCARDED_TABLE).replace(discarded.filter("copies > 0"))

    unique_rows = filter_by_hash(staged, SUBSCRIPTION_KEY, suspect_hashes, keep=False)
    return unique_rows.withColumn("copies", lit(1)).unionByName(
        latest_rows.select("kept.*", "copies")
    )


def masked_id_matches(raw: DataFrame) -> DataFrame:
    """Match each masked id to its candidate intact ids in the same account, if any.

    To avoid pairwise comparison, each candidate mask pattern is applied to the intact id and the
    result is matched with an equi-join.
    """
    masked, intact = split_ids(raw)
    candidates = candidate_mask_patterns(masked, intact).select(
        "account_id",
        "candidate_id",
        aggregate(
            "places", "candidate_id", lambda acc, pos: overlay(acc, lit("?"), pos)
        ).alias("blanked"),
    )
    return lookup_join(
        masked, candidates.distinct(), ["account_id", "blanked"], "left"
    ).select("account_id", "masked_id", "candidate_id", "masked_chars")


def split_ids(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each account's distinct ids into masked and intact ids.

    ``blanked`` is the masked id with every non-hex character replaced by ``?``.
    """
    id_col = col("subscription_id")
    ids = raw.filter(isnotnull("account_id") & (length(id_col) == _ID_LENGTH))
    masked = ids.filter(id_col.rlike(_NOT_HEX)).select(
        "account_id",
        id_col.alias("masked_id"),
        regexp_replace(id_col, _NOT_HEX, "?").alias("blanked"),
        regexp_count(id_col, lit(_NOT_HEX)).alias("masked_chars"),
    )
    intact = ids.filter(~id_col.rlike(_NOT_HEX)).select(
        "account_id", id_col.alias("candidate_id")
    )
    matchable = masked.filter(col("masked_chars") <= _MAX_MASKED)
    return materialize(matchable.distinct()), intact.distinct()


def candidate_mask_patterns(masked: DataFrame, intact: DataFrame) -> DataFrame:
    """Pair each intact id with the mask positions (``places``) of the masked ids it may match.

    A masked id's blocking key is its unmasked block shared by the fewest intact ids, so padding or
    a prefix common to all of an account's ids doesn't inflate the candidate set.
    """
    normalized_id = col("blanked")
    positions = sequence(lit(1), lit(_ID_LENGTH))
    unmasked_blocks = array(
        *(when(~text.contains("?"), block) for text, block in _blocks(normalized_id))
    )
    blocking_keys = masked.withColumn("block", explode(array_compact(unmasked_blocks)))
    blocks = array(*(block for _, block in _blocks(col("candidate_id"))))
    intact_blocks = intact.withColumn("block", explode(blocks))
    candidates = materialize(
        lookup_join(
            intact_blocks,
            blocking_keys.select("block").distinct(),
            ["block"],
            "left_semi",
        )
    )
    block_counts = lookup_join(
        blocking_keys, candidates.groupBy("block").count(), ["block"], "left"
    )
    rarest_blocks = first_per_group(
        block_counts, ["account_id", "masked_id"], [asc_nulls_first("count"), "block"]
    )
    patterns = rarest_blocks.select(
        "block",
        F.filter(positions, lambda pos: substring(normalized_id, pos, 1) == "?").alias(
            "places"
        ),
    )
    return lookup_join(candidates, patterns.distinct(), ["block"])


def _duplicate_or_null_id_hashes(staged: DataFrame) -> DataFrame:
    """Return the hashes of duplicate or null subscription ids."""
    hashes = staged.groupBy(xxhash64(*SUBSCRIPTION_KEY).alias("hash")).agg(
        expr("count(*) > 1 OR count(subscription_id) = 0 AS is_doubtful")
    )
    return materialize(hashes.filter("is_doubtful").select("hash"))


def _blocks(subscription_id: Column) -> Iterator[tuple[Column, Column]]:
    """Yield each block of an id as its text and a hash of the account, block index and text.

    Ids are split two ways: contiguous and strided (every fourth character). If ids differ only
    within one contiguous block, as sequential ids do, the strided split still leaves a selective
    block when the contiguous one is masked.
    """
    n_blocks = _ID_LENGTH // _BLOCK_LENGTH
    contiguous = (
        subscription_id.substr(1 + n * _BLOCK_LENGTH, _BLOCK_LENGTH)
        for n in range(n_blocks)
    )
    characters = [subscription_id.substr(1 + offset, 1) for offset in range(_ID_LENGTH)]
    strided = (concat(*characters[n::n_blocks]) for n in range(n_blocks))
    for index, text in enumerate([*contiguous, *strided]):
        yield text, xxhash64("account_id", lit(index), text)
