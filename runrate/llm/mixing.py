"""Mix sources to target weights using balanced sampling (the cube method).

At a sampling rate of 1.3, every document in a source is included once, and a second time with
probability 0.3. Independent draws would miss the target because a few long documents dominate the
variance. The cube method instead takes an unbiased random walk on the inclusion probabilities,
preserving the source's expected word and document counts, until they reach 0 or 1 (the flight
phase). The last few are rounded jointly to minimize the error (the landing phase).

The flight phase runs on hash-partitioned blocks of each source, and undecided units are regrouped
into fewer blocks for the next round. A task therefore holds about ``BLOCK_UNITS`` documents at a
time, regardless of source size.
"""

import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from runrate.llm.batches import map_groups
from runrate.llm.expressions import WORD_PATTERN, document_text
from runrate.llm.joins import (
    salted_lookup,
    shuffle_partitions,
    restore_columns,
    namespace_columns,
)
from runrate.operators.relational import (
    preceding_window,
    ordered_window,
    lookup_join,
    union_all,
)
from runrate.sources.scratch import materialize

BLOCK_UNITS = 2048
LANDING_UNITS = 16

# Landing phase weight of the relative error in document count. Word count error has weight 1.
_DOCUMENT_ERROR_WEIGHT = 0.02

_SAMPLING_UNIT_KEYS = ("doc_id", "source", "text_hash")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_fraction: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add the number of sampled ``copies`` to each document (``doc_id``, ``source``, ``text``).

    A budget of ``total_fraction`` times the corpus word count is allocated to sources by their
    ``weight`` in ``weights``. Each source is capped at ``max_copies`` times its own word count, and
    the excess is redistributed among the others. Also adds the document's ``size`` in words, and
    its source's ``source_size`` and ``target``.

    Null is treated as a regular source. Sources with no positive weight or no words get no copies.
    A null or empty text has size 0. Rows with the same id, source and text form one sampling unit
    and get the same copies. The sample depends on the rows and ``seed``, not on row order.
    """
    keyed = namespace_columns(
        docs,
        doc_id=col("doc_id"),
        source=col("source"),
        text_hash=xxhash64(document_text()),
        size=regexp_count(document_text(), lit(WORD_PATTERN)).cast("long"),
    )
    units = materialize(
        keyed.groupBy(*_SAMPLING_UNIT_KEYS, "size").agg(count("*").alias("n_equal"))
    )
    source_sizes = units.groupBy("source").agg(
        F.sum(col("size") * col("n_equal")).alias("source_size"),
        count("*").alias("n_rows"),
    )
    targets = with_source_targets(source_sizes, weights, total_fraction, max_copies)

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    hashed_units = units.withColumn("lot", xxhash64(*_SAMPLING_UNIT_KEYS, lit(seed)))
    undecided = salted_lookup(hashed_units, targets, "source", "lot").withColumns(
        {
            "whole": floor(rate),
            "chance": rate - floor(rate),
            "n_blocks": ceil(col("n_rows") / BLOCK_UNITS),
        }
    )
    sampled = lookup_join(
        keyed.drop("size"), _round_probabilities(undecided), _SAMPLING_UNIT_KEYS
    )
    copies = (col("whole") + col("chance")).cast("int")
    return restore_columns(sampled, "size", "source_size", "target", copies=copies)


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times to produce the mixed dataset."""
    exploded = namespace_columns(
        mixed_docs, copy=explode(array_repeat(lit(0), col("copies")))
    )
    return restore_columns(exploded)


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in name order, nulls last.

    Sources are numbered within sorted range partitions. Only one offset per partition is broadcast.
    """
    by_name = asc_nulls_last("source")
    partitioned = (
        docs.select("source")
        .distinct()
        .repartitionByRange(shuffle_partitions(docs), by_name)
    )
    sources = materialize(partitioned.withColumn("range", spark_partition_id()))
    offset = coalesce(F.sum("count").over(preceding_window([], "range")), lit(0))
    partition_offsets = (
        sources.groupBy("range").count().select("range", offset.alias("earlier"))
    )
    source_index = (
        col("earlier") + row_number().over(ordered_window(["range"], by_name)) - 1
    )
    weight = lit([float(weight) for weight in weights])[source_index % len(weights)]
    return sources.join(broadcast(partition_offsets), "range").select(
        "source", weight.alias("weight")
    )


def with_source_targets(
    source_sizes: DataFrame, weights: DataFrame, total_fraction: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` word count alongside each ``source_size``, using each source's max weight."""
    positive_weights = weights.filter(col("weight") > 0).groupBy("source")
    max_weights = positive_weights.agg(
        F.max("weight").cast("decimal(28,12)").alias("weight")
    )
    sources = materialize(
        lookup_join(source_sizes, max_weights, ["source"], "left").fillna({"weight": 0})
    )
    max_words = col("source_size") * max_copies

    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    level = 0.0
    while True:
        is_capped = col("weight") * level >= max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))).cast("double"),
        ).first()
        next_level = (
            (total_fraction * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = least(col("weight") * level, max_words.cast("double"))
            return sources.withColumn("target", target).drop("weight")
        level = next_level


def run_flight_phase(
    probs: list[float],
    word_counts: Sequence[int],
    doc_counts: Sequence[int],
    rng: random.Random,
) -> None:
    """Round ``probs`` to 0 or 1 in place, last first, until at most ``LANDING_UNITS`` are undecided.

    Each step preserves both weighted totals and the expected value of every probability.
    """
    undecided = [unit for unit, prob in enumerate(probs) if 0 < prob < 1]
    while len(undecided) > LANDING_UNITS:
        triple = [undecided.pop() for _ in range(3)]
        direction = _null_vector(
            [word_counts[unit] for unit in triple],
            [doc_counts[unit] for unit in triple],
        )
        components = [
            (unit, coeff)
            for unit, coeff in zip(triple, direction, strict=True)
            if coeff
        ]
        max_step = min(
            ((coeff > 0) - probs[unit]) / coeff for unit, coeff in components
        )
        min_step = max(
            ((coeff < 0) - probs[unit]) / coeff for unit, coeff in components
        )
        step = min_step if rng.random() * (max_step - min_step) < max_step else max_step
        for unit, coeff in components:
            probs[unit] = round(probs[unit] + step * coeff, 12)
        undecided += [unit for unit in triple if 0 < probs[unit] < 1]


def run_landing_phase(
    probs: list[float], word_counts: Sequence[int], doc_counts: Sequence[int]
) -> None:
    """Round undecided ``probs`` in place, minimizing error in the totals by exhaustive search."""
    undecided = [unit for unit, prob in enumerate(probs) if 0 < prob < 1]

    def compute_relative_errors(counts: Sequence[int]) -> np.ndarray:
        errors = np.array(
            [-sum(probs[unit] * counts[unit] for unit in undecided)], float
        )
        for unit in undecided:
            errors = np.concatenate((errors, errors + counts[unit]))
        return np.abs(errors) / max(sum(counts[unit] for unit in undecided), 1)

    best_mask = np.argmin(
        compute_relative_errors(word_counts)
        + _DOCUMENT_ERROR_WEIGHT * compute_relative_errors(doc_counts)
    )
    for bit, unit in enumerate(undecided):
        probs[unit] = float(best_mask >> bit & 1)


def _round_probabilities(units: DataFrame) -> DataFrame:
    """Round each unit's inclusion probability (``chance``) to 0 or 1."""
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    next_n_blocks = ceil(col("n_blocks") * LANDING_UNITS / BLOCK_UNITS)
    decided = []
    while not decided or not units.isEmpty():
        blocks = units.withColumn("block", pmod("lot", "n_blocks"))
        rounded = materialize(
            map_groups(
                blocks,
                ["source", "block"],
                _round_block_probabilities,
                blocks.schema.simpleString(),
            )
        )
        decided.append(rounded.filter(~is_undecided))
        units = rounded.filter(is_undecided).withColumn("n_blocks", next_n_blocks)
    return union_all(decided)


def _round_block_probabilities(block: pa.Table) -> pa.Table:
    # Defer the longest documents to the landing phase, where their rounding errors can cancel out.
    by_size = block.sort_by([("size", "descending"), ("lot", "ascending")])
    n_deferred = LANDING_UNITS // 2
    block = pa.concat_tables(
        [by_size[:n_deferred], by_size[n_deferred:].sort_by("lot")]
    )
    probs = block["chance"].to_pylist()
    doc_counts = block["n_equal"].to_pylist()
    word_counts = (block["size"].to_numpy() * doc_counts).tolist()
    n_blocks = block["n_blocks"][0].as_py()
    run_flight_phase(
        probs, word_counts, doc_counts, random.Random(f"{block['lot'][0]} {n_blocks}")
    )
    if n_blocks == 1:
        run_landing_phase(probs, word_counts, doc_counts)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probs)
    )


def _null_vector(a: Sequence[int], b: Sequence[int]) -> tuple[int, int, int]:
    """Return a nonzero vector orthogonal to the 3-vectors ``a`` and ``b``. ``b`` must be positive."""
    cross = (
        a[1] * b[2] - a[2] * b[1],
        a[2] * b[0] - a[0] * b[2],
        a[0] * b[1] - a[1] * b[0],
    )
    return cross if any(cross) else (b[1], -b[0], 0)
