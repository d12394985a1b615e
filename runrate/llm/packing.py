"""Pack documents into fixed-capacity training sequences with little unused space.

Best-fit decreasing depends only on chunk lengths, so it is planned on the length histogram, which
has at most ``capacity`` rows for any corpus. The plan lists slots for each length, and chunks are
assigned by rank within that length. This is equivalent to best-fit decreasing on the whole corpus.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from runrate.llm.batches import (
    to_binary_array,
    map_text_batches,
    sizes_to_offsets,
    concat_ranges,
)
from runrate.llm.expressions import document_text
from runrate.llm.joins import restore_columns, namespace_columns
from runrate.llm.tokenizer import TOKEN_ID, Vocabulary
from runrate.operators.relational import preceding_window, ordered_window
from runrate.sources.scratch import materialize
from runrate.sources.tables import literal_table

# One length may account for most chunks, so ranking is split across hash buckets (stripes) to avoid
# skew. Each length gets a proportional share of STRIPES, subject to a minimum stripe size.
STRIPES = 2**16
MIN_STRIPE_PIECES = 64


class SlotRange(NamedTuple):
    """Slots for chunks of one ``length`` with ranks in ``[first_rank, end_rank)``.

    They fill consecutive sequences, each with ``per_sequence`` chunks starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document (``doc_id``, ``text``), append ``end_id``, and split it into chunks.

    Chunks have at most ``capacity`` tokens. Returns only ``doc_id``, ``piece`` (zero-based chunk
    index), ``start`` (token offset), ``length`` and ``ids`` (little-endian uint32). A null or empty
    text yields one chunk containing just ``end_id``. Every row yields its own chunks, even if its
    id is null or duplicated.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.read(tokenizer_path)
    )

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = vocabulary.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        n_chunks = -(-sizes // capacity)
        doc_indices = np.repeat(np.arange(len(sizes)), n_chunks)
        chunk_indices = concat_ranges(0, n_chunks)
        lengths = np.minimum(sizes[doc_indices] - chunk_indices * capacity, capacity)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": lengths,
                "ids": to_binary_array(
                    ids, sizes_to_offsets(lengths) * TOKEN_ID.itemsize
                ).cast(pa.binary()),
            }
        )

    texts = docs.select(col("doc_id").cast("long"), document_text().alias("text"))
    return map_text_batches(
        texts,
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each chunk (``length``) a ``sequence_id`` and an ``offset`` within that sequence.

    Chunks of equal length are assigned slots in an order determined by ``key_cols``. Chunks with the
    same key, such as duplicate rows, each get their own slot. A null or non-positive length takes
    no space and gets null for both columns. A length above ``capacity`` raises ``ValueError``.
    """
    required_space = greatest(col("length").cast("long"), lit(0))
    keyed = namespace_columns(
        materialize(chunks), length=required_space, key=struct(*key_cols)
    )
    length = least("length", lit(capacity + 1))
    histogram = dict(keyed.groupBy(length).count().collect())
    plan_schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    plan = literal_table(
        chunks.sparkSession, plan_schema, plan_slots(histogram, capacity)
    )

    ranked = _rank_within_length(keyed, histogram)
    rank = col("rank")
    join_condition = [
        ranked.length == plan.length,
        rank >= plan.first_rank,
        rank < plan.end_rank,
    ]
    return restore_columns(
        ranked.join(broadcast(plan), join_condition, "left").drop(plan.length),
        sequence_id=expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        offset=expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and chunk ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan best-fit decreasing from a length histogram, using runs of identically filled sequences.

    Each length adds at most two runs, and each visit to a run at least halves its free space, so the
    plan has at most ``2 * capacity * (1 + log2(capacity))`` entries regardless of the counts.
    """
    if max(histogram, default=0) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    plan: list[SlotRange] = []
    # Sorted runs of (free space, first sequence, sequence count). The last holds the empty sequences.
    runs = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while length and rank < count:
            free_space, first_sequence, n_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            n_filled = min(n_sequences, (count - rank) // per_sequence)
            end_rank = rank + n_filled * per_sequence
            plan.append(
                SlotRange(
                    length,
                    rank,
                    end_rank,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            insort(runs, (free_space - per_sequence * length, first_sequence, n_filled))
            if n_filled < n_sequences:
                insort(
                    runs,
                    (free_space, first_sequence + n_filled, n_sequences - n_filled),
                )
            rank = end_rank
    return plan


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each chunk's ``rank`` within its length. Broadcasts one row per length and per stripe."""
    stripe_size = max(sum(histogram.values()) // STRIPES, MIN_STRIPE_PIECES)
    stripe_counts = (
        (length, 1 + count // stripe_size) for length, count in histogram.items()
    )
    stripe_counts_df = literal_table(
        chunks.sparkSession, "length long, n_stripes long", stripe_counts
    )
    striped = chunks.join(broadcast(stripe_counts_df), "length").withColumn(
        "stripe", pmod(xxhash64("key"), "n_stripes")
    )
    stripe_keys = ["length", "stripe"]
    offset = coalesce(
        F.sum("count").over(preceding_window(["length"], "stripe")), lit(0)
    )
    stripe_offsets = (
        striped.groupBy(*stripe_keys)
        .count()
        .select(*stripe_keys, offset.alias("earlier"))
    )
    rank = col("earlier") + row_number().over(ordered_window(stripe_keys, "key")) - 1
    return striped.join(broadcast(stripe_offsets), stripe_keys).withColumn("rank", rank)
