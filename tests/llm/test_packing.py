from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runrate.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_slots,
)
from runrate.llm.recipe import PACKING_TOKENIZER, tokenizer_path
from runrate.sources.tables import literal_table
from tests.builders import collect_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, sort_rows, prose


def make_pieces(spark, lengths):
    return literal_table(
        spark, "doc_id long, piece int, length long", ((0, 0, n) for n in lengths)
    )


def best_fit_fills(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, fill in enumerate(fills) if fill + length <= capacity
        ]
        if candidate_bins:
            fills[max(candidate_bins, key=fills.__getitem__)] += length
        else:
            fills.append(length)
    return sorted(fills)


def sequence_fills(placements):
    """Return sorted per-sequence token counts, given each chunk's (sequence, offset, length)."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id]), "a gap or an overlap"
        sequences[sequence_id].append(length)
    return sorted(map(sum, sequences.values()))


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            run.first_sequence + sequence_index,
            run.first_offset + position * run.length,
            run.length,
        )
        for run in plan_slots(histogram, 24)
        for slot in range(run.end_rank - run.first_rank)
        for sequence_index, position in [divmod(slot, run.per_sequence)]
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert sequence_fills(placements) == best_fit_fills(
        Counter(histogram).elements(), 24
    )


def test_plan_size_is_bounded_for_trillions_of_chunks():
    histogram = {length: 10**12 // length for length in range(1, 4097)}
    assert len(plan_slots(histogram, 4096)) < 4 * 4096


def test_documents_round_trip_through_packed_sequences(spark):
    path = tokenizer_path(PACKING_TOKENIZER)
    capacity = 64
    at_capacity = "a " * (capacity - 1)
    over_capacity = "a " * capacity
    texts = [
        *EDGE_CASE_TEXTS,
        at_capacity,
        over_capacity,
        prose(0, 20_000),
        *(prose(n, n % 40) for n in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(7, "repeated row")] * 100]
    tokenizer = Tokenizer.from_file(path)
    expected = sort_rows(
        (doc_id, start // capacity, start, ids[start : start + capacity])
        for doc_id, text in rows
        for ids in [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]]
        for start in range(0, len(ids), capacity)
    )

    packed_df = pack_chunks(
        tokenize_and_chunk(make_documents(spark, rows), path, capacity, end_id=1),
        capacity,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.orderBy("offset").collect()

    def read_token_ids(chunk):
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        return ids[chunk.offset : chunk.offset + chunk.length].tolist()

    assert (
        sort_rows((c.doc_id, c.piece, c.start, read_token_ids(c)) for c in chunks)
        == expected
    )
    fills = sequence_fills(
        (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
    )
    assert fills == best_fit_fills((len(ids) for *_, ids in expected), capacity)
    last_sequence_chunks = [
        chunk for chunk in chunks if chunk.sequence_id == max(sequences)
    ]
    assert (
        sequences[max(sequences)].offsets
        == [0, *accumulate(c.length for c in last_sequence_chunks)][:-1]
    )


def test_chunks_with_null_or_non_positive_length_are_not_packed(spark):
    packed_df = pack_chunks(make_pieces(spark, [None, 0, -1, 4]), 4)
    assert collect_sorted(packed_df, "length", "sequence_id", "offset") == [
        (None, None, None),
        (-1, None, None),
        (0, None, None),
        (4, 0, 0),
    ]


def test_raises_when_chunk_exceeds_capacity(spark):
    with pytest.raises(ValueError, match="longer than the capacity"):
        collect_rows(pack_chunks(make_pieces(spark, [5]), 4))
