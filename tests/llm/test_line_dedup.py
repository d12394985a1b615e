import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runrate.llm.line_dedup import dedup_lines
from runrate.llm.patience import align, align_moves, find_common_blocks
from tests.builders import collect_sorted
from tests.llm.corpus import make_documents, sort_rows, make_numbered_documents


def lines(letters):
    """Expand each character to a line: long for a letter, short for a digit, blank for a space."""
    return "\n".join(char.strip() * (1 if char.isdigit() else 25) for char in letters)


def run_line_dedup(spark, rows, **options):
    docs_df = make_documents(
        spark, [(doc_id, text and lines(text)) for doc_id, text in rows]
    )
    deduped_rows = collect_sorted(dedup_lines(docs_df, **options), "doc_id", "text")
    return sort_rows(
        (doc_id, text and "".join(line[:1] or " " for line in text.split("\n")))
        for doc_id, text in deduped_rows
    )


@settings(deadline=None, database=None)
@given(*[st.lists(st.sampled_from([None, *"abcdefgh"]), max_size=20)] * 2)
def test_align_matches_equal_items_in_increasing_order(a, b):
    matches = align(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(matches)
    )
    assert len(align(a, a)) == len(a)


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 15), unique=True)] * 2)
def test_align_finds_longest_common_subsequence_for_unique_items(a, b):
    lcs = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best_without_match = max(lcs[i][j + 1], lcs[i + 1][j])
            lcs[i + 1][j + 1] = max(lcs[i][j] + (x == y), best_without_match)
    assert len(align(a, b)) == lcs[-1][-1]


@settings(deadline=None, database=None)
@given(*[st.lists(st.sampled_from([None, *"abcdefgh"]), max_size=20)] * 2)
def test_align_moves_matches_remaining_unique_items_without_reusing_positions(a, b):
    pairs = align(a, b) + align_moves(a, b, align(a, b))
    assert all(a[i] == b[j] for i, j in pairs)
    assert len({i for i, _ in pairs}) == len({j for _, j in pairs}) == len(pairs)
    assert {x for x in a if x and a.count(x) == b.count(x) == 1} <= {
        a[i] for i, _ in pairs
    }


@settings(deadline=None, database=None)
@given(*[st.lists(st.sampled_from([None, *"abcdefgh"]), max_size=20)] * 2)
def test_common_blocks_match_and_cover_each_shared_item_once(a, b):
    blocks = find_common_blocks(a, b)
    assert all(a[i : i + size] == b[j : j + size] for i, size, j, _ in blocks)
    covered = [pos for i, size, _, _ in blocks for pos in range(i, i + size) if a[pos]]
    assert covered == [pos for pos, item in enumerate(a) if item and item in b]


def test_aligned_blocks_report_source_and_in_order_flag(spark):
    texts = ["xabc dey", "deqabcr", "sqtabuabv"]
    result_df = dedup_lines(make_numbered_documents(spark, map(lines, texts)))
    assert collect_sorted(result_df, "doc_id", "text", "aligned_blocks") == [
        (0, lines("xabc dey"), []),
        (1, lines("qr"), [(0, 2, 0, 5, False), (3, 3, 0, 1, True)]),
        (
            2,
            lines("stuv"),
            [(1, 1, 1, 2, True), (3, 2, 0, 1, True), (6, 2, 0, 1, False)],
        ),
    ]


def test_removes_long_passage_even_when_moved(spark):
    cases = [
        (1, "abcdefghhi", "abcdefghhi"),
        (2, "ghhixabcdef", "x"),
        (3, "hhiyabcdef", "y"),
        (4, "zfedcba", "z"),
    ]
    assert run_line_dedup(spark, [case[:2] for case in cases]) == [
        case[::2] for case in cases
    ]


def test_removes_aligned_blocks_from_later_document(spark):
    cases = [
        (1, "abc d1e", "abc d1e"),
        (2, "fbc d1g", "fg"),
        (3, "abc d1e", ""),
        (4, "hfiaj", "hij"),
        (5, "k1k", "k1k"),
        (6, "1", ""),
        (7, "mnop", "mnop"),
        (8, "pmno", ""),
        (9, "qrrs", "qrrs"),
        (10, "tqrrsu", "tu"),
    ]
    assert run_line_dedup(spark, [case[:2] for case in cases]) == [
        case[::2] for case in cases
    ]


def test_handles_edge_case_ids_and_texts(spark):
    rows = [(None, "ab"), (5, "ac"), (5, "ac"), (6, "cd"), (6, "cd"), (None, "x")]
    blank_rows = [(7, None), (8, ""), (9, "  "), (10, "  "), (11, None)]
    expected = [
        (None, "b"),
        (5, "ac"),
        (5, "ac"),
        (6, "d"),
        (6, "d"),
        (None, "x"),
        *blank_rows,
    ]
    assert run_line_dedup(spark, rows + blank_rows) == sort_rows(expected)
    assert sorted(
        len(text) for _, text in run_line_dedup(spark, [(1, "ab"), (1, "ac")])
    ) == [1, 2]


@pytest.mark.parametrize("max_rare_count", [10, 10_000])
def test_keeps_first_occurrence_of_each_passage_regardless_of_frequency(
    spark, max_rare_count
):
    rng = random.Random(0)
    passages = [
        [f"passage number {p}, line {n}" for n in range(1 + p % 4)] for p in range(150)
    ]
    passage_ids = [sorted({0, *rng.sample(range(150), 3)}) for _ in range(200)]
    contents = [
        [line for p in ids for line in passages[p]]
        for ids in passage_ids + passage_ids[:1] * 100
    ]

    seen, expected = set(), []
    for doc_id, doc_lines in enumerate(contents):
        unseen_lines = [line for line in doc_lines if line not in seen]
        expected.append(
            (doc_id, "\n".join(unseen_lines), len(doc_lines) - len(unseen_lines))
        )
        seen.update(doc_lines)
    result_df = dedup_lines(
        make_numbered_documents(spark, map("\n".join, contents)), max_rare_count
    )
    assert collect_sorted(result_df, "doc_id", "text", "n_removed_lines") == expected


def test_aligns_very_long_documents_without_truncation(spark):
    original = [f"this is line number {number}" for number in range(60_000)]
    edited = [*original[:40_000], "something new", *original[40_000:]]
    result_df = dedup_lines(
        make_numbered_documents(spark, map("\n".join, (original, edited)))
    ).filter("doc_id = 1")
    blocks = [(0, 40_000), (40_001, 20_000)]
    assert collect_sorted(result_df, "text", "removed_blocks") == [
        ("something new", blocks)
    ]


def test_handles_long_document_sharing_each_line_with_a_different_document(spark):
    doc_lines = [f"this is line number {number}" for number in range(40_000)]
    texts = [*doc_lines[::2], "\n".join(doc_lines), *doc_lines[1::2]]
    expected = [*doc_lines[::2], "\n".join(doc_lines[1::2]), *[""] * 20_000]
    assert collect_sorted(
        dedup_lines(make_numbered_documents(spark, texts)), "doc_id", "text"
    ) == list(enumerate(expected))


@pytest.mark.parametrize("n_repeated", [100, 900])
def test_empties_duplicate_of_long_document_with_repeated_suffix(spark, n_repeated):
    distinct_lines = [f"this is line number {number}" for number in range(900)]
    text = "\n".join(distinct_lines + distinct_lines[:n_repeated])
    actual = collect_sorted(
        dedup_lines(make_numbered_documents(spark, [text, text])),
        "doc_id",
        "n_removed_lines",
        "text",
    )
    assert actual == [(0, 0, text), (1, 900 + n_repeated, "")]


def test_removes_passage_that_appears_twice_in_source_document(spark):
    cases = [
        (1, "xabcdyabcdz", "xabcdyabcdz"),
        (2, "eabcdf", "ef"),
        (3, "gabcdh", "gh"),
    ]
    assert run_line_dedup(spark, [case[:2] for case in cases]) == [
        case[::2] for case in cases
    ]


def test_removes_every_occurrence_of_passage_from_later_document(spark):
    cases = [
        (1, "xabcdy", "xabcdy"),
        (2, "eabcdfabcdg", "efg"),
        (3, "hmnopimnopj", "hmnopimnopj"),
        (4, "qmnoprmnops", "qrs"),
    ]
    assert run_line_dedup(spark, [case[:2] for case in cases]) == [
        case[::2] for case in cases
    ]


@pytest.mark.parametrize("max_rare_count", [10, 10_000])
@pytest.mark.parametrize("n_copies", [0, 150])
def test_removes_repeated_and_moved_lines_regardless_of_frequency(
    spark, max_rare_count, n_copies
):
    cases = [
        (1, "abcd1", "abcd1"),
        (2, "eafag", "efg"),
        (3, "dhabc", "h"),
        (4, "i1j1", "i1j1"),
    ]
    cases += [(5 + number, "abcd1", "") for number in range(n_copies)]
    actual = run_line_dedup(
        spark, [case[:2] for case in cases], max_rare_count=max_rare_count
    )
    assert actual == sort_rows(case[::2] for case in cases)
