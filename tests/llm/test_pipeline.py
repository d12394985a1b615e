from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from corpus_pipeline import STAGES, run
from runrate.sources.tables import literal_table
from tests.builders import collect_sorted
from tests.llm.corpus import apply_random_edits, sort_rows, prose

# The trailing column names deliberately collide with the operators' output and temporary columns.
DOCUMENT_SCHEMA = "doc_id long, text string, source string, n_chars long, kept string, size int, others int"

PASSAGE = prose("passage")
BASE = prose("base", 300)
CLEAN_TEXTS = {n: prose(n) for n in range(10, 40)}
TEXTS = {
    0: None,
    1: "",
    2: "too short",
    3: "again " * 50,
    4: f"{prose(4)}\n{PASSAGE}",
    5: f"{PASSAGE}\n{prose(5)}",
    6: f"{prose(4)}\n{PASSAGE}",
    7: BASE,
    8: apply_random_edits(BASE, 2, 0),
    None: prose("no id", 30_000),
    **CLEAN_TEXTS,
}


def make_document(doc_id, text):
    return (
        doc_id,
        text,
        "web" if doc_id else None,
        len(text or ""),
        "own value",
        None,
        7,
    )


ROWS = [make_document(*item) for item in [*TEXTS.items(), (10, CLEAN_TEXTS[10])]]


def rows_excluding(*ids):
    return sort_rows(row for row in ROWS if row[0] not in ids)


def write_data_folder(spark, data_dir, rows):
    label_rows = [(doc_id, 1) for doc_id in CLEAN_TEXTS] + [
        (3, 0),
        (None, 1),
        (4, None),
    ]
    labels_df = literal_table(spark, "doc_id long, quality int", label_rows)
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    literal_table(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run each stage in isolation, and the full pipeline on both the test corpus and empty input.

    Returns futures of the collected rows, keyed by stage name, "all" or "none".
    """
    corpus_dir, empty_corpus_dir = (
        write_data_folder(spark, tmp_path_factory.mktemp("in"), rows)
        for rows in (ROWS, [])
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")

    def run_stage(stage):
        result_df = stage(spark, docs_df, corpus_dir)
        assert result_df.dtypes == docs_df.dtypes or stage is STAGES[-1][1]
        return collect_sorted(result_df)

    with ThreadPoolExecutor() as pool:
        return {
            "all": pool.submit(lambda: collect_sorted(run(spark, corpus_dir))),
            "none": pool.submit(lambda: collect_sorted(run(spark, empty_corpus_dir))),
            **{name: pool.submit(run_stage, stage) for name, stage in STAGES},
        }


def test_quality_rules_drop_empty_short_and_repetitive_documents(outcomes):
    assert outcomes["quality_rules"].result() == rows_excluding(0, 1, 2, 3)


def test_line_dedup_shortens_later_documents_and_drops_emptied_ones(outcomes):
    assert outcomes["line_dedup"].result() == sort_rows(
        [*rows_excluding(5, 6), make_document(5, prose(5))]
    )


def test_jaccard_join_keeps_one_row_per_near_duplicate_group(outcomes):
    assert outcomes["jaccard_join"].result() == sort_rows(set(rows_excluding(6, 8)))


def test_source_mixing_upsamples_rows_without_modifying_them(outcomes):
    copies = Counter(outcomes["source_mixing"].result())
    assert set(copies) <= set(ROWS)
    # The web source is too small for its weight, so each of its documents is sampled twice.
    assert all(copies[row] == 2 * ROWS.count(row) for row in ROWS if row[2] == "web")


def test_packing_includes_every_row(outcomes):
    packed_doc_ids = [
        doc_id
        for doc_id, chunk_index, *_ in outcomes["best_fit_packing"].result()
        if chunk_index == 0
    ]
    assert Counter(packed_doc_ids) == Counter(row[0] for row in ROWS)


def test_full_pipeline_applies_every_stage(outcomes):
    copies = Counter(
        doc_id
        for doc_id, chunk_index, *_ in outcomes["all"].result()
        if chunk_index == 0
    )
    assert copies.pop(None) in (1, 2)
    assert copies == dict.fromkeys([4, 5, 7, *CLEAN_TEXTS], 2)


def test_empty_input_produces_no_sequences(outcomes):
    assert outcomes["none"].result() == []
