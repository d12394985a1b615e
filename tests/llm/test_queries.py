"""Test the LLM jobs with their production settings on the generated tables."""

import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from runrate.llm import cli, queries, recipe
from tests.builders import physical_plan
from tests.comparison import assert_same_table

# Maps each job to "<input table>: <leading columns of its output schema>".
EXPECTED_SCHEMAS = {
    "license_scan": "documents: doc_id bigint, n_words bigint, n_base bigint, first_word bigint, "
    "last_word bigint, base_labels string, labels string, score double",
    "jaccard_join": "documents: doc_id bigint, n_shingles bigint, component_id bigint",
    "line_dedup": "documents: doc_id bigint, text string, n_removed_lines bigint",
    "quality_classifier": "documents: doc_id bigint, held_out boolean, score double, predicted int",
    "best_fit_packing": "documents: doc_id bigint, piece int, start bigint, length bigint, "
    "ids_crc32 bigint, sequence_id bigint, offset bigint",
    "quality_rules": "documents: doc_id bigint, n_words bigint, word_chars bigint, "
    "n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, "
    "kept boolean",
    "url_filter": "pages: page_id bigint, host string, path string, rule string, verdict string",
    "embedding_dedup": "embeddings: vec_id bigint, n_links bigint, component_id bigint, "
    "kept boolean",
    "token_counts": "documents: doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    "source_mixing": "documents: doc_id bigint, size bigint, source_size bigint, target double, "
    "taken bigint",
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_job(name):
        df = getattr(queries, name)(spark.newSession(), data_dir)
        return df, df.toArrow()

    with ThreadPoolExecutor() as pool:
        return dict(zip(EXPECTED_SCHEMAS, pool.map(run_job, EXPECTED_SCHEMAS)))


@pytest.fixture(scope="module")
def texts(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


def encode_texts(texts, tokenizer_name):
    tokenizer = Tokenizer.from_file(recipe.tokenizer_path(tokenizer_name))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_job_matches_schema_and_covers_all_ids_without_cross_join(
    results, data_dir, name
):
    (df, arrow_table), (table_name, schema_prefix) = results[name], EXPECTED_SCHEMAS[
        name
    ].split(": ")
    assert ", ".join(map(" ".join, df.dtypes)).startswith(schema_prefix)
    input_ids = pq.read_table(f"{data_dir}/{table_name}.parquet")[df.columns[0]]
    assert set(arrow_table[0].to_pylist()) == set(input_ids.to_pylist())
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(df)
    )


@pytest.mark.parametrize("name", ["license_scan", "quality_rules", "url_filter"])
def test_jvm_only_jobs_have_no_python_operators(results, name):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", physical_plan(results[name][0])
    )


def test_cli_exposes_all_jobs_and_persists_cache_dir(spark, data_root, tmp_path):
    assert set(cli.JOBS) == set(EXPECTED_SCHEMAS)
    paths = {
        "data": data_root / "sf0.001",
        "output": tmp_path / "o",
        "cache-dir": tmp_path / "c",
    }
    cli.main(
        ["token_counts", *(f"--{option}={path}" for option, path in paths.items())]
    )
    assert 0 < len(pq.read_table(tmp_path / "c")) < len(pq.read_table(tmp_path / "o"))


def test_jaccard_join_matches_reference_sql(results, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(queries.JACCARD_JOIN_SQL).to_arrow_table()
    assert_same_table(results["jaccard_join"][1], expected)


def test_classifier_is_accurate_on_held_out_documents(results, data_dir):
    labels = pq.read_table(f"{data_dir}/labels.parquet")
    rows = (
        results["quality_classifier"][1]
        .join(labels, "doc_id", join_type="inner")
        .to_pylist()
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row["predicted"] == row["quality"] for row in rows if row["held_out"]])
        > 0.97
    )


def test_quality_rules_agree_with_labels(results, data_dir):
    labels = pq.read_table(f"{data_dir}/labels.parquet")
    rows = (
        results["quality_rules"][1]
        .join(labels, "doc_id", join_type="inner")
        .to_pylist()
    )
    assert (
        np.mean(
            [row["kept"] == row["quality"] for row in rows if not row["base_failed"]]
        )
        > 0.97
    )


def test_token_counts_match_reference_tokenizer(results, texts):
    expected = {
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in encode_texts(texts, recipe.COUNTING_TOKENIZER).items()
    }
    assert {
        tuple(row.values()) for row in results["token_counts"][1].to_pylist()
    } == expected


def test_packing_preserves_token_ids_with_high_utilization(results, texts):
    expected = {
        (doc_id, start // 4096, start, len(chunk), zlib.crc32(chunk))
        for doc_id, ids in encode_texts(texts, recipe.PACKING_TOKENIZER).items()
        for start in range(0, len(ids) + 1, 4096)
        for chunk in [np.array([*ids, 1], "<u4")[start : start + 4096]]
    }
    rows = results["best_fit_packing"][1].to_pylist()
    assert {tuple(row.values())[:5] for row in rows} == expected
    assert sum(row["length"] for row in rows) > 0.99 * 4096 * len(
        {r["sequence_id"] for r in rows}
    )


def test_source_mixing_meets_targets_within_tolerance(results):
    rows = results["source_mixing"][1].to_pylist()
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row["source"]] += row["taken"]
    assert dict(sampled_sizes) == pytest.approx(
        {row["source"]: row["target"] for row in rows}, rel=0.01
    )
    assert sampled_sizes.total() == pytest.approx(
        1.5 * sum(row["size"] for row in rows), rel=0.001
    )
