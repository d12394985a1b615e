"""Corpus jobs that run each operator with production settings on a directory of Parquet tables.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length

from runrate.llm import recipe
from runrate.llm.embedding_dedup import embedding_groups
from runrate.llm.expressions import document_text
from runrate.llm.jaccard_join import jaccard_groups
from runrate.llm.licenses import scan_licenses
from runrate.llm.line_dedup import dedup_lines
from runrate.llm.quality_classifier import fit_quality_model, score_quality
from runrate.llm.recipe import read_corpus_table
from runrate.llm.token_counts import count_tokens
from runrate.llm.url_filter import apply_url_rules, filter_urls, fit_url_model
from runrate.sources.scratch import scratch_folder

# DuckDB reference query for ``jaccard_join``. Assumes unique ids and is not designed to scale.
JACCARD_JOIN_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document by exact phrase and template matching."""
    licenses_df = scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), wrapped=True
    )
    return licenses_df.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    groups_df = jaccard_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.select("doc_id", "n_shingles", "component_id", "n_links")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    deduped_df = dedup_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "text", "n_removed_lines", "removed_blocks")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for model evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, fit_quality_model(docs, labels.filter(~_is_holdout()))
    )
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return recipe.build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, similarity to trusted text and ``kept`` flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = recipe.apply_quality_recipe(docs, labels)
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to a model trained on rule-labeled URLs."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = fit_url_model(apply_url_rules(pages, recipe.URL_RULES))
    classified_df = filter_urls(pages, recipe.URL_RULES, model)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors using a cosine similarity threshold of 0.95."""
    groups_df = embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))
    return groups_df.select("vec_id", "n_links", "component_id", "kept")


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. Set ``cache_dir`` to reuse counts across runs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts_df = count_tokens(
        docs.withColumn("n_bytes", octet_length(document_text()).cast("long")),
        recipe.tokenizer_path(recipe.COUNTING_TOKENIZER),
        cache_dir or scratch_folder(spark, "token-counts"),
    )
    over_limit = (col("n_tokens") > recipe.TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    mix_df = recipe.build_training_mix(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
