"""Cached token counting, so each distinct text is encoded once per tokenizer version.

The cache is an append-only Parquet dataset of content ``digest`` and ``n_tokens``, partitioned by
``tokenizer`` digest. Duplicate entries written by concurrent runs are harmless.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, make_valid_utf8

from runrate.llm.batches import map_text_batches
from runrate.llm.expressions import digest, document_text
from runrate.llm.joins import salted_lookup, restore_columns, namespace_columns
from runrate.llm.tokenizer import Vocabulary
from runrate.sources import filesystem
from runrate.sources.scratch import materialize
from runrate.sources.tables import literal_table

_CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Add ``n_tokens`` to each document (``doc_id``, ``text``) and append new counts to the cache.

    Normalization is limited to changes that affect no tokenizer's count: null text becomes an empty
    string (0 tokens), and invalid UTF-8 bytes become replacement characters. Duplicate texts are
    encoded once, but every input row is returned. Counts do not depend on document ids.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.read(tokenizer_path)
    cache_path = f"{cache_dir}/tokenizer={vocabulary.version}"
    content = make_valid_utf8(document_text())
    keyed_df = namespace_columns(
        docs, doc_id=col("doc_id"), digest=digest(content), text=content
    )

    digests_df = materialize(keyed_df.groupBy("digest").agg(count("*").alias("n_rows")))
    cache_misses = materialize(
        digests_df.join(_read_cache(spark, cache_path), "digest", "anti").select(
            "digest"
        )
    )
    if not cache_misses.isEmpty():
        # If the cache misses fit in a broadcast, Spark runs the semi join before shuffling text.
        deduped_df = keyed_df.groupBy("digest").agg(first("text").alias("text"))
        _compute_token_counts(
            deduped_df.join(cache_misses, "digest", "semi"), vocabulary
        ).write.parquet(cache_path, "append")

    cache_df = (
        _read_cache(spark, cache_path)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    counts_df = salted_lookup(
        keyed_df, digests_df.join(cache_df, "digest", "left"), "digest", "doc_id"
    )
    return restore_columns(counts_df, "n_tokens")


def _read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    if not filesystem.matching_paths(spark, cache_path):
        return literal_table(spark, _CACHE_SCHEMA)
    return spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)


def _compute_token_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, offsets = broadcast_vocabulary.value.encode(batch["text"])
        return pa.record_batch(
            {"digest": batch["digest"], "n_tokens": np.diff(offsets)}
        )

    return map_text_batches(texts, count_batch_tokens, _CACHE_SCHEMA)
