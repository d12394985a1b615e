"""Production settings shared by the standalone jobs and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from runrate.llm.mixing import mix_sources, assign_round_robin_weights
from runrate.llm.packing import tokenize_and_chunk, pack_chunks
from runrate.llm.quality_rules import apply_quality_rules, fit_log_ratios
from runrate.llm.url_filter import ALLOW, BLOCK
from runrate.sources import filesystem

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2

_ROW_GROUP_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    # Spark can't split a single row group, so repartition to use all cores.
    if (
        len(df.inputFiles()) == 1
        and filesystem.size_in_bytes(spark, path) <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(tokenizer_dir, file_name)


def apply_quality_recipe(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply the quality rules, using documents labeled high quality as the trusted set."""
    return apply_quality_rules(
        docs, fit_log_ratios(docs, labels.filter(col("quality") == 1))
    )


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Return the documents with their number of ``copies`` in the training mix."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the sequences, with its token ids replaced by a checksum."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = tokenize_and_chunk(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
