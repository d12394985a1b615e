"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns. Operators only read id, text and source, so any other
column passes through regardless of its name and may contain nulls. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, min_by, struct, to_json, when

from runrate.llm import cli, recipe
from runrate.llm.expressions import WORD_PATTERN
from runrate.llm.jaccard_join import jaccard_groups
from runrate.llm.line_dedup import dedup_lines
from runrate.llm.mixing import explode_copies
from runrate.sources.scratch import materialize_result

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules, including duplicates. Null and empty texts fail."""
    labels = recipe.read_corpus_table(spark, sf_dir, "labels")
    return _unpack_passthrough_columns(
        recipe.apply_quality_recipe(_pack_passthrough_columns(docs), labels).filter(
            "kept"
        ),
        docs,
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks that appear in an earlier document, and drop documents left empty as a result.

    ``n_chars`` is recomputed when the text changes. Texts that were already null or empty are kept.
    """
    is_unchanged = col("n_removed_lines") == 0
    cleaned = dedup_lines(_pack_passthrough_columns(docs)).filter(
        is_unchanged | col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length("text"))
        cleaned = cleaned.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unpack_passthrough_columns(cleaned, docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group. A text with no words is its own group."""
    representatives = jaccard_groups(_pack_passthrough_columns(docs)).filter("is_first")
    # Both branches select the same columns so that they reuse a single shuffle of the texts.
    singletons, linked = (
        _unpack_passthrough_columns(representatives.filter(predicate), docs)
        for predicate in ("n_links = 0", "n_links > 0")
    )
    # Rows with the same id and text are all marked is_first, so break ties on the other columns.
    min_row = min_by(struct("*"), to_json(struct("*")))
    return singletons.union(
        linked.groupBy("doc_id", "text").agg(min_row.alias("row")).select("row.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the mix weights, emitting each row zero, one or two times with the same id."""
    return _unpack_passthrough_columns(
        explode_copies(recipe.build_training_mix(_pack_passthrough_columns(docs))), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Each copy of a document is packed separately."""
    return recipe.build_packing_manifest(docs)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet and deleted once the next output is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return recipe.read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest passthrough columns in the ``others`` struct so that operators can't overwrite them."""
    passthrough = struct("*").dropFields("text")
    return docs.select(*_OPERATOR_INPUT_COLUMNS, passthrough.alias("others"))


def _unpack_passthrough_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """Flatten the ``others`` struct in ``packed`` to restore the columns of ``docs``."""
    return packed.select(
        *(
            (
                name
                if name in _OPERATOR_INPUT_COLUMNS
                else col("others").getField(name).alias(name)
            )
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    cli.main(jobs={"run": run})
