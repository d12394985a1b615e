"""Score document quality with an additive model trained on labelled documents.

The model only uses the output of ``extract_text_features``. Its lookup tables are a few hundred
kilobytes and are serialized with the tasks, so scoring is a single pass with no shuffle.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from runrate.llm.additive_model import AdditiveModel, fit_additive_model
from runrate.llm.batches import make_arrow_udf, map_text_batches
from runrate.llm.expressions import document_text
from runrate.llm.sampling import sample_by_hash
from runrate.llm.text_features import FEATURES, extract_text_features


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> AdditiveModel:
    """Fit a model that predicts ``quality`` from the ``text`` of ``docs``.

    ``labels`` holds a ``quality`` of 0 or 1 per ``doc_id``. At most ``max_examples`` labelled
    documents are used, sampled by hash. Labels with a null id or any other value are ignored, as
    are ids with conflicting labels. Duplicate rows count once.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = sample_by_hash(valid_labels, "doc_id", max_examples)
    texts = docs.select("doc_id", document_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    hashed_texts = texts.withColumn("lot", xxhash64("doc_id", "text"))
    features_df = map_text_batches(
        hashed_texts,
        _extract_batch_features,
        "lot long, label double, features array<double>",
    )
    examples = features_df.distinct().orderBy("lot").limit(max_examples).toArrow()
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, examples["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` to each document (``text``).

    A score of exactly 0.5 predicts 1. A model fitted on no examples gives every document that score.
    Null texts are scored as empty strings, and identical texts get identical scores.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    scores = make_arrow_udf(docs.sparkSession, score_batch, "double")(document_text())
    predicted = (col("score") >= 0.5).cast("int")
    return docs.withColumn("score", scores).withColumn("predicted", predicted)


def _extract_batch_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    features = pa.array(
        list(extract_text_features(batch["text"])), pa.list_(pa.float64())
    )
    return batch.select(["lot", "label"]).append_column("features", features)
