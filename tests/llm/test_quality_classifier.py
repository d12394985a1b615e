import numpy as np
import pyarrow as pa
import pytest

from runrate.llm.additive_model import fit_additive_model
from runrate.llm.quality_classifier import fit_quality_model, score_quality
from runrate.llm.sampling import sample_by_hash
from runrate.llm.text_features import FEATURES, extract_text_features
from runrate.sources.tables import literal_table
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_numbered_documents, prose


def labels(spark, rows):
    return literal_table(spark, "doc_id long, quality int", rows)


def test_text_features_match_hand_computed_values():
    empty_features, features = extract_text_features(
        pa.array(["", "Go go GO!\nlonger #1\nlonger #1"])
    )
    assert not empty_features.any()
    expected = {
        "upper_share": 3 / 29,
        "symbol_share": 2 / 29,
        "n_words": 7,
        "mean_word_bytes": 23 / 7,
        "short_word_share": 5 / 7,
        "distinct_word_share": 4 / 7,
        "stutter_share": 1 / 7,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 1 / 3,
    }
    assert {name: features[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )


def test_additive_model_needs_pairwise_term_to_learn_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, size=(4000, 4))
    true_labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def held_out_accuracy(model):
        return np.mean(
            (model.probabilities(features[3000:]) >= 0.5) == true_labels[3000:]
        )

    train_data = features[:3000], true_labels[:3000]
    pairwise_model, main_effects_model = (
        fit_additive_model(*train_data, n_pairs=count) for count in (1, 0)
    )
    assert list(pairwise_model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
    assert held_out_accuracy(pairwise_model) > 0.95
    assert held_out_accuracy(main_effects_model) < 0.6


def test_detects_low_quality_text_in_unlabeled_documents(spark):
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:9] * 40,
    )
    true_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(600)]
    texts = [
        prose(n, 40 + n % 90) if is_clean else corruptions[n % 3](prose(n))
        for n, is_clean in true_labels
    ]
    docs_df = make_numbered_documents(spark, texts)
    model = fit_quality_model(
        docs_df, labels(spark, true_labels[:400]), max_examples=300
    )
    assert (
        collect_sorted(score_quality(docs_df, model), "doc_id", "predicted")[400:]
        == true_labels[400:]
    )


def test_invalid_or_conflicting_labels_give_neutral_scores(spark):
    docs_df = make_numbered_documents(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(
        docs_df, labels(spark, [(None, 1), (0, None), (1, 7), (2, 0), (2, 1)])
    )
    assert set(collect_sorted(score_quality(docs_df, model), "score", "predicted")) == {
        (0.5, 1)
    }


def test_duplicate_training_rows_do_not_change_single_class_scores(spark):
    docs_df = make_numbered_documents(spark, EDGE_CASE_TEXTS)
    labels_df = labels(spark, [(0, 0), (3, 0), (5, 0)])
    baseline_scores = collect_sorted(
        score_quality(docs_df, fit_quality_model(docs_df, labels_df)), "doc_id", "score"
    )
    model = fit_quality_model(docs_df.union(docs_df), labels_df.union(labels_df))
    assert (
        collect_sorted(score_quality(docs_df, model), "doc_id", "score")
        == baseline_scores
    )
    assert all(0 < score < 0.5 for _, score in baseline_scores)


@pytest.mark.parametrize("n_rows", [0, 30, 20_000])
def test_hash_sample_has_expected_size_and_is_independent_of_partitioning(
    spark, n_rows
):
    single_partition_sample, multi_partition_sample = (
        collect_sorted(
            sample_by_hash(spark.range(n_rows, numPartitions=n_partitions), "id", 50)
        )
        for n_partitions in (1, 5)
    )
    assert single_partition_sample == multi_partition_sample
    assert len(single_partition_sample) == min(n_rows, 50)
