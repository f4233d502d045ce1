"""Tests for the byte-level language classifier: training, generalisation and full-text inference."""

from dataclasses import astuple

import numpy as np
import pytest

from buycast.llm import queries
from buycast.llm.language import (
    ByteNetwork,
    LanguageModel,
    LanguageTrainingConfig,
    train_network,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    edge_case_texts,
    generate_words,
)

FAST_TRAINING = LanguageTrainingConfig(texts_per_language=20, steps_per_language=40)
TO_GREEK = {ord("a") + n: ord("α") + n for n in range(26)}


def make_latin_text(seed, count=40):
    return " ".join(generate_words(seed, count))


def make_greek_text(seed, count=40):
    return make_latin_text(seed, count).translate(TO_GREEK)


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        make_text(seed)
        for seed in range(200)
        for make_text in (make_latin_text, make_greek_text)
    ]
    texts += [None, "", "no label"]
    language_expr = (
        "IF(doc_id = 402, NULL, IF(doc_id % 2 = 0, 'latin', 'greek')) AS lang"
    )
    return make_documents(spark, texts).selectExpr("*", language_expr)


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled, FAST_TRAINING)


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    ground_truth_df = queries.read_table(spark, medium_dir, "documents")
    predictions = (
        queries.document_languages(spark, medium_dir)
        .join(ground_truth_df, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == ground_truth_df.count()
        and 0.1 < len(held_out) / len(predictions) < 0.3
    )
    assert (held_out.lang == held_out.lang_pred).mean() >= 0.98
    assert predictions.score.between(0, 1).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 255, (6, 64), np.uint8)
    labels = np.arange(6) % 3
    trained = train_network(
        windows, labels, LanguageTrainingConfig(steps_per_language=1)
    )
    # Add noise to break pooling ties, where the gradient is undefined.
    parameters = [
        values + rng.normal(0, 0.1, values.shape) for values in astuple(trained)
    ]
    network = ByteNetwork(*parameters)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for values, gradient in zip(parameters, network.gradients(windows, labels)):
        step = rng.normal(0, 1e-8, values.shape)
        loss_before = compute_loss()
        values += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rows = collect_sorted_by_id(
        model.identify(
            make_documents(
                spark, [f"{make_greek_text(1, 2_000)} {make_latin_text(2, 9_000)}"]
            )
        )
    )
    assert rows[0]["lang_pred"] == "latin" and 0.55 < rows[0]["score"] < 0.85


def test_fit_is_invariant_to_partitioning_and_duplicates(labelled, model):
    retrained = LanguageModel.fit(
        labelled.union(labelled).repartition(7), FAST_TRAINING
    )
    assert np.array_equal(retrained.network.filters, model.network.filters)


def test_identify_handles_edge_cases(spark, model):
    predictions_df = model.identify(
        make_documents(spark, edge_case_texts(), clashing=True)
    )
    rows = collect_sorted_by_id(predictions_df)
    assert [(row["lang_pred"], row["score"]) for row in rows[:4]] == [("und", 0)] * 4
    assert len(rows) == 11 and all(
        row["lang_pred"] in model.languages for row in rows[4:]
    )
    assert_extra_columns_preserved(predictions_df, "score")


def test_predicts_undetermined_without_training_data(spark, labelled):
    untrained = LanguageModel.fit(labelled.limit(0))
    assert (
        untrained.identify(make_documents(spark, ["some text"])).first().lang_pred
        == "und"
    )
    assert untrained.identify(make_documents(spark, [])).isEmpty()


def test_fit_rejects_too_many_languages(labelled):
    with pytest.raises(ValueError, match="more than 5 languages"):
        LanguageModel.fit(
            labelled, LanguageTrainingConfig(max_languages=5), language_column="doc_id"
        )
