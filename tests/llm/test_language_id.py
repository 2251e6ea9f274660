"""Tests for language identification with the byte-level convolutional network."""

import numpy as np
import pyarrow as pa
import pytest

from lagwood.llm.byte_network import ByteNetwork
from lagwood.llm.language_id import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    keeps_clashing_columns,
    random_text,
    table,
    with_clashing_columns,
)

LABELLED_SCHEMA = DOCUMENTS_SCHEMA.append(pa.field("lang", pa.string()))
# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "ka": ["kat", "mos", "lir"],
    "ta": ["tak", "som", "ril"],
    "ру": ["при", "вет", "мир"],
}
FAST_TRAINING_OPTIONS = {"max_rows": 150, "steps": 120}


@pytest.fixture(scope="module")
def labelled(spark):
    langs = ["ka"] * 400 + ["ta"] * 60 + ["ру"] * 10
    rows = [
        (n, random_text(n, 20, SYLLABLES[lang]), lang) for n, lang in enumerate(langs)
    ]
    rows += [*rows[:5], (None, None, "ka"), (1, "123", "xx"), (2, "a", None)]
    return table(spark, rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, **FAST_TRAINING_OPTIONS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, (1, 3), 4, 5, seed=0)
    network.weights = {
        k: v + 0.1 * rng.normal(size=v.shape) for k, v in network.weights.items()
    }
    network.weights["filters"] *= network.mask
    windows = rng.integers(0, 12, (6, 10))
    labels = rng.integers(0, 3, 6)

    def compute_loss():
        pooled = network._convolve(windows)[2].max(axis=0)
        return -np.log(network._classify(pooled)[1][np.arange(6), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        base_loss = compute_loss()
        step = 1e-7 * np.sign(gradient)
        network.weights[name] += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name
        network.weights[name] -= step


def test_identifies_unseen_texts_including_rare_languages(spark, model):
    langs = list(SYLLABLES) * 30
    texts = [
        random_text(1000 + n, 12, SYLLABLES[lang]).title()
        for n, lang in enumerate(langs)
    ]
    predictions = collect_by_id(identify_language(documents(spark, texts), model))
    assert model.languages == tuple(SYLLABLES)
    assert [predictions[n].lang_pred for n in range(90)] == langs


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{random_text(0, 10_000, SYLLABLES['ka'])} {random_text(1, 30_000, SYLLABLES['ta'])}"
    prediction = identify_language(documents(spark, [text]), model).first()
    assert prediction.lang_pred == "ta" and prediction.score == pytest.approx(
        0.75, abs=0.03
    )


def test_model_is_independent_of_partitioning(labelled, model):
    refitted_model = fit_language_model(
        labelled.repartition(3), **FAST_TRAINING_OPTIONS
    )
    assert np.array_equal(
        refitted_model.network.weights["filters"], model.network.weights["filters"]
    )


def test_handles_edge_case_texts_duplicate_rows_and_extra_columns(spark, model):
    docs = with_clashing_columns(
        table(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2)
    )
    predictions = identify_language(docs, model).collect()
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    for row in predictions:
        assert (
            (row.lang_pred != "und")
            == any(map(str.isalpha, row.text or ""))
            == (row.score > 0)
        )
        assert row.score <= 1 and keeps_clashing_columns(row)


def test_filter_drops_other_language_low_confidence_and_non_alphabetic_texts(
    spark, model
):
    ka, ta, cyrillic = (
        random_text(5, 50, syllables) for syllables in SYLLABLES.values()
    )
    docs = documents(
        spark, [ka, ta, f"{ka} {ta} {cyrillic[: len(ka) // 2]}", "42", None]
    )
    assert set(collect_by_id(filter_by_language(docs, model))) == {0, 1, 2}
    assert set(
        collect_by_id(filter_by_language(docs, model, languages=["ka"], min_score=0.9))
    ) == {0}


def test_handles_empty_training_and_inference_inputs(spark, model):
    untrained_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, ["kat", "1"])
    assert {
        row.lang_pred for row in identify_language(docs, untrained_model).collect()
    } == {"und"}
    assert set(collect_by_id(filter_by_language(docs, untrained_model))) == {0}
    assert identify_language(documents(spark, []), model).count() == 0
