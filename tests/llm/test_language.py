"""Tests for language identification: GRU gradients and accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cohortspark.llm import jobs
from cohortspark.llm.gru import ByteGru
from cohortspark.llm.language import LanguageModel, language_spans, with_language
from cohortspark.operators.rows import create_literal_df
from tests.llm.corpus import collect_by_doc_id, documents
from tests.support import collect_sorted_rows

# Two synthetic languages with the same letters in opposite orders, so the network can only
# distinguish them by conditioning on the previous byte.
RISING, FALLING = "abcé", "écba"


def sentence(rng, letters, n_words):
    return " ".join((letters * 4)[rng.randrange(4) :][:8] for _ in range(n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)
    rows = [(sentence(rng, RISING, 40), "up") for _ in range(90)]
    rows += [(sentence(rng, FALLING, 40), "down") for _ in range(10)]
    rows += [(None, "up"), ("123", "digits"), ("abc", None), *rows[:1] * 50]
    return create_literal_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled, excerpts_per_language=20)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(3 * weights.astype(float) for weights in ByteGru.random(3, 4, rng))
    )
    sequences = rng.integers(0, 5, (4, 7))
    labels = np.array([0, 2, 1, 2])

    def loss(candidate):
        return -np.log(
            candidate.probabilities(sequences)[:, labels, np.arange(4)]
        ).mean()

    for name, gradient in network.gradients(sequences, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + s * delta})
            for s in (1, -1)
        )
        assert (loss(plus) - loss(minus)) / 2 == pytest.approx(
            (gradient * delta).sum(), 1e-5, 1e-15
        )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    rng = random.Random(9)
    mixed_text = sentence(rng, RISING, 5_000) + sentence(rng, FALLING, 15_000)
    texts = [sentence(rng, RISING, 3), mixed_text, None, "", "12 + 3 € 🦜"]
    rows = sorted(with_language(documents(spark, texts), model).collect())
    assert model.languages == ("down", "up")
    assert [row.lang_pred for row in rows] == ["up", "down", "und", "und", "und"]
    assert [row.score for row in rows] == pytest.approx([1, 0.75, 0, 0, 0], abs=0.05)
    assert sum(rows[1].lang_probabilities.values()) == pytest.approx(1)


def test_spans_detect_language_boundaries(spark, model):
    rng = random.Random(10)
    first = sentence(rng, RISING, 50)
    second = sentence(rng, FALLING, 50)
    docs = documents(spark, [f"{first} {second}", None])
    spans, null_text_spans = collect_by_doc_id(
        docs.withColumn("spans", language_spans("text", model)), "spans"
    )
    predicted = [span.lang for span in spans for _ in range(span.start, span.end)]
    expected = ["up"] * len(first) + ["down"] * (len(second) + 1)
    assert sum(a == b for a, b in zip(predicted, expected, strict=True)) > 0.93 * len(
        expected
    )
    assert null_text_spans == []


def test_training_is_invariant_to_partitioning_and_duplicates(labelled, model):
    retrained = LanguageModel.fit(
        labelled.distinct().repartition(7), excerpts_per_language=20
    )
    assert all(map(np.array_equal, retrained.network, model.network))


def test_model_fit_without_labels_predicts_undetermined(spark, labelled):
    empty_model = LanguageModel.fit(labelled.filter("lang IS NULL"))
    predictions_df = with_language(documents(spark, ["words"]), empty_model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_predicts_held_out_documents_without_label_leakage(spark, medium, tmp_path):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    true_labels = dict(collect_sorted_rows(docs, "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    masked_lang = when(col("doc_id").isin(held_out_ids), "hidden").otherwise(
        col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.predicted_languages(spark, tmp_path).filter("held_out").collect()
    assert {row.doc_id for row in rows} == held_out_ids
    assert all("hidden" not in (row.lang_probabilities or ()) for row in rows)
    assert np.mean([row.lang_pred == true_labels[row.doc_id] for row in rows]) > 0.97
