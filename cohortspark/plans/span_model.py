"""Jobs that train a span model on the annotated texts and apply it to the clinical notes."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    inline,
    isnull,
    size,
    transform,
)

from cohortspark.functions.arrays import count_leading
from cohortspark.functions.concepts import rule_extractor
from cohortspark.functions.text import text_between
from cohortspark.models.stay_classifier import aggregate_by_patient
from cohortspark.models.tagger import SpanTagger
from cohortspark.models.tagger_training import train_tagger
from cohortspark.operators.joins import with_exists_flag
from cohortspark.operators.scores import exact_span_scores
from cohortspark.plans.corpus import TOKEN_BUDGET, training_fragments
from cohortspark.plans.inputs import Screening, read_infusion_codes
from cohortspark.scratch import materialize, resolve_output_dir
from cohortspark.sources.standoff import read_corpus
from cohortspark.sources.store import publish
from cohortspark.sources.tables import Source, read_notes, read_table
from cohortspark.sources.vocabulary import read_drugs
from cohortspark.study import INFUSION_CODE, Features

logger = logging.getLogger(__name__)

EPOCHS = 2
LEARNING_RATE = 0.25
SEED = 0


def span_model_training(
    spark: SparkSession,
    source: Source,
    *,
    training_corpus: str = "train",
    validation_corpus: str = "test",
    epochs: int = EPOCHS,
    evaluate_every: int = 1,
    token_budget: int = TOKEN_BUDGET,
    learning_rate: float = LEARNING_RATE,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Train the span model and return its predictions for each full validation document.

    Every ``evaluate_every`` epochs and at the end, exact-match precision, recall and F1 are logged
    and the model is saved with them as a new version of ``<output>/span_model``.
    """
    model_path = resolve_output_dir(spark, output, "span_model")
    validation_df = materialize(read_corpus(spark, source, validation_corpus))
    fragments = training_fragments(spark, source, corpus=training_corpus)
    models = train_tagger(fragments, epochs, token_budget, learning_rate, seed)
    for epoch, model in enumerate(models, 1):
        if epoch % evaluate_every == 0 or epoch == epochs:
            predicted = model.extractor(spark)(col("text")).alias("predicted")
            predictions = materialize(
                validation_df.select("doc_id", "spans", predicted)
            )
            overall_scores = exact_span_scores(predictions).filter(isnull("label"))
            metrics = (
                overall_scores.select("precision", "recall", "f1").first().asDict()
            )
            logger.info("Epoch %d of %d: %s", epoch, epochs, metrics)
            model.save(spark, model_path, epoch=epoch, **metrics)
    return predictions.select(
        "doc_id",
        size("spans").cast("bigint").alias("n_gold"),
        "predicted",
        size(array_intersect("predicted", "spans")).cast("bigint").alias("n_correct"),
    )


def span_model_note_mentions(
    spark: SparkSession,
    source: Source,
    *,
    saved_model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the span model on every note and report per-note agreement with the rule-based extractor.

    If ``saved_model`` is not given, a model is first trained with the default settings and saved.
    The predicted spans are published as the mention table ``<output>/model_mentions``.
    """
    text = col("note_text")
    extract_with_model = _load_or_train_tagger(
        spark, source, saved_model, output
    ).extractor(spark)
    extract_with_rules = rule_extractor(read_drugs(spark, source))
    agreed_spans = F.filter("ruled", _overlaps_prediction)
    span_texts = transform(
        "predicted", lambda span: text_between(text, span["start"], span["end"])
    )
    notes = materialize(
        read_notes(spark, source, "person_id")
        .withColumns(
            {"predicted": extract_with_model(text), "ruled": extract_with_rules(text)}
        )
        .select(
            "note_id",
            "person_id",
            "predicted",
            size("ruled").cast("bigint").alias("n_rule_mentions"),
            size(agreed_spans).cast("bigint").alias("n_agreed"),
            span_texts.alias("lexical_variant"),
        )
    )
    mentions = notes.select(
        "note_id", "person_id", inline(arrays_zip("predicted", "lexical_variant"))
    ).select("note_id", "person_id", "predicted.*", "lexical_variant")
    publish(mentions, resolve_output_dir(spark, output, "model_mentions"))
    return notes.drop("lexical_variant")


def span_model_screening(
    spark: SparkSession,
    source: Source,
    *,
    saved_model: str | None = None,
    output: str | None = None,
    features: Features | None = None,
    infusion_code: str = INFUSION_CODE,
) -> DataFrame:
    """Screen for recipients with the span model instead of rules; one row per patient with notes.

    If ``saved_model`` is not given, a span model is first trained and saved. Publishes
    ``span_model_stay_decisions`` and ``span_model_screening`` under ``output``.
    """
    extractor = _load_or_train_tagger(spark, source, saved_model, output).extractor(
        spark
    )
    screening = Screening(spark, source, features=features, extractor=extractor)
    decisions_path = resolve_output_dir(spark, output, "span_model_stay_decisions")
    screened_df = aggregate_by_patient(
        publish(screening.decisions(infusion_code), decisions_path)
    )
    patient_ids = read_table(spark, source, "note", "person_id").distinct()
    patients = (
        with_exists_flag(
            patient_ids,
            read_infusion_codes(spark, source, infusion_code),
            "person_id",
            "coded",
        )
        .join(screened_df.drop("coded", "n_recipient_stays"), "person_id", "left")
        .fillna({"n_stays": 0, "max_probability": 0.0, "recipient": False})
        .withColumn("recipient_stays", coalesce("recipient_stays", array()))
    )
    published_df = publish(
        patients, resolve_output_dir(spark, output, "span_model_screening")
    )
    logger.info(
        "Screening found %d recipients", published_df.filter("recipient").count()
    )
    return published_df


def _load_or_train_tagger(
    spark: SparkSession, source: Source, saved_model: str | None, output: str | None
) -> SpanTagger:
    if saved_model:
        return SpanTagger.load(spark, saved_model)
    fragments = training_fragments(spark, source)
    *_, model = train_tagger(fragments, EPOCHS, TOKEN_BUDGET, LEARNING_RATE, SEED)
    model.save(spark, resolve_output_dir(spark, output, "span_model"))
    return model


def _overlaps_prediction(span: Column) -> Column:
    """Check whether ``span`` overlaps a same-label span in ``predicted``, which must be sorted."""
    predicted = col("predicted")
    n_before = count_leading(predicted, lambda other: other["end"] <= span["start"])
    n_started = count_leading(predicted, lambda other: other["start"] < span["end"])
    overlapping = F.slice(predicted, n_before + 1, n_started - n_before)
    return array_contains(overlapping["label"], span["label"])
