"""Jobs that train on coded patients to classify which stays, and thus patients, had the therapy.

See :class:`cohortspark.plans.inputs.Screening` for ``concepts``, ``features`` and
``saved_mentions``, which customise the classification with study-specific rules.
"""

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    lit,
    struct,
    when,
)

from cohortspark.functions.scalars import DateLike
from cohortspark.functions.statistics import retrieval_scores
from cohortspark.models.stay_classifier import (
    INTERCEPT,
    cross_validate,
    fit_classifier,
    aggregate_by_patient,
)
from cohortspark.operators.followup import filter_to_cutoff, with_last_contact
from cohortspark.operators.joins import Lookup
from cohortspark.operators.recipients import survival_after_infusion
from cohortspark.operators.rows import quoted, aggregate_to_rows, group_with_grand_total
from cohortspark.operators.scores import classification_scores
from cohortspark.operators.survival import kaplan_meier, overall_survival_table
from cohortspark.plans.inputs import Screening, read_contact_tables
from cohortspark.scratch import materialize, resolve_output_dir
from cohortspark.sources.store import publish
from cohortspark.sources.tables import Source, read_table
from cohortspark.study import (
    COLLECTION_CODE,
    COLLECTION_CONCEPTS,
    COLLECTION_FEATURES,
    CONCEPTS,
    CUTOFF,
    INFUSION_CODE,
    Concepts,
    Features,
)

logger = logging.getLogger(__name__)

_LABEL_COLUMNS = ("visit_occurrence_id", "person_id", "in_training", "label")


def stay_classifier(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    saved_model: str | None = None,
    concepts: Concepts = CONCEPTS,
    features: Features | None = None,
    saved_mentions: str | None = None,
    infusion_code: str = INFUSION_CODE,
) -> DataFrame:
    """Score every screened stay with a model trained on the stays of coded patients.

    The model is saved to ``<output>/stay_model``. Pass that directory as ``saved_model`` to score
    without retraining.
    """
    screening = Screening(spark, source, concepts, features, saved_mentions)
    predictions = screening.decisions(
        infusion_code, resolve_output_dir(spark, output, "stay_model"), saved_model
    )
    return predictions.select(*_LABEL_COLUMNS, "probability", "predicted")


def recipient_screening(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    saved_model: str | None = None,
    concepts: Concepts = CONCEPTS,
    features: Features | None = None,
    saved_mentions: str | None = None,
    infusion_code: str = INFUSION_CODE,
) -> DataFrame:
    """Identify therapy recipients from raw notes, returning one prediction per patient.

    Publishes ``stay_model``, ``stay_decisions`` and ``recipient_screening`` under ``output``.
    """
    screening = Screening(spark, source, concepts, features, saved_mentions)
    predictions = screening.decisions(
        infusion_code, resolve_output_dir(spark, output, "stay_model"), saved_model
    ).select(*_LABEL_COLUMNS, "probability", "predicted")
    predictions = publish(
        predictions, resolve_output_dir(spark, output, "stay_decisions")
    )
    patients = aggregate_by_patient(predictions).drop("recipient_stays")
    published = publish(
        patients, resolve_output_dir(spark, output, "recipient_screening")
    )
    logger.info("Screening found %d recipients", published.filter("recipient").count())
    return published


def custom_study_screening(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    drugs: Collection[str] | None = None,
    concepts: Concepts = COLLECTION_CONCEPTS,
    headings: Mapping[str, str] | None = None,
    features: Features = COLLECTION_FEATURES,
    procedure_code: str = COLLECTION_CODE,
) -> DataFrame:
    """Run end-to-end screening on raw notes for a custom study (cell collection by default).

    Each stay lists its active features and flags whether its patient is a predicted recipient.
    Stays are published as ``custom_study_screening`` and patients as ``custom_study_patients``.
    """
    screening = Screening(
        spark, source, concepts, features, drugs=drugs, headings=headings
    )
    names_if_active = [when(col(quoted(name)), name) for name in sorted(features)]
    active_features = array_compact(array(*names_if_active)).alias("features")
    stays = screening.decisions(procedure_code).select(
        *_LABEL_COLUMNS, active_features, "probability", "predicted"
    )
    patients = aggregate_by_patient(stays).drop("recipient_stays")
    patients = publish(
        patients, resolve_output_dir(spark, output, "custom_study_patients")
    )
    recipient_lookup = Lookup.of(patients.filter("recipient").select("person_id"))
    flagged_stays = recipient_lookup.mark(stays, "person_id", "patient_found")
    return publish(
        flagged_stays, resolve_output_dir(spark, output, "custom_study_screening")
    )


def recipient_counts(
    spark: SparkSession,
    source: Source,
    *,
    concepts: Concepts = CONCEPTS,
    features: Features | None = None,
    saved_mentions: str | None = None,
    infusion_code: str = INFUSION_CODE,
) -> DataFrame:
    """Count coded patients, predicted recipients and uncoded recipients per hospital and overall."""
    screening = Screening(spark, source, concepts, features, saved_mentions)
    sites = read_table(spark, source, "visit", "visit_occurrence_id", "care_site_id")
    patients_by_site = (
        screening.decisions(infusion_code)
        .join(sites, "visit_occurrence_id", "left")
        .groupBy("care_site_id", "person_id", "in_training")
        .agg(count("*").alias("n_stays"), bool_or("predicted").alias("predicted"))
    )
    is_coded = col("in_training")
    predicted = col("predicted")
    person_id = col("person_id")
    return group_with_grand_total(patients_by_site, "care_site_id").agg(
        coalesce(F.sum("n_stays"), lit(0)).alias("n_stays"),
        count_distinct(person_id).alias("n_patients"),
        count_distinct(when(is_coded, person_id)).alias("n_coded"),
        count_distinct(when(predicted, person_id)).alias("n_recipients"),
        count_distinct(when(predicted & ~is_coded, person_id)).alias(
            "n_uncoded_recipients"
        ),
    )


def stay_classifier_validation(
    spark: SparkSession,
    source: Source,
    *,
    folds: int = 5,
    seed: int = 0,
    output: str | None = None,
    concepts: Concepts = CONCEPTS,
    features: Features | None = None,
    saved_mentions: str | None = None,
    infusion_code: str = INFUSION_CODE,
) -> DataFrame:
    """Return out-of-fold predictions for the training stays, with folds grouped by patient.

    Precision, recall, F1 and area under the ROC curve, per fold and overall, are logged and
    published as ``<output>/stay_classifier_scores``.
    """
    screening = Screening(spark, source, concepts, features, saved_mentions)
    training = materialize(screening.training_stays(infusion_code))
    predictions = cross_validate(training, folds, seed, list(screening.rules)).select(
        "visit_occurrence_id", "person_id", "label", "fold", "probability", "predicted"
    )
    path = resolve_output_dir(spark, output, "stay_classifier_scores")
    for scores in publish(classification_scores(predictions, "fold"), path).collect():
        logger.info("Validation: %s", scores.asDict())
    return predictions


def screening_thresholds(
    spark: SparkSession,
    source: Source,
    *,
    thresholds: Sequence[float] = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9),
    folds: int = 5,
    seed: int = 0,
    concepts: Concepts = CONCEPTS,
    features: Features | None = None,
    saved_mentions: str | None = None,
    infusion_code: str = INFUSION_CODE,
) -> DataFrame:
    """Evaluate each decision threshold on out-of-fold predictions for held-out patients' stays."""
    screening = Screening(spark, source, concepts, features, saved_mentions)
    training = materialize(screening.training_stays(infusion_code))
    label = col("label")

    def confusion_counts(threshold: float) -> Column:
        predicted = col("probability") >= threshold
        return struct(
            lit(float(threshold)).alias("threshold"),
            count_if(predicted & label).alias("tp"),
            count_if(predicted & ~label).alias("fp"),
            count_if(~predicted & label).alias("fn"),
        )

    predictions = cross_validate(training, folds, seed, list(screening.rules))
    report = aggregate_to_rows(predictions, map(confusion_counts, thresholds))
    return report.withColumns(retrieval_scores(col("tp"), col("fp"), col("fn")))


def screened_recipient_survival(
    spark: SparkSession,
    source: Source,
    *,
    concepts: Concepts = CONCEPTS,
    features: Features | None = None,
    saved_mentions: str | None = None,
    infusion_code: str = INFUSION_CODE,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Estimate the survival of predicted recipients, stratified by coded versus uncoded.

    Time is measured from the start of a patient's first predicted therapy stay up to the cutoff.
    A difference between the curves indicates that a cohort built from codes alone is biased.
    """
    screening = Screening(spark, source, concepts, features, saved_mentions)
    persons, visits, notes, lab_results = read_contact_tables(spark, source)
    started_visits = filter_to_cutoff(visits, "visit_start_datetime", cutoff).drop(
        "person_id"
    )
    recipients = (
        screening.decisions(infusion_code)
        .filter("predicted")
        .join(started_visits, "visit_occurrence_id")
        .groupBy("person_id", col("in_training").alias("coded"))
        .agg(F.min("visit_start_datetime").alias("infusion_datetime"))
    )
    contacts = with_last_contact(persons, visits, notes, lab_results, cutoff)
    subjects = survival_after_infusion(recipients, contacts)
    return overall_survival_table(kaplan_meier(subjects, "coded"), "coded")


def screening_feature_weights(
    spark: SparkSession,
    source: Source,
    *,
    concepts: Concepts = CONCEPTS,
    features: Features | None = None,
    saved_mentions: str | None = None,
    infusion_code: str = INFUSION_CODE,
) -> DataFrame:
    """Return the odds ratio of each screening feature, adjusted for all other features."""
    screening = Screening(spark, source, concepts, features, saved_mentions)
    training = materialize(screening.training_stays(infusion_code))
    feature_names = list(screening.rules)
    model = fit_classifier(training, feature_names)
    counts = training.agg(
        *[count_if(quoted(name)).alias(name) for name in feature_names],
        count("*").alias(INTERCEPT),
    ).unpivot([], None, "term", "n_stays")
    odds_ratio = when(lit(model.saw_both_labels), exp("coefficient")).alias(
        "odds_ratio"
    )
    return counts.join(model.coefficients(spark), "term").select(
        "term", odds_ratio, "n_stays"
    )
