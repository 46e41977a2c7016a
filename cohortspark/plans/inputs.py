"""Input readers and the screening pipeline shared across job modules."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortspark.functions.scalars import DateLike
from cohortspark.models.stay_classifier import (
    StayClassifier,
    fit_classifier,
    with_predictions,
)
from cohortspark.operators.context import (
    date_flag_context,
    excluding_qualifier_context,
    is_affirmed,
    nearest_date_context,
)
from cohortspark.operators.features import (
    NOTE_ATTRIBUTES,
    Rules,
    build_evidence_from_mentions,
    build_evidence_from_notes,
    build_feature_rules,
    aggregate_stay_features,
    stay_person_id,
    with_training_labels,
)
from cohortspark.operators.joins import Lookup
from cohortspark.operators.labs import filter_valid_results
from cohortspark.operators.mentions import explode_mentions, find_concepts
from cohortspark.operators.recipients import (
    get_first_infusions,
    infusion_codes,
    with_infusion_stay,
)
from cohortspark.operators.rows import with_pushdown_barrier
from cohortspark.scratch import materialize
from cohortspark.sources.schemas import SCHEMAS
from cohortspark.sources.store import read_published
from cohortspark.sources.tables import Source, read_notes, read_table
from cohortspark.sources.vocabulary import read_drugs, read_lexicon
from cohortspark.study import CONCEPTS, Concepts, Features, default_features

STAY_ID = "visit_occurrence_id"


def read_contact_tables(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Read persons, visits, notes and lab results with the columns needed for follow-up."""
    stay_columns = ("visit_occurrence_id", "visit_start_datetime", "visit_end_datetime")
    return (
        read_table(spark, source, "person", "person_id", "death_datetime"),
        read_table(spark, source, "visit", "person_id", *stay_columns),
        read_table(spark, source, "note", "person_id", "note_datetime"),
        read_table(spark, source, "measurement", "person_id", "measurement_datetime"),
    )


def read_infusion_codes(spark: SparkSession, source: Source, code: str) -> DataFrame:
    """Read the procedure rows that match the infusion ``code``."""
    columns = (
        "procedure_occurrence_id",
        "person_id",
        "visit_occurrence_id",
        "procedure_datetime",
    )
    procedures = read_table(
        spark, source, "procedure_occurrence", *columns, "procedure_source_value"
    )
    return infusion_codes(procedures, code).select(*columns)


def read_infusions(
    spark: SparkSession, source: Source, code: str, cutoff: DateLike
) -> DataFrame:
    """Read each recipient's first coded infusion."""
    return get_first_infusions(read_infusion_codes(spark, source, code), cutoff)


def read_recipients(
    spark: SparkSession, source: Source, code: str, cutoff: DateLike
) -> DataFrame:
    """Read each recipient's first coded infusion, with its hospital and length of stay."""
    infusions = read_infusions(spark, source, code, cutoff)
    return with_infusion_stay(infusions, read_table(spark, source, "visit"))


def read_lab_results(spark: SparkSession, source: Source) -> DataFrame:
    """Read lab results that have a test name and a finite value, without deduplicating them."""
    columns = [name for name in SCHEMAS["measurement"] if name != "insert_datetime"]
    return filter_valid_results(read_table(spark, source, "measurement", *columns))


def read_dated_evidence(
    spark: SparkSession, source: Source, notes: DataFrame, *labels: str
) -> DataFrame:
    """Extract affirmed mentions of the given concepts from ``notes``, each with its nearest date."""
    context = [
        excluding_qualifier_context(read_lexicon(spark, source)),
        nearest_date_context(),
    ]
    mentions = find_concepts(
        notes, read_drugs(spark, source), only=labels, context=context
    )
    return mentions.filter(is_affirmed())


@dataclass(frozen=True)
class Screening:
    """Pipeline that derives stay-level features and predictions from a source's notes.

    Mentions are extracted using ``concepts``, unless ``saved_mentions`` points to a published
    ``dated_mentions`` table or an ``extractor`` (text column -> spans) is given. ``features``
    defaults to one feature per concept plus the study's context rules. ``drugs`` and ``headings``
    (heading -> section name) override the values in the source's tables.
    """

    spark: SparkSession
    source: Source
    concepts: Concepts = field(default_factory=CONCEPTS.copy)
    features: Features | None = None
    saved_mentions: str | None = None
    extractor: Callable[[Column], Column] | None = None
    drugs: Collection[str] | None = None
    headings: Mapping[str, str] | None = None

    @cached_property
    def rules(self) -> Rules:
        """Mapping of feature name to condition."""
        return build_feature_rules(self.features or default_features(self.concepts))

    def evidence(self, *attributes: str, stays: Lookup | None = None) -> DataFrame:
        """Return mentions with the given note ``attributes``, optionally filtered to ``stays``."""
        spark = self.spark
        source = self.source
        columns = (*NOTE_ATTRIBUTES, *attributes)
        if self.saved_mentions:
            notes = read_table(spark, source, "note", "note_id", *columns)
            evidence = build_evidence_from_mentions(
                read_published(spark, self.saved_mentions), notes
            )
            return stays.restrict(evidence, STAY_ID) if stays else evidence
        notes = read_notes(spark, source, *columns)
        notes = stays.restrict(notes, STAY_ID) if stays else notes
        headings = read_lexicon(spark, source).with_headings(self.headings).headings
        if self.extractor:
            notes_with_spans = with_pushdown_barrier(
                notes, extracted=self.extractor(col("note_text"))
            )
            return explode_mentions(
                notes_with_spans, col("extracted"), headings, [date_flag_context()]
            )
        drugs = read_drugs(spark, source) if self.drugs is None else self.drugs
        return build_evidence_from_notes(notes, drugs, headings, self.concepts)

    def labelled_stays(self, code: str, stays: Lookup | None = None) -> DataFrame:
        """Return every screened stay with its patient id, features and training label."""
        evidence = self.evidence("person_id", stays=stays)
        stay_features = aggregate_stay_features(
            evidence, stay_person_id(), rules=self.rules
        )
        return with_training_labels(
            stay_features, read_infusion_codes(self.spark, self.source, code)
        )

    def training_stays(self, code: str) -> DataFrame:
        """Return the labelled stays of coded patients, processing only those stays' notes.

        Notes are filtered by stay rather than by patient, because a stay is assigned to the
        smallest patient id among all of its notes.
        """
        codes = read_infusion_codes(self.spark, self.source, code)
        patient_stays = read_table(
            self.spark, self.source, "note", "person_id", STAY_ID
        ).dropna()
        coded_patient_stays = Lookup.of(codes.select("person_id").distinct()).restrict(
            patient_stays, "person_id"
        )
        stays = Lookup.of(coded_patient_stays.select(STAY_ID).distinct())
        return self.labelled_stays(code, stays).filter("in_training")

    def decisions(
        self, code: str, save_path: str | None = None, saved_model: str | None = None
    ) -> DataFrame:
        """Score the labelled stays with ``saved_model``, or with a new model trained on them."""
        stays = self.labelled_stays(code)
        if saved_model:
            return with_predictions(
                stays, StayClassifier.load(self.spark, saved_model).probability()
            )
        stays = materialize(stays)
        model = fit_classifier(stays, list(self.rules))
        if save_path:
            model.save(self.spark, save_path)
        return with_predictions(stays, model.probability())
