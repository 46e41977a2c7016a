"""Boolean features that distinguish therapy stays from stays that only mention the therapy."""

import functools
import operator
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, isnotnull, lit, when

from cohortspark.operators.context import date_flag_context
from cohortspark.operators.joins import Lookup, with_exists_flag
from cohortspark.operators.mentions import find_concepts
from cohortspark.scratch import materialize
from cohortspark.study import CONCEPTS, Concepts, Feature, Features, default_features

FEATURES = tuple(default_features())

# Note columns required for screening, in addition to the id and text.
NOTE_ATTRIBUTES = ("visit_occurrence_id", "note_title", "note_class_source_value")

# Feature name -> predicate on an evidence row. Features are packed into one integer bitmask.
Rules = Mapping[str, Column]
MAX_RULES = 63


def build_evidence_from_notes(
    notes: DataFrame,
    drugs: Collection[str],
    headings: Mapping[str, str],
    concepts: Concepts = CONCEPTS,
) -> DataFrame:
    """Extract mentions from raw notes, with all the columns that the feature rules need."""
    return find_concepts(
        notes, drugs, concepts, headings, context=[date_flag_context()]
    )


def build_evidence_from_mentions(mentions: DataFrame, notes: DataFrame) -> DataFrame:
    """Build evidence from a stored mention table, so screening does not re-read the note text.

    ``mentions`` must have ``note_id``, ``label``, ``ent_section`` and ``date_status``. Notes
    without a mention are excluded, so their title and class do not set any feature.
    """
    has_date = (col("date_status") != "none").alias("has_date")
    distinct_mentions = mentions.select(
        "note_id", "label", "ent_section", has_date
    ).distinct()
    return distinct_mentions.join(notes, "note_id", "left")


def has_label(label: str) -> Column:
    """Return a rule that matches mentions with the given label."""
    return col("label") == label


def title_matches(pattern: str) -> Column:
    """Return a rule that searches the raw note title for the regular expression."""
    return col("note_title").rlike(pattern)


def note_class_in(classes: Collection[str]) -> Column:
    """Return a rule that matches notes whose class is exactly one of ``classes``."""
    return col("note_class_source_value").isin(*classes)


def build_feature_rules(features: Features | None = None) -> Rules:
    """Build a rule for each feature, defaulting to the study's. Negated mentions also count."""

    def build_rule(feature: Feature) -> Column:
        conditions = [
            has_label(feature.label) if feature.label else True,
            col("ent_section") == feature.section if feature.section else True,
            col("has_date") if feature.dated else True,
            title_matches(feature.title) if feature.title else True,
            note_class_in(feature.classes) if feature.classes else True,
        ]
        return functools.reduce(operator.and_, conditions, lit(True))

    return {
        name: build_rule(feature)
        for name, feature in (features or default_features()).items()
    }


def with_feature_bitmask(evidence: DataFrame, rules: Rules) -> DataFrame:
    """Add ``bits``, a bitmask with one bit per rule in order. A null result counts as false."""
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"At most {MAX_RULES} features can be built at a time, not {len(rules)}"
        )
    bits = [
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(rules.values())
    ]
    return evidence.withColumn(
        "bits", functools.reduce(lambda a, b: a.bitwiseOR(b), bits)
    )


def aggregate_note_features(
    evidence: DataFrame, rules: Rules | None = None
) -> DataFrame:
    """Aggregate evidence per note: its stay id and, per rule, whether any mention matches."""
    rules = rules or build_feature_rules()
    by_note = with_feature_bitmask(evidence, rules).groupBy(
        "note_id", "visit_occurrence_id"
    )
    return _unpack_feature_bitmask(by_note.agg(bit_or("bits").alias("bits")), rules)


def aggregate_stay_features(
    evidence: DataFrame, *extra_aggs: Column, rules: Rules | None = None
) -> DataFrame:
    """Aggregate evidence per stay: ``extra_aggs`` and, per rule, whether any mention matches."""
    rules = rules or build_feature_rules()
    stays = aggregate_by_stay(
        with_feature_bitmask(evidence, rules), *extra_aggs, bit_or("bits").alias("bits")
    )
    return _unpack_feature_bitmask(stays, rules)


def _unpack_feature_bitmask(packed: DataFrame, rules: Rules) -> DataFrame:
    feature_exprs = [
        f"getbit(bits, {bit}) = 1 AS `{name}`" for bit, name in enumerate(rules)
    ]
    return packed.selectExpr("* EXCEPT (bits)", *feature_exprs)


def aggregate_by_stay(mentions: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate mentions by stay, excluding those with a null stay id."""
    stay_mentions = mentions.filter(isnotnull("visit_occurrence_id"))
    return stay_mentions.groupBy("visit_occurrence_id").agg(*aggregates)


def stay_person_id() -> Column:
    """Return an aggregate for a stay's ``person_id``, using the lowest id if its notes disagree."""
    return F.min("person_id").alias("person_id")


def with_training_labels(stays: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``in_training`` (the patient has an infusion code) and ``label`` (this stay has one).

    The label is null outside the training set, as a patient without codes may be a recipient.
    """
    coded_patients = Lookup.of(codes.select("person_id").distinct())
    flagged_stays = with_exists_flag(stays, codes, "visit_occurrence_id", "_coded")
    # Above the broadcast limit the stays are read twice, and they are expensive to recompute.
    flagged_stays = (
        flagged_stays if coded_patients.is_small else materialize(flagged_stays)
    )
    with_training_flag = coded_patients.mark(flagged_stays, "person_id", "in_training")
    return with_training_flag.withColumn(
        "label", when(col("in_training"), col("_coded"))
    ).drop("_coded")
