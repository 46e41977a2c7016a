"""Streaming tables derived from clinical notes, using the same operators as the batch jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    size,
    to_date,
    trunc,
)

from cohortspark.functions.concepts import concept_mentions
from cohortspark.operators.context import (
    QUALIFIERS,
    has_affirmed_span,
    qualifier_context,
)
from cohortspark.operators.features import (
    NOTE_ATTRIBUTES,
    build_evidence_from_notes,
    aggregate_stay_features,
)
from cohortspark.operators.joins import join_within_days
from cohortspark.operators.mentions import find_concepts, with_norm_text
from cohortspark.operators.recipients import infusion_codes
from cohortspark.operators.rows import with_pushdown_barrier
from cohortspark.sources.vocabulary import read_drugs, read_lexicon
from cohortspark.streaming.live_table import AppendOnlyTable, UpsertTable, is_late
from cohortspark.study import INFUSION_CODE

# A stream cannot measure key skew up front, so every person gets the same number of salts.
# Checkpointed join state depends on this value.
SALTS_PER_PERSON = 16


class StreamingMentions(AppendOnlyTable):
    """Extract qualified mentions from notes as they arrive, and append each exactly once."""

    name = "stream_mentions"

    def rows(self) -> DataFrame:
        note_cols = (
            "person_id",
            "visit_occurrence_id",
            "note_datetime",
            "insert_datetime",
        )
        notes_df = self.note_feed(*note_cols)
        drugs = read_drugs(self.spark, self.source)
        context = [qualifier_context(read_lexicon(self.spark, self.source))]
        return find_concepts(notes_df, drugs, context=context).select(
            "note_id",
            *note_cols,
            "start",
            "end",
            "label",
            "lexical_variant",
            *QUALIFIERS
        )


class StreamingStayScreening(UpsertTable):
    """Update each stay's screening features as its notes arrive, including late ones.

    The state is a count and 18 booleans per stay; earlier notes are never reprocessed.
    """

    name = "stream_stay_screening"
    keys = ("visit_occurrence_id",)

    def aggregate(self) -> DataFrame:
        evidence_df = build_evidence_from_notes(
            self.note_feed(*NOTE_ATTRIBUTES),
            read_drugs(self.spark, self.source),
            read_lexicon(self.spark, self.source).headings,
        )
        return aggregate_stay_features(
            evidence_df, count_if("first_of_note").alias("n_notes")
        )


class StreamingSiteActivity(UpsertTable):
    """Count notes, injection reports and late notes per hospital and week, updating past weeks."""

    name = "stream_weekly_site_activity"
    keys = ("week_start", "care_site_id")

    def aggregate(self) -> DataFrame:
        drugs = read_drugs(self.spark, self.source)
        injections = concept_mentions(col("norm_text"), drugs, only=["injection"])
        notes_df = with_norm_text(
            self.note_feed("care_site_id", "note_datetime", "insert_datetime")
        )
        return (
            notes_df.filter(isnotnull("note_datetime"))
            .select(
                trunc(to_date("note_datetime"), "week").alias("week_start"),
                "care_site_id",
                (size(injections) > 0).alias("injection"),
                is_late("note_datetime").alias("late"),
            )
            .groupBy(*self.keys)
            .agg(
                count("*").alias("n_notes"),
                count_if("injection").alias("n_injection_notes"),
                count_if("late").alias("n_late"),
            )
        )


@dataclass
class StreamingCodeConfirmation(AppendOnlyTable):
    """Join infusion codes to notes that affirm an injection within ``within_days`` after them.

    Either side can arrive first, with unbounded delay, so both are buffered in the stream-stream
    join state. To keep that state small, each feed is first filtered to a small fraction of its
    rows and projected to ids and timestamps. The join is salted to handle skew: each note is
    hashed to one salt, and each code is replicated across all salts.
    """

    name = "stream_code_confirmation"

    infusion_code: str = INFUSION_CODE
    within_days: int = 30

    def rows(self) -> DataFrame:
        notes_df = self.note_feed("person_id", "note_datetime").filter(
            isnotnull("note_datetime")
        )
        drugs = read_drugs(self.spark, self.source)
        lexicon = read_lexicon(self.spark, self.source)
        injections = concept_mentions(col("norm_text"), drugs, only=["injection"])
        affirms_injection = has_affirmed_span(col("note_text"), injections, lexicon)
        note_salt = pmod(F.hash("note_id"), lit(SALTS_PER_PERSON))
        confirming_notes_df = (
            with_pushdown_barrier(with_norm_text(notes_df), confirms=affirms_injection)
            .filter("confirms")
            .select("note_id", "person_id", "note_datetime", note_salt.alias("slice"))
        )
        code_cols = ("procedure_occurrence_id", "person_id", "procedure_datetime")
        procedures_df = self.feed(
            "procedure_occurrence", *code_cols, "procedure_source_value"
        )
        all_salts = explode(lit(list(range(SALTS_PER_PERSON))))
        codes_df = infusion_codes(procedures_df, self.infusion_code).select(
            *code_cols, all_salts.alias("slice")
        )
        day_range = (0, self.within_days)
        join_keys = ["person_id", "slice"]
        joined_df = join_within_days(
            confirming_notes_df,
            "note_datetime",
            codes_df,
            "procedure_datetime",
            *day_range,
            join_keys
        )
        return joined_df.select(
            "procedure_occurrence_id",
            "note_id",
            "person_id",
            "procedure_datetime",
            "note_datetime",
            "days_after",
        )
