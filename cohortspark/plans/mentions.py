"""Jobs that extract mentions from clinical notes."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cohortspark.functions.concepts import concept_spans
from cohortspark.functions.dates import date_status, resolve_date
from cohortspark.operators.context import (
    EXCLUDING_QUALIFIERS,
    QUALIFIERS,
    date_candidates_context,
    excluding_qualifier_context,
    nearest_date_context,
    qualifier_context,
    sentence,
)
from cohortspark.operators.mentions import (
    explode_mentions,
    find_concepts,
    find_drugs,
    find_terms,
    filter_notes_with_mentions,
)
from cohortspark.operators.rows import (
    quoted,
    repartition_scan,
    explode_structs,
    prefix_conflicting_columns,
)
from cohortspark.scratch import resolve_output_dir
from cohortspark.sources.store import publish
from cohortspark.sources.tables import (
    Source,
    read_raw_table,
    read_notes,
    read_table_with_extra_columns,
)
from cohortspark.sources.vocabulary import read_drugs, read_lexicon
from cohortspark.study import CONCEPTS, Concept

_SPAN_COLUMNS = ("start", "end", "label")


def match_concepts(
    spark: SparkSession, source: Source, *, concepts: Mapping[str, Concept] = CONCEPTS
) -> DataFrame:
    """Find all concept pattern matches, including overlapping matches with different labels."""
    notes = read_notes(spark, source)
    drugs = read_drugs(spark, source)
    matches = explode_mentions(notes, concept_spans(col("norm_text"), drugs, concepts))
    return matches.select("note_id", "label", "start", "end", "lexical_variant")


def resolve_overlaps(
    spark: SparkSession, source: Source, *, concepts: Mapping[str, Concept] = CONCEPTS
) -> DataFrame:
    """Return non-overlapping mentions for each note, preferring the longest match."""
    mentions = find_concepts(
        read_notes(spark, source), read_drugs(spark, source), concepts
    )
    return mentions.select("note_id", *_SPAN_COLUMNS, "lexical_variant")


def span_context(spark: SparkSession, source: Source) -> DataFrame:
    """Return each mention with its enclosing sentence and section."""
    headings = read_lexicon(spark, source).headings
    notes = read_notes(spark, source)
    drugs = read_drugs(spark, source)
    mentions = find_concepts(notes, drugs, headings=headings, context=[sentence()])
    return mentions.select(
        "note_id", *_SPAN_COLUMNS, "sentence_start", "sentence", "ent_section"
    )


def mention_qualifiers(spark: SparkSession, source: Source) -> DataFrame:
    """Flag each mention as negated, historical, hypothetical or about a family member."""
    notes = read_notes(spark, source)
    drugs = read_drugs(spark, source)
    mentions = find_concepts(
        notes, drugs, context=[qualifier_context(read_lexicon(spark, source))]
    )
    return mentions.select("note_id", *_SPAN_COLUMNS, *QUALIFIERS)


def candidate_dates(spark: SparkSession, source: Source) -> DataFrame:
    """List all candidate dates for each mention, to explain which one was selected."""
    notes = read_notes(spark, source, "note_date")
    drugs = read_drugs(spark, source)
    mentions = find_concepts(notes, drugs, context=[date_candidates_context()])
    candidates = explode_structs(mentions, col("candidates")).withColumn(
        "resolved_date", resolve_date(col("expression"), col("note_date"))
    )
    return candidates.select(
        "note_id",
        *_SPAN_COLUMNS,
        "date_start",
        "token_distance",
        "resolved_date",
        date_status(col("resolved_date")).alias("date_status"),
    )


def mention_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Link each mention to the nearest date in its sentence and report the token distance."""
    notes = read_notes(spark, source, "note_date")
    drugs = read_drugs(spark, source)
    return find_concepts(notes, drugs, context=[nearest_date_context()]).select(
        "note_id",
        *_SPAN_COLUMNS,
        "n_candidates",
        "date_start",
        "token_distance",
        "ent_date",
        "date_status",
    )


def qualified_mentions(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    concepts: Mapping[str, Concept] = CONCEPTS,
) -> DataFrame:
    """Extract and publish every mention with its sentence and four qualifiers.

    The table is written to ``<output>/qualified_mentions`` and overwritten on each run.
    """
    id_columns = ("person_id", "visit_occurrence_id")
    metadata_columns = (
        "note_class_source_value",
        "note_title",
        "note_datetime",
        "care_site_id",
    )
    notes = read_notes(spark, source, *id_columns, *metadata_columns)
    context = [sentence(), qualifier_context(read_lexicon(spark, source))]
    mentions = find_concepts(
        notes, read_drugs(spark, source), concepts, context=context
    ).select(
        *id_columns,
        "note_id",
        *metadata_columns,
        *_SPAN_COLUMNS,
        "lexical_variant",
        "sentence",
        *QUALIFIERS,
    )
    return publish(mentions, resolve_output_dir(spark, output, "qualified_mentions"))


def dated_mentions(
    spark: SparkSession,
    source: Source,
    *,
    drugs: Collection[str] | None = None,
    concepts: Mapping[str, Concept] = CONCEPTS,
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract every mention with its date, section and three qualifiers, for stay screening.

    ``drugs`` and ``headings`` (heading -> section name) override the values in the source tables.
    """
    column_mapping = {
        "person_id": "person_id",
        "visit_occurrence_id": "visit_id",
        "care_site_name": "care_site",
        "visit_start_date": "visit_start_date",
        "note_class_source_value": "note_class",
        "note_title": "note_title",
        "note_datetime": "note_datetime",
    }
    lexicon = read_lexicon(spark, source).with_headings(headings)
    mentions = find_concepts(
        read_notes(spark, source, "note_date", *column_mapping).withColumnsRenamed(
            column_mapping
        ),
        read_drugs(spark, source) if drugs is None else drugs,
        concepts,
        lexicon.headings,
        context=[excluding_qualifier_context(lexicon), nearest_date_context()],
    )
    return mentions.select(
        "note_id",
        *column_mapping.values(),
        *_SPAN_COLUMNS,
        "lexical_variant",
        "ent_date",
        "date_status",
        "ent_section",
        *EXCLUDING_QUALIFIERS,
    )


def notes_with_mentions(
    spark: SparkSession,
    source: Source,
    *,
    concepts: Mapping[str, Concept] = CONCEPTS,
    labels: Collection[str] | None = None,
) -> DataFrame:
    """Return the full rows of notes that contain a mention, restricted to ``labels`` if given.

    Use this to select notes for annotation or review. Screening depends only on these notes.
    """
    notes = repartition_scan(
        read_table_with_extra_columns(spark, source, "note"), "note_id"
    )
    return filter_notes_with_mentions(
        notes, read_drugs(spark, source), concepts, labels
    )


def text_table_mentions(
    spark: SparkSession,
    source: Source,
    *,
    text_table: str = "note",
    id_column: str = "note_id",
    text_column: str = "note_text",
    concepts: Mapping[str, Concept] = CONCEPTS,
) -> DataFrame:
    """Extract mentions with section and qualifiers from any table with ID and text columns.

    The ID column may have any type. All columns except the text are passed through to each
    mention, prefixed with ``source_`` if their name conflicts with a result column. The default
    lexicon is used if the source has none.
    """
    input_df = repartition_scan(
        read_raw_table(spark, source, text_table), quoted(id_column)
    )
    result_columns = (*_SPAN_COLUMNS, "lexical_variant", "ent_section", *QUALIFIERS)
    metadata_df = input_df.drop(text_column)
    name_pairs = zip(
        metadata_df.columns,
        prefix_conflicting_columns(metadata_df, result_columns, "source_").columns,
    )
    metadata_struct = struct(
        *(col(quoted(old)).alias(new) for old, new in name_pairs)
    ).alias("copied")
    lexicon = read_lexicon(spark, source)
    mentions = find_concepts(
        input_df.select(metadata_struct, col(quoted(text_column)).alias("note_text")),
        read_drugs(spark, source),
        concepts,
        lexicon.headings,
        context=[qualifier_context(lexicon)],
    )
    return mentions.select("copied.*", *result_columns)


def drug_mentions(spark: SparkSession, source: Source) -> DataFrame:
    """Extract every mention of a product in the drug list."""
    mentions = find_drugs(
        read_notes(spark, source, "person_id"), read_drugs(spark, source)
    )
    return mentions.select(
        "note_id", "person_id", "start", "end", "drug", "lexical_variant"
    )


def dictionary_mentions(spark: SparkSession, source: Source) -> DataFrame:
    """Extract mentions of lexicon concepts, such as side effects, with section and qualifiers."""
    lexicon = read_lexicon(spark, source)
    notes = read_notes(spark, source, "person_id")
    mentions = find_terms(
        notes,
        lexicon.concepts,
        lexicon.headings,
        [excluding_qualifier_context(lexicon)],
    )
    return mentions.select(
        "note_id",
        "person_id",
        "label",
        "start",
        "end",
        "lexical_variant",
        "ent_section",
        *EXCLUDING_QUALIFIERS,
    )
