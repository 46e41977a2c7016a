"""Extract mentions from notes, one row per mention.

All transformations here and in :mod:`cohortspark.operators.context` operate within a single note
row. They need no shuffle or Python worker, are unaffected by patient or stay skew, and also accept
streaming DataFrames. The input must have ``note_text``; all other columns are passed through.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, struct

from cohortspark.functions.concepts import (
    concept_mentions,
    concept_spans,
    dictionary_spans,
    drug_pattern,
    has_mention,
    assign_sections,
)
from cohortspark.functions.dates import DATE_PATTERN, date_status, resolve_date
from cohortspark.functions.spans import (
    find_matches,
    flag_retained_spans,
    passages,
    sentence_passages,
)
from cohortspark.functions.text import normalize, text_between
from cohortspark.operators.context import MentionContext
from cohortspark.operators.rows import explode_structs, with_pushdown_barrier
from cohortspark.study import CONCEPTS, Concept


def with_norm_text(notes: DataFrame) -> DataFrame:
    """Add ``norm_text``, the normalised text that all rules run on, unless it already exists."""
    if "norm_text" in notes.columns:
        return notes
    return notes.withColumn("norm_text", normalize(col("note_text")))


def filter_notes_with_mentions(
    notes: DataFrame,
    drugs: Collection[str],
    concepts: Mapping[str, Concept] = CONCEPTS,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Keep the notes for which :func:`find_concepts` returns at least one row."""
    norm_text = col("norm_text")
    if only is None:
        has_match = has_mention(norm_text, drugs, concepts)
    else:
        has_match = size(concept_mentions(norm_text, drugs, concepts, only)) > 0
    normalized = with_norm_text(notes.select("note_text", struct("*").alias("note")))
    return (
        with_pushdown_barrier(normalized, found=has_match)
        .filter("found")
        .select("note.*")
    )


def find_concepts(
    notes: DataFrame,
    drugs: Collection[str],
    concepts: Mapping[str, Concept] = CONCEPTS,
    headings: Mapping[str, str] | None = None,
    only: Collection[str] | None = None,
    context: Sequence[MentionContext] = (),
) -> DataFrame:
    """Return one row per concept mention, with the schema of :func:`explode_mentions`.

    Where matches overlap, the longest is kept. ``only`` is equivalent to filtering the result by
    label, but skips notes that cannot contain any of those labels.
    """
    mentions = concept_mentions(col("norm_text"), drugs, concepts, only)
    return explode_mentions(notes, mentions, headings, context)


def find_all_matches(
    notes: DataFrame,
    drugs: Collection[str],
    concepts: Mapping[str, Concept] = CONCEPTS,
    headings: Mapping[str, str] | None = None,
    context: Sequence[MentionContext] = (),
) -> DataFrame:
    """Return all concept matches, including overlapping ones.

    ``survives`` flags the rows that :func:`find_concepts` would return.
    """
    matches = flag_retained_spans(concept_spans(col("norm_text"), drugs, concepts))
    return explode_mentions(notes, matches, headings, context)


def find_terms(
    notes: DataFrame,
    dictionary: Mapping[str, Collection[str]],
    headings: Mapping[str, str] | None = None,
    context: Sequence[MentionContext] = (),
) -> DataFrame:
    """Return one row per dictionary term occurrence, with the schema of :func:`explode_mentions`."""
    occurrences = dictionary_spans(col("norm_text"), dictionary)
    return explode_mentions(notes, occurrences, headings, context)


def find_drugs(notes: DataFrame, drugs: Collection[str]) -> DataFrame:
    """Return one row per drug mention, with ``start``, ``end``, ``drug`` and ``lexical_variant``."""
    mentions = explode_mentions(
        notes, find_matches(col("norm_text"), drug_pattern(drugs))
    )
    return mentions.withColumnRenamed("text", "drug")


def find_dates(notes: DataFrame) -> DataFrame:
    """Return one row per date expression, with ``resolved_date`` completed from ``note_date``."""
    return (
        explode_mentions(notes, find_matches(col("norm_text"), DATE_PATTERN))
        .withColumn("resolved_date", resolve_date(col("text"), col("note_date")))
        .withColumn("date_status", date_status(col("resolved_date")))
        .withColumnRenamed("lexical_variant", "date_text")
        .drop("text")
    )


def explode_mentions(
    notes: DataFrame,
    spans: Column,
    headings: Mapping[str, str] | None = None,
    context: Sequence[MentionContext] = (),
) -> DataFrame:
    """Explode ``spans``, an array expression that may reference ``norm_text``, to one row per span.

    Adds the span's fields, its original text as ``lexical_variant``, ``first_of_note`` (true for
    one mention per note) and the columns of each ``context``. If ``headings`` (normalised
    heading -> section name) is given, also adds ``ent_section``. A span is assigned to the sentence
    and section of its first non-whitespace character.
    """
    text = col("note_text")
    norm_text = col("norm_text")
    note_spans = col("_spans")
    with_spans = with_norm_text(notes).withColumn("_spans", spans)
    if headings is not None:
        with_spans = with_spans.withColumn(
            "_spans", assign_sections(norm_text, note_spans, headings)
        )
    note_passages = (
        sentence_passages(text, note_spans)
        if context
        else passages(text, norm_text, note_spans)
    )
    sentence_cols = {f"_context_{i}": ctx.per_sentence for i, ctx in enumerate(context)}
    passages_df = explode_structs(with_spans, note_passages, "_passage")
    for ctx in context:
        for name, step in ctx.steps:
            passages_df = passages_df.withColumn(name, step)
    passages_df = passages_df.withColumns(sentence_cols)

    start, end = (col(bound) - col("passage_start") for bound in ("start", "end"))
    mention_cols = {
        "lexical_variant": text_between(col("passage"), start, end),
        "first_of_note": col("_passage") + col("_mention") == 0,
    }
    for name, ctx in zip(sentence_cols, context):
        mention_cols |= ctx.per_mention(col(name), col("_mention"))
    temp_cols = [name for name in passages_df.columns if name not in with_spans.columns]
    mentions = explode_structs(passages_df, col("passage_spans"), "_mention")
    return mentions.withColumns(mention_cols).drop("_spans", "_mention", *temp_cols)
