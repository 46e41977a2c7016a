"""Jobs that normalise, tokenise and segment notes for text analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from cohortspark.functions import text
from cohortspark.functions.concepts import section_spans
from cohortspark.operators.mentions import find_dates, with_norm_text
from cohortspark.operators.rows import explode_structs
from cohortspark.sources.tables import Source, read_notes
from cohortspark.sources.vocabulary import read_lexicon


def normalize_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Normalise each note's text for rule matching, preserving its length."""
    notes = with_norm_text(read_notes(spark, source))
    return notes.select("note_id", "norm_text", length("norm_text").alias("n_chars"))


def note_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Split notes into tokens with offsets. Date distances, windows and batch sizes count these."""
    tokens = explode_structs(
        read_notes(spark, source), text.tokens(col("note_text")), "token_index"
    )
    return tokens.select(
        "note_id", "token_index", "start", "end", col("text").alias("token")
    )


def note_sentences(spark: SparkSession, source: Source) -> DataFrame:
    """Split notes into sentences with offsets. Qualifiers and dates are scoped to a sentence."""
    sentences_df = explode_structs(
        read_notes(spark, source), text.sentences(col("note_text")), "sentence_index"
    )
    return sentences_df.select(
        "note_id", "sentence_index", "start", "end", col("text").alias("sentence")
    )


def note_sections(spark: SparkSession, source: Source) -> DataFrame:
    """Split notes into sections using the headings in the lexicon."""
    sections = section_spans(col("norm_text"), read_lexicon(spark, source).headings)
    sections_df = explode_structs(
        with_norm_text(read_notes(spark, source)), sections, "section_index"
    )
    return sections_df.select(
        "note_id", "section_index", col("label").alias("section"), "start", "end"
    )


def note_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Extract absolute, partial and relative French dates, resolved against the note's date."""
    dates = find_dates(read_notes(spark, source, "note_date"))
    return dates.select(
        "note_id", "start", "end", "date_text", "resolved_date", "date_status"
    )


def token_windows(
    spark: SparkSession, source: Source, *, size: int = 128, stride: int = 96
) -> DataFrame:
    """Split notes into sliding token windows for models with a fixed input length."""
    windows = text.token_windows(col("note_text"), size, stride)
    windows_df = explode_structs(read_notes(spark, source), windows, "window_index")
    return windows_df.drop("note_text").withColumnRenamed("text", "window_text")
