"""Jobs that incrementally build and maintain stored mention tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortspark.functions.scalars import DateLike, timestamp
from cohortspark.scratch import resolve_output_dir
from cohortspark.sources.mention_store import MentionArchive, MentionTable
from cohortspark.sources.tables import Source, read_notes
from cohortspark.sources.vocabulary import read_drugs


def mention_table_upsert(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    load_starts: Sequence[DateLike] = (date(2023, 1, 1), date(2025, 1, 1)),
) -> DataFrame:
    """Upsert mentions from new and corrected notes into ``<output>/current_mentions``.

    Load 1 contains the notes inserted before the first of ``load_starts``, and each of those
    timestamps starts the next load. Reruns process only the notes that are not yet stored,
    assigning each to a load by its ``insert_datetime``.
    """
    notes = read_notes(
        spark, source, "person_id", "insert_datetime", "replaces_note_id"
    )
    drugs = read_drugs(spark, source)
    table = MentionTable(spark, resolve_output_dir(spark, output, "current_mentions"))
    inserted_at = col("insert_datetime")
    for load_id, (start, end) in enumerate(
        zip([None, *load_starts], [*load_starts, None]), 1
    ):
        batch = (
            notes if start is None else notes.filter(inserted_at >= timestamp(start))
        )
        batch = batch if end is None else batch.filter(inserted_at < timestamp(end))
        table.apply_load(load_id, batch, drugs)
    return table.read()


def mention_backfill(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    max_years: int | None = None,
) -> DataFrame:
    """Extract the note archive into ``<output>/mention_archive`` year by year, and report on it.

    A later run skips the finished years and starts an interrupted one afresh.
    """
    archive = MentionArchive(
        spark, resolve_output_dir(spark, output, "mention_archive")
    )
    notes = read_notes(spark, source, "person_id", "note_datetime")
    archive.backfill(notes, read_drugs(spark, source), max_years)
    return archive.progress()
