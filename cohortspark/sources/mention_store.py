"""Mention tables that are built incrementally, without reprocessing any note."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit

from cohortspark.functions.scalars import timestamp
from cohortspark.operators.joins import Lookup, null_safe_left_join
from cohortspark.operators.mentions import find_concepts
from cohortspark.operators.rows import create_literal_df, union_by_name
from cohortspark.sources.store import PartitionedTable

_MENTION_COLUMNS = ("note_id", "person_id", "start", "end", "label", "lexical_variant")


class MentionTable:
    """Append-only, merge-on-read table of mentions from notes not superseded by a correction.

    Each load appends the ids and mentions of its new notes, plus tombstones for the notes that
    they replace. Tombstones apply at read time to all loads, earlier or later, so a correction
    may arrive before its original and existing data is never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.merges = PartitionedTable(spark, path, "merge")

    def apply_load(
        self, load_number: int, notes: DataFrame, drugs: Collection[str]
    ) -> None:
        """Atomically merge the unprocessed notes as load ``load_number``.

        New notes are detected by id, so late arrivals are picked up regardless of their timestamps.
        """
        if self.merges.parts():
            processed_notes = self.merges.read().filter(col("change") == "note")
            new_ids = Lookup.of(
                notes.select("note_id")
                .join(processed_notes, "note_id", "left_anti")
                .distinct()
            )
            if new_ids.is_empty:
                return
            notes = new_ids.restrict(notes, "note_id")
        mentions = find_concepts(notes, drugs).select(*_MENTION_COLUMNS)
        corrections = notes.filter(col("replaces_note_id") != col("note_id"))
        changes_by_type = {
            "add": mentions.withColumn("load_number", lit(load_number)),
            "delete": corrections.select(col("replaces_note_id").alias("note_id")),
            "note": notes.select("note_id"),
        }
        changes = union_by_name(
            df.withColumn("change", lit(change_type))
            for change_type, df in changes_by_type.items()
        )
        self.merges.write(max(self.merges.parts(), default=0) + 1, changes, ["change"])

    def read(self) -> DataFrame:
        """Return the current mentions, each with the ``load_number`` that ingested its note."""
        changes = self.merges.read().drop("merge")
        tombstones = (
            changes.filter(col("change") == "delete").select("note_id").distinct()
        )
        inserts = changes.filter(col("change") == "add").drop("change")
        return inserts.join(tombstones, "note_id", "left_anti")


class MentionArchive:
    """Mentions from a note archive, partitioned by year so an interrupted backfill can resume."""

    def __init__(self, spark: SparkSession, path: str):
        self.years = PartitionedTable(spark, path, "note_year")

    def backfill(
        self, notes: DataFrame, drugs: Collection[str], max_years: int | None = None
    ) -> list[int | None]:
        """Extract mentions for pending years, oldest first, with undated notes as a last partition.

        ``max_years`` caps the partitions processed, so that a run can fit a maintenance window.
        Returns the years that are still pending.
        """
        completed_years = self._records()
        run_number = (
            max((metadata["run"] for metadata in completed_years.values()), default=0)
            + 1
        )
        note_counts = dict(notes.groupBy(F.year("note_datetime")).count().collect())
        pending_years = sorted(
            note_counts.keys() - completed_years.keys(),
            key=lambda year: (year is None, year),
        )
        mentions = find_concepts(notes, drugs)
        for year in pending_years[:max_years]:
            year_mentions = mentions.filter(_year_range_filter(year)).select(
                *_MENTION_COLUMNS
            )
            self.years.write(
                year, year_mentions, n_notes=note_counts[year], run=run_number
            )
        return [] if max_years is None else pending_years[max_years:]

    def progress(self) -> DataFrame:
        """Return one row per completed year with its note and mention counts and run number."""
        metadata_by_year = self._records()
        completed_df = create_literal_df(
            self.years.spark,
            [
                (year, metadata["n_notes"], metadata["run"])
                for year, metadata in metadata_by_year.items()
            ],
            "note_year int, n_notes bigint, finished_in_run int",
        )
        mentions = (
            self.years.read()
            if metadata_by_year
            else completed_df.withColumn("note_id", lit(None))
        )
        counts = mentions.groupBy("note_year").agg(
            count_distinct("note_id").alias("n_notes_with_mentions"),
            count("*").alias("n_mentions"),
        )
        return (
            null_safe_left_join(completed_df, counts, ["note_year"])
            .fillna(0, counts.columns[1:])
            .select("note_year", "n_notes", *counts.columns[1:], "finished_in_run")
        )

    def _records(self) -> dict[int | None, dict]:
        return {
            year: partition.details for year, partition in self.years.parts().items()
        }


def _year_range_filter(year: int | None) -> Column:
    """Match ``year`` by timestamp range rather than ``year()``, for Parquet predicate pushdown."""
    if year is None:
        return isnull("note_datetime")
    bounds = (
        timestamp(bound.replace(year=year)) for bound in (datetime.min, datetime.max)
    )
    return col("note_datetime").between(*bounds)
