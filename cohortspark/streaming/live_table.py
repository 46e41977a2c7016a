"""Base classes for streaming jobs: file sources, triggers, checkpoints and exactly-once sinks."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortspark.functions.scalars import hours
from cohortspark.sources.files import find_files, is_file
from cohortspark.sources.schemas import schema_ddl
from cohortspark.sources.store import KeyedTable
from cohortspark.sources.tables import Source, resolve_table_location, read_table

# A record is late if it is ingested more than this many hours after its event time.
LATE_AFTER_HOURS = 168


def is_late(event_time_col: str) -> Column:
    """Return whether a record arrived late, or null if it has no event time."""
    return col("insert_datetime") > col(event_time_col) + hours(LATE_AFTER_HOURS)


@dataclass
class LiveTable(ABC):
    """A table under ``<output>/<name>`` that is maintained by a streaming query.

    ``source`` locates the static tables and the feeds (landing directories for Parquet files).
    The checkpoint is stored next to the table, and a stopped job resumes from it. Clinical
    records can arrive months late and must not be dropped, so no job sets a watermark.
    """

    name: ClassVar[str]

    spark: SparkSession
    source: Source
    output: str
    files_per_batch: int | None = None

    @property
    def path(self) -> str:
        """The table directory."""
        return f"{self.output}/{self.name}/table"

    @property
    def checkpoint(self) -> str:
        """The checkpoint directory, which holds the query's offsets and state."""
        return f"{self.output}/{self.name}/checkpoint"

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that processes new files at the given trigger interval."""
        return self._checkpointed_writer().trigger(processingTime=interval).start()

    def catch_up(self) -> None:
        """Process all currently available files, then stop."""
        self._checkpointed_writer().trigger(
            availableNow=True
        ).start().awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch. Requires at least one such batch."""

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    def feed(self, table: str, *columns: str) -> DataFrame:
        """Stream ``columns`` of a table (all by default) using its declared schema.

        A column missing from the files would be read as null, so one file is validated at
        startup. That file also determines whether note ids are strings.
        """
        feed_dir = resolve_table_location(self.source, table)
        if is_file(self.spark, feed_dir):
            raise ValueError(
                f"The feed of {table} must be a folder, but {feed_dir} is a file"
            )
        schema = schema_ddl(table, columns)
        for sample_file in find_files(self.spark, f"{feed_dir}/*.parquet")[-1:]:
            schema = read_table(
                self.spark, {table: sample_file}, table, *columns
            ).schema
        reader = self.spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(feed_dir)

    def note_feed(self, *extra_columns: str) -> DataFrame:
        """Stream notes for text analysis, repartitioned because a batch has only a few files."""
        notes_df = self.feed("note", "note_id", "note_text", *extra_columns)
        return notes_df.repartition(
            self.spark.sparkContext.defaultParallelism, "note_id"
        )

    def _checkpointed_writer(self) -> DataStreamWriter:
        # Without the checkpoint, batch ids would restart at 0 and be skipped as already committed.
        if find_files(self.spark, self.path) and not find_files(
            self.spark, self.checkpoint
        ):
            raise FileExistsError(
                f"{self.path} has lost its checkpoint; use a new output folder"
            )
        return self.writer().option("checkpointLocation", self.checkpoint)


class AppendOnlyTable(LiveTable):
    """An append-only streaming table, written exactly once via the file sink's metadata log."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the stream of rows to append."""

    def writer(self) -> DataStreamWriter:
        return self.rows().writeStream.format("parquet").option("path", self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


class UpsertTable(LiveTable):
    """A streaming table with one row per key. Each batch upserts only the changed rows."""

    keys: ClassVar[Sequence[str]]

    @abstractmethod
    def aggregate(self) -> DataFrame:
        """Return the streaming aggregation grouped by ``keys``."""

    def writer(self) -> DataStreamWriter:
        return (
            self.aggregate().writeStream.outputMode("update").foreachBatch(self._upsert)
        )

    def read(self) -> DataFrame:
        return KeyedTable(self.spark, self.path, self.keys).read()

    def _upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        table = KeyedTable(changes_df.sparkSession, self.path, self.keys)
        if table.batches.has(batch_id):
            # A batch replayed after a crash must still be evaluated to rebuild the state store.
            changes_df.write.format("noop").mode("append").save()
        else:
            table.upsert(changes_df, batch_id)
