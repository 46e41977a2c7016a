"""Atomic Parquet writes that are safe under reruns, retries and crashes.

Spark's overwrite mode deletes a table before its replacement exists, and its append mode
duplicates rows when a step is rerun. Here every write is staged in a hidden directory and
committed by renaming it into place, so any Parquet reader sees only committed rows at a table's
path. Nothing is deleted. Each table supports one writer at a time and requires a file system with
atomic directory renames.

- :func:`publish` replaces a table, archiving old versions in the sibling ``_<table>.versions``.
- :class:`PartitionedTable` appends partitions: ``<table>/<column>=<n>``.
- :class:`KeyedTable` upserts rows, storing each batch of changes as a partition.
"""

import json
import posixpath
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cohortspark.operators.rows import max_row_per_key, quoted
from cohortspark.sources.files import (
    exists,
    find_files,
    is_file,
    read_text,
    rename,
    write_text,
)

COMMIT_MARKER = "_receipt.json"
ATTEMPT_PREFIX = "_attempt-"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PartitionId = int | None


@dataclass(frozen=True)
class Stored:
    """A completed write. ``folder`` holds plain Parquet that any reader can load."""

    spark: SparkSession
    folder: str

    @classmethod
    def attempt(
        cls,
        rows: DataFrame,
        parent_dir: str,
        partition_by: Sequence[str],
        details: dict,
    ) -> "Stored":
        """Write the rows, then a commit marker, to a new staging directory in ``parent_dir``."""
        staging_dir = f"{parent_dir}/{ATTEMPT_PREFIX}{uuid.uuid4()}"
        rows.write.partitionBy(*partition_by).parquet(staging_dir)
        metadata = {"schema": rows.schema.jsonValue(), "details": details}
        write_text(
            rows.sparkSession, f"{staging_dir}/{COMMIT_MARKER}", json.dumps(metadata)
        )
        return cls(rows.sparkSession, staging_dir)

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Stored | None":
        """Return the completed write in ``folder``, or None if it has no commit marker."""
        return (
            cls(spark, folder) if exists(spark, f"{folder}/{COMMIT_MARKER}") else None
        )

    @classmethod
    def find(cls, spark: SparkSession, prefix: str) -> dict[PartitionId, "Stored"]:
        """Return the completed writes in directories named ``<prefix><n>``, keyed by ``n``."""
        completed = {}
        for folder in map(
            posixpath.dirname, find_files(spark, f"{prefix}*/{COMMIT_MARKER}")
        ):
            suffix = posixpath.basename(folder).removeprefix(posixpath.basename(prefix))
            completed[None if suffix == _NULL_PARTITION else int(suffix)] = cls(
                spark, folder
            )
        return completed

    def move(self, target_dir: str) -> "Stored":
        """Rename the directory to ``target_dir`` and return the write at its new location."""
        rename(self.spark, self.folder, target_dir)
        return Stored(self.spark, target_dir)

    @property
    def details(self) -> dict:
        """The custom metadata that the writer recorded in the commit marker."""
        return self._receipt["details"]

    @property
    def schema(self) -> StructType:
        """The schema at write time, available even if no rows were written."""
        return StructType.fromJson(self._receipt["schema"])

    def read(self) -> DataFrame:
        """Read the stored rows with their original schema and column order."""
        df = self.spark.read.schema(self.schema).parquet(self.folder)
        return df.select(*map(quoted, self.schema.names))

    @cached_property
    def _receipt(self) -> dict:
        return json.loads(read_text(self.spark, f"{self.folder}/{COMMIT_MARKER}"))


def list_published_versions(spark: SparkSession, path: str) -> dict[int, Stored]:
    """Return all committed versions of a published table, keyed by version number."""
    versions = Stored.find(spark, f"{_versions_path(path)}/version-")
    if current := Stored.at(spark, path):
        versions[max(versions, default=0) + 1] = current
    return versions


def get_current_version(spark: SparkSession, path: str) -> Stored:
    """Return the latest committed version of a published table."""
    versions = list_published_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"Nothing is published in {path}")
    return versions[max(versions)]


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by :func:`publish`."""
    return get_current_version(spark, path).read()


def publish(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **details: object
) -> DataFrame:
    """Replace the table at ``path`` and return the stored rows.

    The previous version stays in place until the new one is fully written, then two renames swap
    them. After a crash between the renames, :func:`read_published` still returns the previous
    version. Raises ``FileExistsError`` if ``path`` holds anything other than a published table.
    """
    spark = rows.sparkSession
    versions_dir = _versions_path(path)
    previous = Stored.at(spark, path)
    if previous is None and (is_file(spark, path) or find_files(spark, f"{path}/*")):
        raise FileExistsError(f"{path} is not a published table; choose another folder")
    staged = Stored.attempt(rows, versions_dir, partition_by, details)
    if previous:
        previous.move(
            f"{versions_dir}/version-{max(list_published_versions(spark, path))}"
        )
    elif exists(spark, path):
        rename(spark, path, f"{versions_dir}/empty-{uuid.uuid4()}")
    return staged.move(path).read()


def _versions_path(path: str) -> str:
    parent_dir, table_name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent_dir, f"_{table_name}.versions")


def publish_as_table(rows: DataFrame, path: str, name: str) -> DataFrame:
    """Publish ``rows`` and register them as the external catalog table ``name``."""
    spark = rows.sparkSession
    table_exists = spark.catalog.tableExists(name)
    if table_exists and (
        spark.catalog.getTable(name).tableType != "EXTERNAL"
        or spark.table(name).dtypes != rows.dtypes
    ):
        raise ValueError(
            f"{name} is another kind of table; drop it or choose another name"
        )
    published_df = publish(rows, path)
    (folder,) = find_files(spark, path)
    if table_exists:
        spark.sql(
            "ALTER TABLE IDENTIFIER({name}) SET LOCATION {folder}",
            name=name,
            folder=folder,
        )
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(
            name, path=folder, source="parquet", schema=published_df.schema
        )
    return spark.table(name)


class PartitionedTable:
    """A table of write-once partitions, such as loads, years or batches.

    The partition id is read back as the integer column ``column``.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark = spark
        self.path = path
        self.column = column

    def parts(self) -> dict[PartitionId, Stored]:
        """Return the committed partitions, keyed by partition id."""
        return Stored.find(self.spark, f"{self.path}/{self.column}=")

    def part_folder(self, partition_id: PartitionId) -> str:
        """Return the directory of a partition."""
        return f"{self.path}/{self.column}={_NULL_PARTITION if partition_id is None else partition_id}"

    def part(self, partition_id: PartitionId) -> Stored | None:
        """Return a partition, or None if it is not committed."""
        return Stored.at(self.spark, self.part_folder(partition_id))

    def has(self, partition_id: PartitionId) -> bool:
        """Return whether the partition is committed."""
        return self.part(partition_id) is not None

    def write(
        self,
        partition_id: PartitionId,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **details: object,
    ) -> None:
        """Write a partition unless already committed, saving ``details`` in its commit marker."""
        if not self.has(partition_id):
            Stored.attempt(rows, self.path, partition_by, details).move(
                self.part_folder(partition_id)
            )

    def read(self, partitions: Iterable[Stored] | None = None) -> DataFrame:
        """Read the given committed partitions (all by default)."""
        partitions = list(self.parts().values() if partitions is None else partitions)
        if not partitions:
            raise FileNotFoundError(f"Nothing is stored in {self.path}")
        schema = partitions[-1].schema.add(self.column, "integer")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[p.folder for p in partitions]).select(
            *map(quoted, schema.names)
        )


class KeyedTable:
    """A merge-on-read table with one current row per key, updated by numbered upsert batches.

    A batch stores only the changed rows. Every ``compact_every`` batches the table is compacted
    into a full snapshot instead, which bounds the number of batches that a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 20,
    ):
        self.batches = PartitionedTable(spark, path, "batch")
        self.keys = list(keys)
        self.compact_every = compact_every

    def next_batch(self) -> int:
        """Return the id following the last committed batch, or 0 for a new table."""
        return max(self.batches.parts(), default=-1) + 1

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert ``changes_df``, which must have at most one row per key. Idempotent per batch."""
        active_batches = self._live_batches(before=batch_id)
        if len(active_batches) < self.compact_every:
            self.batches.write(batch_id, changes_df, whole_table=not active_batches)
        else:
            df = self.batches.read(active_batches).unionByName(
                changes_df.withColumn("batch", lit(batch_id))
            )
            self.batches.write(batch_id, self._newest(df), whole_table=True)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        active_batches = self._live_batches(before=self.next_batch())
        df = self.batches.read(active_batches)
        return df.drop("batch") if len(active_batches) == 1 else self._newest(df)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return max_row_per_key(rows, self.keys, col("batch")).drop("batch")

    def _live_batches(self, before: int) -> list[Stored]:
        """Return the last full snapshot and later batches. Older batches are never read again."""
        active_batches = []
        for batch in filter(None, map(self.batches.part, reversed(range(before)))):
            active_batches.insert(0, batch)
            if batch.details["whole_table"]:
                break
        return active_batches
