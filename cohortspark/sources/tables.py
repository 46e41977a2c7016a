"""Readers for input tables stored as Parquet or registered in the catalog."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortspark.operators.rows import repartition_scan
from cohortspark.sources.files import find_files
from cohortspark.sources.schemas import conform_to_schema

# Table locations: a directory containing ``<table>.parquet``, or a mapping from table name to a
# Parquet path or ``catalog:<name>``. Unlisted tables fall back to the mapping's ``folder`` entry.
Source = str | os.PathLike | Mapping[str, str]

CATALOG_PREFIX = "catalog:"


def resolve_table_location(source: Source, table: str) -> str:
    """Return the Parquet path or catalog reference of a table."""
    locations = source if isinstance(source, Mapping) else {"folder": os.fspath(source)}
    if table in locations:
        return locations[table]
    if "folder" not in locations:
        raise ValueError(f"No location is given for table {table}")
    return f"{locations['folder'].rstrip('/')}/{table}.parquet"


def has_table(spark: SparkSession, source: Source, table: str) -> bool:
    """Return whether the table is listed in the source mapping or exists in its directory."""
    if isinstance(source, Mapping) and (table in source or "folder" not in source):
        return table in source
    return bool(find_files(spark, resolve_table_location(source, table)))


def read_raw_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table as stored, without schema validation."""
    location = resolve_table_location(source, table)
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    return spark.read.parquet(location)


def read_table(
    spark: SparkSession, source: Source, table: str, *columns: str
) -> DataFrame:
    """Read ``columns`` of a table (all by default), validated against its declared schema."""
    return conform_to_schema(read_raw_table(spark, source, table), table, columns)


def read_table_with_extra_columns(
    spark: SparkSession, source: Source, table: str
) -> DataFrame:
    """Read and validate a table's declared columns, followed by any extra columns unchanged."""
    return conform_to_schema(
        read_raw_table(spark, source, table), table, keep_others=True
    )


def read_notes(spark: SparkSession, source: Source, *extra_columns: str) -> DataFrame:
    """Read note id, text and ``extra_columns``, repartitioned to parallelise text analysis."""
    columns = dict.fromkeys(["note_id", "note_text", *extra_columns])
    return repartition_scan(read_table(spark, source, "note", *columns), "note_id")
