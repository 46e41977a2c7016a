"""Jobs that ingest and validate warehouse and insurer data before analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    struct,
    when,
)

from cohortspark.functions.dates import parse_claim_date
from cohortspark.functions.scalars import DateLike
from cohortspark.operators.claims import PATIENT_COLUMN, union_extracts
from cohortspark.operators.joins import Lookup
from cohortspark.operators.quality import (
    ACCEPTED_FOLDER,
    RECORD_TABLES,
    count_check_failures,
    with_destination,
)
from cohortspark.operators.rows import quoted, prefix_conflicting_columns
from cohortspark.scratch import materialize, resolve_output_dir
from cohortspark.sources.claim_files import MALFORMED_RECORD_COLUMN, read_claim_files
from cohortspark.sources.store import PartitionedTable, publish
from cohortspark.sources.tables import (
    Source,
    resolve_table_location,
    read_table,
    read_table_with_extra_columns,
)
from cohortspark.study import CUTOFF


def note_intake(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write valid notes partitioned by year, and quarantine the rest with the reason in ``status``.

    The ``destination=accepted`` and ``destination=quarantine`` partitions of
    ``<output>/checked_notes`` are written in one pass and replaced together. All source columns
    are preserved; any that conflict with an added column are prefixed with ``source_``.
    """
    added_columns = ("stranger", "status", "note_year", "destination")
    notes = prefix_conflicting_columns(
        read_table_with_extra_columns(spark, source, "note"), added_columns, "source_"
    )
    persons = read_table(spark, source, "person", "person_id")
    unknown_persons = Lookup.of(
        notes.select("person_id").distinct().join(persons, "person_id", "anti")
    )
    status = (
        when(col("stranger"), "unknown_person")
        .when(col("note_text").rlike(r"\S"), ACCEPTED_FOLDER)
        .otherwise("no_text")
    )
    year = coalesce(F.year("note_datetime"), F.year("note_date"))
    checked_notes = unknown_persons.mark(notes, "person_id", "stranger").select(
        *map(quoted, notes.columns), status.alias("status"), year.alias("note_year")
    )
    path = resolve_output_dir(spark, output, "checked_notes")
    published = publish(
        with_destination(checked_notes), path, ["destination", "note_year"]
    )
    return published.select(
        "note_id", "status", "note_year", length("note_text").alias("n_chars")
    )


def claims_extract_load(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    delimiter: str = ",",
    line_end: str = "\n",
) -> DataFrame:
    """Load the delimited files at the source's ``ccam_files`` and ``ucd_files`` into one table.

    Claims are deduplicated and written to ``<output>/claims`` with a parsed ``care_date``, under
    ``destination=accepted`` or, with the reason in ``status``, ``destination=quarantine``.
    Previously loaded claims are skipped. Returns a summary that accounts for every row of each
    delivery. The patient id of a malformed record is unreliable, so the record is counted under
    ``n_no_patient``, and under a null ``delivery_date`` if that cannot be parsed either.
    """
    raw_claims = union_extracts(
        read_claim_files(
            spark,
            resolve_table_location(source, "ccam_files"),
            "ccam_claims",
            delimiter,
            line_end,
        ),
        read_claim_files(
            spark,
            resolve_table_location(source, "ucd_files"),
            "ucd_claims",
            delimiter,
            line_end,
        ),
    )
    status = (
        when(isnotnull(MALFORMED_RECORD_COLUMN), "malformed")
        .when(isnull(nullif(PATIENT_COLUMN, lit(""))), "no_patient")
        .when(isnull("care_date"), "bad_date")
        .otherwise(ACCEPTED_FOLDER)
    )
    claims = (
        raw_claims.groupBy(*raw_claims.columns)
        .agg(count("*").alias("n_copies"))
        .withColumn("care_date", parse_claim_date(col("exe_soi_dtd")))
        .withColumn("status", status)
    )
    table = PartitionedTable(spark, resolve_output_dir(spark, output, "claims"), "load")
    load_ids = table.parts()
    if load_ids:
        join_key = struct(*raw_claims.columns)
        existing_keys = table.read().select(join_key.alias("stored"))
        claims = materialize(
            claims.join(existing_keys, join_key == col("stored"), "anti")
        )
    if not load_ids or not claims.isEmpty():
        table.write(
            max(load_ids, default=0) + 1, with_destination(claims), ["destination"]
        )
    return _summarize_deliveries(table.read())


def warehouse_quality_report(
    spark: SparkSession, source: Source, *, cutoff: DateLike = CUTOFF
) -> DataFrame:
    """Count data quality issues in warehouse records that would distort screening and follow-up."""
    tables = {}
    for table, id_and_time_columns in RECORD_TABLES.items():
        end_columns = ["visit_end_datetime"] if table == "visit" else []
        columns = dict.fromkeys(
            ["person_id", "visit_occurrence_id", *id_and_time_columns, *end_columns]
        )
        tables[table] = read_table(spark, source, table, *columns)
    persons = read_table(spark, source, "person", "person_id", "death_datetime")
    return count_check_failures(tables, persons, cutoff)


def _summarize_deliveries(claims: DataFrame) -> DataFrame:
    def has_status(*statuses: str) -> Column:
        return col("status").isin(*statuses)

    accepted_care_date = when(has_status(ACCEPTED_FOLDER), col("care_date"))
    return claims.groupBy("source", "delivery_date").agg(
        F.sum("n_copies").alias("n_read"),
        F.sum(col("n_copies") - 1).alias("n_repeats"),
        count_if(has_status("no_patient", "malformed")).alias("n_no_patient"),
        count_if(has_status("bad_date")).alias("n_bad_date"),
        count_if(has_status(ACCEPTED_FOLDER)).alias("n_loaded"),
        F.min(accepted_care_date).alias("first_care_date"),
        F.max(accepted_care_date).alias("last_care_date"),
    )
