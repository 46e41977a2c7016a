"""Data quality checks for warehouse record errors that would distort screening and follow-up."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    to_date,
    when,
)

from cohortspark.functions.scalars import DateLike, timestamp
from cohortspark.operators.rows import union_by_name

# Table name -> (id column, timestamp column).
RECORD_TABLES = {
    "visit": ("visit_occurrence_id", "visit_start_datetime"),
    "note": ("note_id", "note_datetime"),
    "measurement": ("measurement_id", "measurement_datetime"),
    "procedure_occurrence": ("procedure_occurrence_id", "procedure_datetime"),
}

COMMON_CHECKS = (
    "repeated_id",
    "unknown_person",
    "unknown_stay",
    "missing_time",
    "after_cutoff",
    "after_death",
)
VISIT_CHECK = "ends_before_start"

ACCEPTED_FOLDER = "accepted"
QUARANTINE_FOLDER = "quarantine"


def with_destination(validated_df: DataFrame) -> DataFrame:
    """Add ``destination``, the output folder that each row is routed to based on its ``status``."""
    destination = when(col("status") == ACCEPTED_FOLDER, ACCEPTED_FOLDER).otherwise(
        QUARANTINE_FOLDER
    )
    return validated_df.withColumn("destination", destination)


def count_check_failures(
    tables: Mapping[str, DataFrame], persons: DataFrame, cutoff: DateLike
) -> DataFrame:
    """Return ``n_rows`` and ``n_failed`` for each table in :data:`RECORD_TABLES` and each check.

    Records are pre-aggregated per person and day, and per stay, before joining to ``person`` and
    ``visit``, so a skewed placeholder id contributes only a few rows to the joins.
    """
    records = union_by_name(
        tables[table].select(
            lit(table).alias("table_name"),
            "person_id",
            "visit_occurrence_id",
            col(time_col).alias("time"),
        )
        for table, (_, time_col) in RECORD_TABLES.items()
    )
    visits = tables["visit"]
    n_ends_before_start = count_if(
        col("visit_end_datetime") < col("visit_start_datetime")
    )
    partial_counts = union_by_name(
        [
            persons.sparkSession.tvf.explode(lit(list(RECORD_TABLES))).toDF(
                "table_name"
            ),
            _count_person_and_time_failures(records, persons, cutoff),
            *(_count_duplicate_ids(tables[table], table) for table in RECORD_TABLES),
            _count_by_keys(
                records.filter(isnotnull("visit_occurrence_id")), "visit_occurrence_id"
            )
            .join(visits, "visit_occurrence_id", "left_anti")
            .select("table_name", col("n").alias("unknown_stay")),
            visits.agg(
                lit("visit").alias("table_name"), n_ends_before_start.alias(VISIT_CHECK)
            ),
        ]
    )
    checks = [*COMMON_CHECKS, VISIT_CHECK]
    return (
        partial_counts.groupBy("table_name")
        .agg(
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in ["n_rows", *checks]]
        )
        .unpivot(["table_name", "n_rows"], checks, "check_name", "n_failed")
        .filter((col("check_name") != VISIT_CHECK) | (col("table_name") == "visit"))
        .select("table_name", "check_name", "n_rows", "n_failed")
    )


def _count_person_and_time_failures(
    records: DataFrame, persons: DataFrame, cutoff: DateLike
) -> DataFrame:
    is_after_cutoff = (col("time") > timestamp(cutoff)).alias("late")
    daily_counts = _count_by_keys(
        records, "person_id", to_date("time").alias("day"), is_after_cutoff
    )
    known_persons = persons.select(
        "person_id", lit(True).alias("known"), "death_datetime"
    )
    failure_conditions = {
        "unknown_person": isnull("known"),
        "missing_time": isnull("day"),
        "after_cutoff": col("late"),
        "after_death": col("day") > to_date("death_datetime"),
    }
    return daily_counts.join(known_persons, "person_id", "left").select(
        "table_name",
        col("n").alias("n_rows"),
        *[
            when(condition, col("n")).alias(name)
            for name, condition in failure_conditions.items()
        ],
    )


def _count_duplicate_ids(records: DataFrame, table: str) -> DataFrame:
    """Return partial counts of the duplicate ids in a table.

    Integer ids are packed into bitmaps of 64 consecutive values, which shuffles far fewer rows
    when the ids are dense.
    """
    id_col, _ = RECORD_TABLES[table]
    if (id_col, "string") in records.dtypes:
        bucket, n_distinct = col(id_col), lit(1)
    else:
        bucket = shiftright(id_col, 6)
        n_distinct = bit_count(bit_or(expr(f"shiftleft(1L, int({id_col} & 63))")))
    return (
        records.filter(isnotnull(id_col))
        .groupBy(bucket)
        .agg((count("*") - n_distinct).alias("repeated_id"))
        .select(lit(table).alias("table_name"), "repeated_id")
    )


def _count_by_keys(records: DataFrame, *keys: Column | str) -> DataFrame:
    return records.groupBy("table_name", *keys).agg(count("*").alias("n"))
