"""Jobs that compute each patient's first and last known contact."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, lit, median

from cohortspark.functions.scalars import DateLike, is_true
from cohortspark.operators.followup import (
    CONTACT_TIME_COLUMNS,
    first_record,
    compute_follow_up,
    compute_follow_up_at_cutoffs,
    last_record,
)
from cohortspark.operators.rows import quoted, union_by_name, prefix_conflicting_columns
from cohortspark.plans.inputs import read_contact_tables
from cohortspark.sources.schemas import SCHEMAS
from cohortspark.sources.tables import Source, read_table, read_table_with_extra_columns
from cohortspark.study import CUTOFF

YEAR_ENDS = tuple(date(year, 12, 31) for year in range(2019, 2025))

# Table name -> (record id column, record type column).
_RECORD_COLUMNS = {
    "visit": ("visit_occurrence_id", "visit_source_value"),
    "note": ("note_id", "note_class_source_value"),
    "measurement": ("measurement_id", "measurement_source_value"),
}


def patient_followup(
    spark: SparkSession, source: Source, *, cutoff: DateLike = CUTOFF
) -> DataFrame:
    """Return each patient's first visit, last known contact and days of follow-up.

    Columns of ``person`` outside the declared schema are appended, prefixed with ``person_`` if
    their name conflicts with an output column.
    """
    persons, *record_dfs = read_contact_tables(spark, source)
    added_columns = (
        compute_follow_up(persons, *record_dfs, cutoff).drop(*persons.columns).columns
    )
    full_persons = prefix_conflicting_columns(
        read_table_with_extra_columns(spark, source, "person"), added_columns, "person_"
    )
    extra_columns = map(quoted, full_persons.drop(*SCHEMAS["person"]).columns)
    return compute_follow_up(full_persons, *record_dfs, cutoff).select(
        *persons.columns, *added_columns, *extra_columns
    )


def last_records(
    spark: SparkSession, source: Source, *, cutoff: DateLike = CUTOFF
) -> DataFrame:
    """Return each patient's latest visit, note and lab result, which determine last contact."""
    return _records(spark, source, last_record, CONTACT_TIME_COLUMNS, cutoff)


def first_records(
    spark: SparkSession, source: Source, *, cutoff: DateLike = CUTOFF
) -> DataFrame:
    """Return each patient's earliest visit, note and lab result.

    A note or result that predates the first visit indicates that follow-up starts too late.
    """
    time_columns = {**CONTACT_TIME_COLUMNS, "visit": "visit_start_datetime"}
    return _records(spark, source, first_record, time_columns, cutoff)


def followup_by_cutoff(
    spark: SparkSession,
    source: Source,
    *,
    cutoffs: Sequence[date] = YEAR_ENDS,
    lost_after_days: int = 365,
) -> DataFrame:
    """Summarise cohort size, length of follow-up and loss to follow-up at each cutoff."""
    cutoffs = sorted(set(cutoffs))
    followup_days = col("followup_time_in_days")
    has_recent_contact = is_true(datediff("cutoff", "latest_news") <= lost_after_days)
    summary = (
        compute_follow_up_at_cutoffs(*read_contact_tables(spark, source), cutoffs)
        .groupBy("cutoff")
        .agg(
            count("*").alias("n_patients"),
            count(followup_days).alias("n_followed"),
            F.sum(followup_days).alias("total_days"),
            median(followup_days).alias("median_days"),
            count_if(isnull("death_datetime") & ~has_recent_contact).alias("n_lost"),
        )
    )
    cutoffs_df = spark.tvf.explode(lit(cutoffs)).toDF("cutoff")
    return cutoffs_df.join(summary, "cutoff", "left").fillna(
        0, ["n_patients", "n_followed", "total_days", "n_lost"]
    )


def _records(
    spark: SparkSession,
    source: Source,
    selector: Callable[[DataFrame, str, str, DateLike], DataFrame],
    time_columns: dict[str, str],
    cutoff: DateLike,
) -> DataFrame:
    def select_records(table: str) -> DataFrame:
        id_column, type_column = _RECORD_COLUMNS[table]
        columns = dict.fromkeys(
            [
                "person_id",
                "visit_occurrence_id",
                id_column,
                type_column,
                time_columns[table],
            ]
        )
        records = read_table(spark, source, table, *columns)
        return selector(records, time_columns[table], id_column, cutoff).select(
            "person_id",
            lit(table).alias("source"),
            col(id_column).alias("record_id"),
            col(time_columns[table]).alias("record_datetime"),
            "visit_occurrence_id",
            col(type_column).alias("record_kind"),
        )

    dfs = list(map(select_records, time_columns))
    if any(("record_id", "string") in df.dtypes for df in dfs):
        dfs = [
            df.withColumn("record_id", col("record_id").cast("string")) for df in dfs
        ]
    return union_by_name(dfs)
