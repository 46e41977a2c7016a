"""First and last records of each patient, and the follow-up time between them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    get,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from cohortspark.functions.scalars import DateLike, timestamp
from cohortspark.operators.rows import min_row_per_key
from cohortspark.study import CUTOFF

# Timestamp column of each table that records patient contact. Ties go to the first table listed.
CONTACT_TIME_COLUMNS = {
    "visit": "visit_end_datetime",
    "note": "note_datetime",
    "measurement": "measurement_datetime",
}


def filter_to_cutoff(
    records: DataFrame, time: str, cutoff: DateLike = CUTOFF
) -> DataFrame:
    """Keep the records at or before the cutoff. Records with a null timestamp are dropped."""
    return records.filter(col(time) <= timestamp(cutoff))


def last_record(
    records: DataFrame, time: str, record_id: str, cutoff: DateLike = CUTOFF
) -> DataFrame:
    """Return each person's latest full row up to the cutoff, breaking ties by lowest id."""
    sort_key = struct(timestamp(cutoff) - col(time), record_id)
    return min_row_per_key(
        filter_to_cutoff(records, time, cutoff), ["person_id"], sort_key
    )


def first_record(
    records: DataFrame, time: str, record_id: str, cutoff: DateLike = CUTOFF
) -> DataFrame:
    """Return each person's earliest full row up to the cutoff, breaking ties by lowest id."""
    return min_row_per_key(
        filter_to_cutoff(records, time, cutoff), ["person_id"], struct(time, record_id)
    )


def with_index_visit(
    persons: DataFrame, visits: DataFrame, cutoff: DateLike = CUTOFF
) -> DataFrame:
    """Add each person's first visit: ``first_visit_occurrence_id`` and its start, ``t0``."""
    visit_starts = visits.select(
        "person_id",
        col("visit_occurrence_id").alias("first_visit_occurrence_id"),
        col("visit_start_datetime").alias("t0"),
    )
    first_visits = first_record(visit_starts, "t0", "first_visit_occurrence_id", cutoff)
    return persons.join(first_visits, "person_id", "left")


def with_last_contact(
    persons: DataFrame,
    visits: DataFrame,
    notes: DataFrame,
    measurements: DataFrame,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Add each table's latest timestamp up to the cutoff, and ``latest_news``.

    ``latest_news`` is the latest of those timestamps and ``death_datetime``. The cutoff does not
    apply to ``death_datetime``.
    """
    for records, time in zip(
        (visits, notes, measurements), CONTACT_TIME_COLUMNS.values()
    ):
        filtered = filter_to_cutoff(records, time, cutoff)
        latest = filtered.groupBy("person_id").agg(F.max(time).alias(time))
        persons = persons.join(latest, "person_id", "left")
    return persons.withColumn(
        "latest_news", greatest("death_datetime", *CONTACT_TIME_COLUMNS.values())
    )


def compute_follow_up(
    persons: DataFrame,
    visits: DataFrame,
    notes: DataFrame,
    measurements: DataFrame,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Add each person's last contact, first visit and the calendar days between them."""
    with_contact = with_last_contact(persons, visits, notes, measurements, cutoff)
    return with_index_visit(with_contact, visits, cutoff).withColumn(
        "followup_time_in_days", datediff("latest_news", "t0")
    )


def compute_follow_up_at_cutoffs(
    persons: DataFrame,
    visits: DataFrame,
    notes: DataFrame,
    measurements: DataFrame,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Like :func:`compute_follow_up`, but for several cutoffs in one pass over the records.

    Returns one row per person and ``cutoff``, omitting cutoffs before the person's first visit.
    """
    max_cutoff = max(cutoffs)

    def max_time_as_of(time: str, cutoff: date) -> Column:
        return F.max(when(col(time) <= timestamp(cutoff), col(time)))

    started_visits = filter_to_cutoff(visits, "visit_start_datetime", max_cutoff)
    first_visits = started_visits.groupBy("person_id").agg(
        F.min("visit_start_datetime").alias("t0")
    )
    wide_df = persons.join(first_visits, "person_id")
    for records, time in zip(
        (visits, notes, measurements), CONTACT_TIME_COLUMNS.values()
    ):
        latest_times = array(
            *[max_time_as_of(time, cutoff) for cutoff in cutoffs]
        ).alias(time)
        per_person = (
            filter_to_cutoff(records, time, max_cutoff)
            .groupBy("person_id")
            .agg(latest_times)
        )
        wide_df = wide_df.join(per_person, "person_id", "left")

    contact_times = [get(time, col("_index")) for time in CONTACT_TIME_COLUMNS.values()]
    return (
        wide_df.select("*", posexplode(lit(list(cutoffs))).alias("_index", "cutoff"))
        .filter(col("t0") <= col("cutoff").cast("timestamp_ntz"))
        .withColumn("latest_news", greatest("death_datetime", *contact_times))
        .withColumn("followup_time_in_days", datediff("latest_news", "t0"))
        .drop("_index", *CONTACT_TIME_COLUMNS.values())
    )
