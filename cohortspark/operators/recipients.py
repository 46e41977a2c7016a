"""Identify patients with a coded infusion and derive their care pathway and outcomes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    datediff,
    isnotnull,
    min_by,
    sort_array,
    struct,
    to_date,
    when,
    year,
)

from cohortspark.functions.scalars import DateLike, is_true
from cohortspark.operators.followup import first_record
from cohortspark.operators.joins import join_within_days
from cohortspark.study import CUTOFF, INFUSION_CODE

# The steps that precede an infusion, in their expected order: concept label -> date column.
PATHWAY_STEPS = {
    "apherese": "apheresis_date",
    "bridge": "bridge_date",
    "lymphodepletion": "lymphodepletion_date",
}


def infusion_codes(procedures: DataFrame, code: str = INFUSION_CODE) -> DataFrame:
    """Filter procedures to the rows with the therapy's infusion code."""
    return procedures.filter(col("procedure_source_value") == code)


def get_first_infusions(procedures: DataFrame, cutoff: DateLike = CUTOFF) -> DataFrame:
    """Return each person's earliest coded infusion up to the cutoff, with its stay id."""
    infusions = procedures.select(
        "person_id",
        col("procedure_datetime").alias("infusion_datetime"),
        "visit_occurrence_id",
        "procedure_occurrence_id",
    )
    first_infusions = first_record(
        infusions, "infusion_datetime", "procedure_occurrence_id", cutoff
    )
    return first_infusions.drop("procedure_occurrence_id")


def with_stay_details(recipients: DataFrame, stay_details: DataFrame) -> DataFrame:
    """Left join ``stay_details``, which has one row per stay, to recipients.

    Null or placeholder stay ids can skew the join key. Adaptive query execution splits skewed
    partitions, provided that ``stay_details`` is a stored table and not an aggregate.
    """
    detail_cols = [
        name for name in stay_details.columns if name != "visit_occurrence_id"
    ]
    joined = recipients.join(stay_details, "visit_occurrence_id", "left")
    return joined.select(*recipients.columns, *detail_cols)


def with_infusion_stay(recipients: DataFrame, visits: DataFrame) -> DataFrame:
    """Add the ``care_site_id`` of the infusion stay and its length, ``stay_days``."""
    start = col("visit_start_datetime")
    end = col("visit_end_datetime")
    stay_days = when(end >= start, datediff(end, start)).alias("stay_days")
    stays = visits.select("visit_occurrence_id", "care_site_id", stay_days)
    return with_stay_details(recipients, stays)


def with_demographics(recipients: DataFrame, persons: DataFrame) -> DataFrame:
    """Add ``age`` in the year of the infusion, ``gender_source_value`` and ``death_datetime``."""
    age = (year("infusion_datetime") - col("year_of_birth")).alias("age")
    return recipients.join(persons, "person_id", "left").select(
        *recipients.columns, age, "gender_source_value", "death_datetime"
    )


def count_date_votes(mentions: DataFrame, *keys: str) -> DataFrame:
    """Count the distinct notes per key and ``ent_date`` as ``n_votes``."""
    dated_mentions = mentions.filter(isnotnull("ent_date"))
    return dated_mentions.groupBy(*keys, "ent_date").agg(
        count_distinct("note_id").alias("n_votes")
    )


def most_voted_date(condition: Column | None = None) -> Column:
    """Aggregate :func:`count_date_votes` to the date with the most votes, the earliest on ties."""
    sort_key = struct(-col("n_votes"), "ent_date")
    return min_by(
        "ent_date", sort_key if condition is None else when(condition, sort_key)
    )


def with_pathway(
    recipients: DataFrame,
    mentions: DataFrame,
    lookback_days: int = 180,
    steps: Mapping[str, str] = PATHWAY_STEPS,
) -> DataFrame:
    """Add the date of each pre-infusion step, using the most voted date in ``mentions``.

    Also adds ``infusion_date``, ``wait_days`` since the first step, and ``in_order``.
    """
    step_mentions = join_within_days(
        mentions.filter(col("label").isin(*steps)).select(
            "person_id", "note_id", "label", "ent_date"
        ),
        "ent_date",
        recipients.select("person_id", "infusion_datetime"),
        "infusion_datetime",
        -lookback_days,
        0,
    )
    date_aggs = [
        most_voted_date(col("label") == label).alias(name)
        for label, name in steps.items()
    ]
    step_dates = (
        count_date_votes(step_mentions, "person_id", "label")
        .groupBy("person_id")
        .agg(*date_aggs)
    )
    first_step_col = next(iter(steps.values()))
    non_null_dates = array_compact(array(*steps.values()))
    return recipients.join(step_dates, "person_id", "left").withColumns(
        {
            "infusion_date": to_date("infusion_datetime"),
            "wait_days": datediff("infusion_datetime", first_step_col),
            "in_order": non_null_dates == sort_array(non_null_dates),
        }
    )


def with_readmission(
    recipients: DataFrame, episodes: DataFrame, within_days: int
) -> DataFrame:
    """Add ``discharged`` (discharged alive from the infusion episode) and ``readmitted``."""
    infusion_date = to_date("infusion_datetime")
    start_date = to_date("episode_start")
    end_date = to_date("episode_end")
    episode_dates = (
        episodes.join(recipients.select("person_id", "infusion_datetime"), "person_id")
        .filter(end_date >= infusion_date)
        .groupBy("person_id")
        .agg(
            F.max(when(start_date <= infusion_date, end_date)).alias("_left_on"),
            F.min(when(start_date > infusion_date, start_date)).alias("_back_on"),
        )
    )
    died_in_hospital = is_true(to_date("death_datetime") <= col("_left_on"))
    discharged = isnotnull("_left_on") & ~died_in_hospital
    readmitted_in_window = is_true(datediff("_back_on", "_left_on") <= within_days)
    return recipients.join(episode_dates, "person_id", "left").select(
        *recipients.columns,
        discharged.alias("discharged"),
        (discharged & readmitted_in_window).alias("readmitted"),
    )


def survival_after_infusion(recipients: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add ``event`` (death) and ``time``: days to death, or to the last contact if censored.

    ``contacts`` has each person's ``death_datetime`` and ``latest_news``. Recipients whose time
    is null or negative are dropped.
    """
    time = datediff(coalesce("death_datetime", "latest_news"), "infusion_datetime")
    return (
        recipients.join(
            contacts.select("person_id", "death_datetime", "latest_news"), "person_id"
        )
        .withColumns({"time": time, "event": isnotnull("death_datetime")})
        .filter(col("time") >= 0)
    )
