"""Continuous patient episodes: hospitalisations and runs of lab results below a threshold.

The placeholder person id that a warehouse assigns to unmatched records can account for a large
share of a table. Such skewed keys are processed in hourly blocks
(see :mod:`cohortspark.operators.running`).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    when,
)

from cohortspark.functions.scalars import hours, is_true
from cohortspark.operators.labs import deduplicate_results
from cohortspark.operators.running import (
    RunningAggregate,
    find_skewed_keys,
    hour_bucket,
    running_max,
    running_sum,
    with_running_aggregates,
)
from cohortspark.scratch import materialize

INTENSIVE_CARE = "icu"
HOSPITAL_STAY_TYPES = ("inpatient", INTENSIVE_CARE)


@dataclass(frozen=True)
class _PersonHistoryScanner:
    """Computes running aggregates per person in time order.

    ``crowded`` lists the skewed person ids, whose rows are processed in hourly blocks.
    """

    crowded: list[int]

    def scan(
        self,
        df: DataFrame,
        time_col: str,
        tiebreak_col: str,
        **aggregates: RunningAggregate
    ) -> DataFrame:
        if not self.crowded:
            return with_running_aggregates(
                df, ["person_id"], [time_col, tiebreak_col], None, **aggregates
            )
        block = when(col("person_id").isin(self.crowded), hour_bucket(col(time_col)))
        return with_running_aggregates(
            materialize(df),
            ["person_id"],
            [time_col, tiebreak_col],
            block,
            **aggregates
        )


def merge_stays(visits: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Merge each person's hospital stays that overlap or are at most ``max_gap_hours`` apart.

    A stay whose end is null or before its start is treated as ending at its start time.
    """
    visit_type = col("visit_source_value")
    start = col("visit_start_datetime")
    admissions = visits.filter(
        visit_type.isin(*HOSPITAL_STAY_TYPES) & start.isNotNull()
    )
    scanner = _PersonHistoryScanner(find_skewed_keys(admissions, "person_id"))
    # Collapse duplicate registrations so that each stay enters the scan as one row.
    stays = admissions.groupBy("person_id", start.alias("start"), "care_site_id").agg(
        F.max(greatest(start, "visit_end_datetime")).alias("end"),
        count("*").alias("n_stays"),
        bool_or(visit_type == INTENSIVE_CARE).alias("icu"),
    )
    order_by = ("start", "care_site_id")
    with_prior_end = scanner.scan(
        stays, *order_by, covered=running_max(col("end"), include_row=False)
    )
    continues_episode = is_true(col("start") <= col("covered") + hours(max_gap_hours))
    numbered = scanner.scan(
        with_prior_end,
        *order_by,
        n_opened=running_sum((~continues_episode).cast("int"))
    )
    episode_index = (col("n_opened") - 1).cast("int").alias("episode_index")
    return numbered.groupBy("person_id", episode_index).agg(
        F.min("start").alias("episode_start"),
        F.max("end").alias("episode_end"),
        F.sum("n_stays").alias("n_stays"),
        count_distinct("care_site_id").alias("n_sites"),
        bool_or("icu").alias("any_icu"),
    )


def find_low_value_episodes(results: DataFrame, threshold: float) -> DataFrame:
    """Return each person's maximal runs of consecutive ``results`` below ``threshold``.

    ``results`` must hold timestamped results of a single test. The first result after a run marks
    the recovery.
    """
    measured_at = col("measurement_datetime")
    is_low = col("value") < threshold
    scanner = _PersonHistoryScanner(find_skewed_keys(results, "person_id"))
    # Gaps and islands: a run and its recovery result share the same count of prior normal results.
    with_normal_count = scanner.scan(
        deduplicate_results(results, "person_id", "measurement_datetime", "value"),
        "measurement_datetime",
        "measurement_id",
        normal_before=running_sum((~is_low).cast("int"), include_row=False),
    )
    runs = (
        with_normal_count.groupBy(
            "person_id", coalesce("normal_before", lit(0)).alias("run")
        )
        .agg(
            F.min(measured_at).alias("onset_datetime"),
            count_if(is_low).alias("n_results"),
            F.min("value").alias("nadir"),
            F.max(when(~is_low, measured_at)).alias("recovery_datetime"),
        )
        .filter(col("n_results") > 0)
    )
    numbered = scanner.scan(runs, "onset_datetime", "run", number=running_sum(lit(1)))
    return numbered.select(
        "person_id",
        (col("number") - 1).cast("int").alias("episode_index"),
        "onset_datetime",
        "n_results",
        "nadir",
        "recovery_datetime",
        datediff("recovery_datetime", "onset_datetime").alias("days_to_recovery"),
    )
