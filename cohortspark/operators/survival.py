"""Kaplan-Meier estimators and derived survival statistics.

A subjects table has a stratum column, a finite ``time`` and a boolean ``event``. It is first
aggregated to counts per stratum and distinct time, and all later steps operate on those counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    inline,
    least,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from cohortspark.functions.scalars import is_finite
from cohortspark.operators.running import (
    RunningAggregate,
    magnitude_bucket,
    running_product,
    running_sum,
    with_running_aggregates,
)
from cohortspark.scratch import materialize
from cohortspark.study import ENDPOINTS

# Standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.959964

# Count tables up to this many rows use one window partition per stratum. Whole-day times stay far
# below the limit for any number of subjects; finer times may exceed it and are scanned in blocks.
MAX_UNSPLIT_COUNTS = 100_000


def with_first_event(
    outcomes: DataFrame, endpoints: Sequence[str] = ENDPOINTS
) -> DataFrame:
    """Add the composite endpoint: the earliest of the ``endpoints``, the first listed on ties.

    Zero, null and non-finite values mean that an endpoint did not occur. If none occurred,
    ``first_event_time`` is 0, ``first_event_name`` is ``"0"`` and ``time`` is ``followup``.
    """

    def event_time(column: str) -> Column:
        return when(is_finite(col(column)) & (col(column) != 0), col(column))

    earliest_time = least(*[event_time(column) for column in endpoints], lit(None))
    event_name = coalesce(
        *[when(col(column) == earliest_time, column) for column in endpoints]
    )
    followup_time = when(is_finite(col("followup")), col("followup"))
    return outcomes.withColumns(
        {
            "first_event_time": coalesce(earliest_time, lit(0.0)),
            "first_event_name": coalesce(event_name, lit("0")),
            "time": coalesce(earliest_time, followup_time),
            "event": earliest_time.isNotNull(),
        }
    )


@dataclass(frozen=True)
class TimeCounts:
    """Counts with one row per stratum and ``time``, supporting running aggregates over time."""

    rows: DataFrame
    strata: Sequence[str]
    split: bool

    @classmethod
    def of(cls, counts: DataFrame, strata: Sequence[str]) -> "TimeCounts":
        """Materialize ``counts`` and use its row count to decide whether to scan in blocks."""
        materialized = materialize(counts)
        return cls(
            materialized, strata, split=materialized.count() > MAX_UNSPLIT_COUNTS
        )

    def forwards(self, **aggregates: RunningAggregate) -> "TimeCounts":
        """Add running aggregates in ascending time order within each stratum."""
        return self._scan(col("time"), aggregates)

    def backwards(self, **aggregates: RunningAggregate) -> "TimeCounts":
        """Add running aggregates in descending time order within each stratum."""
        return self._scan(-col("time"), aggregates)

    def _scan(
        self, sort_key: Column, aggregates: Mapping[str, RunningAggregate]
    ) -> "TimeCounts":
        block = magnitude_bucket(sort_key) if self.split else None
        return replace(
            self,
            rows=with_running_aggregates(
                self.rows, self.strata, [sort_key], block, **aggregates
            ),
        )


def build_risk_sets(subjects: DataFrame, stratum: str, **counts: Column) -> TimeCounts:
    """Compute ``n_events``, ``n_censored``, ``n_at_risk`` and ``counts`` per stratum and time."""
    counts_by_time = (
        subjects.dropna(subset=["time", "event"])
        .groupBy(stratum, "time")
        .agg(
            count_if("event").alias("n_events"),
            count_if(~col("event")).alias("n_censored"),
            *[count.alias(name) for name, count in counts.items()],
        )
    )
    n_removed = col("n_events") + col("n_censored")
    return TimeCounts.of(counts_by_time, [stratum]).backwards(
        n_at_risk=running_sum(n_removed)
    )


def conditional_survival() -> Column:
    """Return the fraction of a risk set with no event at its time, or null if the set is empty."""
    return 1 - try_divide("n_events", "n_at_risk")


def kaplan_meier(subjects: DataFrame, stratum: str, z: float = Z_95) -> DataFrame:
    """Estimate each stratum's product-limit curve (Kaplan and Meier, 1958), one row per time.

    ``ci_lower`` and ``ci_upper`` bound the log-log confidence interval with Greenwood's variance,
    and ``survival_before`` is the survival probability just before each time.
    """
    n_at_risk = col("n_at_risk").cast("double")
    n_events = col("n_events")
    curve = build_risk_sets(subjects, stratum).forwards(
        survival=running_product(conditional_survival()),
        survival_before=running_product(conditional_survival(), include_row=False),
        greenwood=running_sum(try_divide(n_events, n_at_risk * (n_at_risk - n_events))),
    )
    survival = col("survival")
    # The confidence interval has zero width where survival is 0 or 1.
    half_width = coalesce(try_divide(z * sqrt("greenwood"), -log(survival)), lit(0.0))
    return curve.rows.select(
        stratum,
        "time",
        "n_at_risk",
        "n_events",
        "n_censored",
        "survival",
        F.pow(survival, exp(half_width)).alias("ci_lower"),
        F.pow(survival, exp(-half_width)).alias("ci_upper"),
        (col("n_censored") > 0).alias("censor_mark"),
        coalesce("survival_before", lit(1.0)).alias("survival_before"),
    )


def weighted_kaplan_meier(subjects: DataFrame, stratum: str) -> DataFrame:
    """Estimate each stratum's ``survival`` and, using subject ``weight``, ``adjusted_survival``."""
    weight_aggs = {
        "weight_leaving": F.sum("weight"),
        "weight_events": F.sum(when(col("event"), col("weight")).otherwise(0.0)),
    }
    # Detect zero survivors from the exact counts, as sums of weights can differ by rounding error.
    weighted_conditional_survival = when(
        col("n_events") == col("n_at_risk"), 0.0
    ).otherwise(1 - col("weight_events") / col("weight_at_risk"))
    curves = {
        "survival": running_product(conditional_survival()),
        "adjusted_survival": running_product(weighted_conditional_survival),
    }
    risk_set_cols = ("n_at_risk", "n_events", "weight_at_risk", "weight_events")
    return (
        build_risk_sets(subjects, stratum, **weight_aggs)
        .backwards(weight_at_risk=running_sum(col("weight_leaving")))
        .forwards(**curves)
        .rows.select(stratum, "time", *risk_set_cols, *curves)
    )


def overall_survival_table(curve: DataFrame, stratum: str) -> DataFrame:
    """Format a curve as an overall survival table with ``time_days`` and ``n_deaths`` columns."""
    return curve.select(
        stratum,
        col("time").alias("time_days"),
        "n_at_risk",
        col("n_events").alias("n_deaths"),
        "n_censored",
        "survival",
    )


def survival_at(time: float) -> Column:
    """Aggregate a curve to its survival probability at ``time``."""
    return coalesce(F.min(when(col("time") <= time, col("survival"))), lit(1.0))


def median_survival_time(curve_col: str = "survival") -> Column:
    """Aggregate a curve, or a confidence bound, to the first time it is at or below 0.5."""
    return F.min(when(col(curve_col) <= 0.5 + 1e-9, col("time")))


def restricted_mean_survival(horizon: float) -> Column:
    """Aggregate a curve to the area under it from 0 to ``horizon``.

    Computed as ``horizon`` minus the sum of each drop in survival times the time remaining.
    """
    survival_drop = col("survival_before") - col("survival")
    remaining_time = least(greatest(horizon - col("time"), lit(0.0)), lit(horizon))
    return greatest(horizon - F.sum(survival_drop * remaining_time), lit(0.0))


def at_risk_counts(
    subjects: DataFrame, stratum: str, steps: Sequence[float], step_length: float = 1.0
) -> DataFrame:
    """Count subjects at risk, events and censorings per stratum as of ``step * step_length``."""
    time, event = col("time"), col("event")

    def counts_at_step(step: float) -> Column:
        step_time = step * step_length
        return struct(
            lit(step).alias("step"),
            count_if(time >= step_time).alias("n_risk_start"),
            count_if(time > step_time).alias("n_risk_end"),
            count_if(event & (time <= step_time)).alias("n_events"),
            count_if(~event & (time <= step_time)).alias("n_censored"),
        )

    step_counts = array(*[counts_at_step(step) for step in steps]).alias("steps")
    counts_by_stratum = (
        subjects.dropna(subset=["time", "event"]).groupBy(stratum).agg(step_counts)
    )
    return counts_by_stratum.select(stratum, inline("steps"))


def cumulative_incidence(
    subjects: DataFrame, stratum: str, causes: Mapping[str, Column]
) -> DataFrame:
    """Estimate the cumulative incidence of each competing risk (Aalen and Johansen, 1978).

    ``causes`` maps each cause's name to the condition that identifies its events. Returns one row
    per stratum and event time, with ``n_<name>`` and ``incidence_<name>``.
    """
    counts = {
        f"n_{name}": count_if(col("event") & cause) for name, cause in causes.items()
    }
    event_free = coalesce("event_free", lit(1.0))
    incidences = {
        f"incidence_{name}": running_sum(
            event_free * col(f"n_{name}") / col("n_at_risk")
        )
        for name in causes
    }
    return (
        build_risk_sets(subjects, stratum, **counts)
        .forwards(event_free=running_product(conditional_survival(), include_row=False))
        .forwards(**incidences)
        .rows.filter(col("n_events") > 0)
        .select(stratum, "time", "n_at_risk", *counts, *incidences)
    )
