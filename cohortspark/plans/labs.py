"""Jobs that analyse laboratory results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, isnotnull, percentile_approx

from cohortspark.functions.scalars import DateLike
from cohortspark.operators.episodes import find_low_value_episodes
from cohortspark.operators.joins import Lookup
from cohortspark.operators.labs import (
    get_baseline_results,
    compute_daily_quartiles,
    deduplicate_results,
    summarize_stay_results,
)
from cohortspark.plans.inputs import read_infusions, read_lab_results
from cohortspark.sources.tables import Source
from cohortspark.study import CUTOFF, INFUSION_CODE

_PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def stay_lab_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Build each stay's lab profile by summarising its results per test and unit."""
    return summarize_stay_results(read_lab_results(spark, source))


def baseline_labs(
    spark: SparkSession,
    source: Source,
    *,
    lookback_days: int = 30,
    infusion_code: str = INFUSION_CODE,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Return each recipient's latest pre-infusion value for every test."""
    infusions = _infusion_time_lookup(spark, source, infusion_code, cutoff)
    baseline = get_baseline_results(
        read_lab_results(spark, source), infusions, lookback_days
    )
    return baseline.withColumnRenamed("value", "value_as_number")


def lab_trajectories(
    spark: SparkSession,
    source: Source,
    *,
    first_day: int = -7,
    last_day: int = 30,
    infusion_code: str = INFUSION_CODE,
    cutoff: DateLike = CUTOFF,
) -> DataFrame:
    """Compute the quartiles of every test for each day relative to the infusion."""
    infusions = _infusion_time_lookup(spark, source, infusion_code, cutoff)
    return compute_daily_quartiles(
        read_lab_results(spark, source), infusions, first_day, last_day
    )


def neutropenia_episodes(
    spark: SparkSession, source: Source, *, test: str = "NEUT", threshold: float = 0.5
) -> DataFrame:
    """Find each patient's episodes of severe neutropenia, with nadir and time to recovery."""
    neutrophil_counts = read_lab_results(spark, source).filter(
        (col("test") == test) & isnotnull("measurement_datetime")
    )
    return find_low_value_episodes(neutrophil_counts, threshold)


def approx_lab_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 2000
) -> DataFrame:
    """Estimate quantiles per test and unit, to set plausible ranges and detect unit mismatches.

    The relative rank error of each estimate is at most ``1 / accuracy``.
    """
    quantiles = percentile_approx("value", list(_PERCENTILES.values()), accuracy)
    return (
        deduplicate_results(read_lab_results(spark, source), "test", "unit", "value")
        .groupBy("test", "unit")
        .agg(
            count("*").alias("n_results"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *[get(quantiles, i).alias(name) for i, name in enumerate(_PERCENTILES)],
        )
    )


def _infusion_time_lookup(
    spark: SparkSession, source: Source, code: str, cutoff: DateLike
) -> Lookup:
    infusions = read_infusions(spark, source, code, cutoff)
    return Lookup.of(infusions.select("person_id", "infusion_datetime"))
