"""Lab result aggregations, per stay and relative to the infusion date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
)

from cohortspark.functions.scalars import hours, is_finite
from cohortspark.operators.joins import Lookup, hot_key_salt_counts, null_safe_left_join
from cohortspark.operators.quantiles import exact_quantiles
from cohortspark.operators.rows import max_row_per_key
from cohortspark.scratch import materialize

# Per-stay lab minima and maxima: output column -> (aggregate function, test).
LAB_EXTREMES = {
    "max_crp": (F.max, "CRP"),
    "max_ferritin": (F.max, "FERRITIN"),
    "max_ldh": (F.max, "LDH"),
    "min_neut": (F.min, "NEUT"),
    "min_plt": (F.min, "PLT"),
}

# A stay with more results than this is treated as skewed and aggregated across several tasks.
RESULTS_PER_STAY = 100_000


def filter_valid_results(measurements: DataFrame) -> DataFrame:
    """Keep measurements with a test and a finite value, as columns ``test``, ``value`` and ``unit``.

    Duplicate deliveries of a result are not removed; see :func:`deduplicate_results`.
    """
    renamed = measurements.withColumnsRenamed(
        {
            "measurement_source_value": "test",
            "value_as_number": "value",
            "unit_source_value": "unit",
        }
    )
    return renamed.filter(isnotnull("test") & is_finite(col("value")))


def deduplicate_results(results: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``measurement_id`` and ``columns``. Duplicate deliveries are identical rows."""
    return results.select("measurement_id", *columns).distinct()


def summarize_stay_results(results: DataFrame) -> DataFrame:
    """Summarise timestamped results per stay, test and unit, shuffling each result only once.

    A non-skewed stay is deduplicated and aggregated in a single task. A skewed stay is partitioned
    by result for deduplication, and only its partial aggregates are shuffled again.
    """
    stay_key = "visit_occurrence_id"
    stay_results = results.filter(
        isnotnull(stay_key) & isnotnull("measurement_datetime")
    )
    skewed_stays = hot_key_salt_counts(
        stay_results, stay_key, RESULTS_PER_STAY, "slices"
    )
    if skewed_stays.is_empty:
        return _aggregate_results(stay_results.repartition(stay_key))
    regular_df, skewed_df = (
        stay_results.join(skewed_stays.join_side, stay_key, how)
        for how in ("anti", "semi")
    )
    return _aggregate_results(regular_df.repartition(stay_key)).union(
        _aggregate_results(skewed_df)
    )


def _aggregate_results(results: DataFrame) -> DataFrame:
    keys = ("visit_occurrence_id", "test", "unit")
    sort_key = struct("measurement_datetime", "measurement_id")
    return (
        deduplicate_results(results, *keys, "measurement_datetime", "value")
        .groupBy(*keys)
        .agg(
            count("*").alias("n_results"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            min_by("value", sort_key).alias("earliest_value"),
            max_by("value", sort_key).alias("latest_value"),
        )
    )


def compute_stay_extremes(results: DataFrame, stays: Lookup) -> DataFrame:
    """Compute :data:`LAB_EXTREMES` over the non-negative results of ``stays``, ignoring units."""
    tests = [test for _, test in LAB_EXTREMES.values()]
    filtered = results.filter(col("test").isin(tests) & (col("value") >= 0))
    aggregates = [
        agg_func(when(col("test") == test, col("value"))).alias(name)
        for name, (agg_func, test) in LAB_EXTREMES.items()
    ]
    stay_key = "visit_occurrence_id"
    return (
        stays.restrict(filtered.select(stay_key, "test", "value"), stay_key)
        .groupBy(stay_key)
        .agg(*aggregates)
    )


def get_baseline_results(
    results: DataFrame, infusions: Lookup, lookback_days: int
) -> DataFrame:
    """Return each recipient's latest result per test in the ``lookback_days`` up to the infusion."""
    measured_at = col("measurement_datetime")
    infused_at = col("infusion_datetime")
    results_in_window = infusions.within_days(
        results.select(
            "person_id", "test", "measurement_id", measured_at, "value", "unit"
        ),
        "measurement_datetime",
        "infusion_datetime",
        -lookback_days,
        0,
    )
    pre_infusion = (
        results_in_window.filter(
            measured_at.between(infused_at - hours(24 * lookback_days), infused_at)
        )
        .withColumn("days_before", -col("days_after"))
        .drop("days_after", "infusion_datetime")
    )
    latest_then_lowest_id = struct(measured_at, bitwise_not("measurement_id"))
    return max_row_per_key(pre_infusion, ["person_id", "test"], latest_then_lowest_id)


def compute_daily_quartiles(
    results: DataFrame, infusions: Lookup, first_day: int, last_day: int
) -> DataFrame:
    """Compute quartiles of recipients' daily means per test, unit and day relative to the infusion."""
    keys = ["test", "unit", "relative_day"]
    results_in_window = infusions.within_days(
        results.drop("visit_occurrence_id"),
        "measurement_datetime",
        "infusion_datetime",
        first_day,
        last_day,
    ).withColumnRenamed("days_after", "relative_day")
    daily_means = materialize(
        deduplicate_results(results_in_window, "person_id", *keys, "value")
        .groupBy("person_id", *keys)
        .agg(avg("value").alias("mean"), count("*").alias("n_results"))
        .drop("person_id")
    )
    counts = daily_means.groupBy(*keys).agg(
        count("*").alias("n_patients"), F.sum("n_results").alias("n_results")
    )
    quartiles = exact_quantiles(
        daily_means, keys, "mean", {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    return null_safe_left_join(counts, quartiles, keys)
