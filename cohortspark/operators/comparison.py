"""Compare strata with log-rank tests, bootstrap rankings and tests of association."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    product,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from cohortspark.functions.statistics import (
    chi_square_tail,
    chi_square_tail_with_dof,
    poisson_quantile,
)
from cohortspark.operators.rows import create_literal_df, repartition_scan
from cohortspark.operators.running import running_sum
from cohortspark.operators.survival import TimeCounts, conditional_survival
from cohortspark.scratch import materialize

# Cardinality limit, since comparisons need one column or coefficient per stratum.
MAX_STRATA = 500

# Smaller p-values are reported as 0.
SMALLEST_P_VALUE = 1e-12


def get_distinct_strata(df: DataFrame, stratum: str) -> list:
    """Return the sorted distinct non-null strata. Raise if there are more than ``MAX_STRATA``."""
    rows = df.select(stratum).dropna().distinct().take(MAX_STRATA + 1)
    if len(rows) > MAX_STRATA:
        raise ValueError(
            f"Cannot compare more than {MAX_STRATA} values of {stratum}; choose some"
        )
    return sorted(value for (value,) in rows)


def association_table(
    subjects: DataFrame, stratum: str, category: str, k: int
) -> DataFrame:
    """Run Pearson's chi-square test of association between strata and a ``category`` (0 to k - 1).

    Returns one row per stratum (including null) and category, with the observed count ``n``, the
    stratum size ``n_group`` and the ``expected`` count. The test result is repeated in every row.
    """
    category_counts = array(*[count_if(col(category) == i) for i in range(k)])
    counts = materialize(
        subjects.groupBy(stratum).agg(
            count("*").alias("n_group"), category_counts.alias("counts")
        )
    )
    sums = [coalesce(F.sum(get("counts", i)), lit(0)) for i in range(k)]
    n_strata, *totals = counts.agg(count("*"), *sums).first()
    proportions = lit([total / max(sum(totals), 1) for total in totals])
    expected = col("n_group") * get(proportions, category)
    cells = counts.select("*", posexplode("counts").alias(category, "n")).select(
        stratum,
        category,
        "n_group",
        "n",
        (col("n") / col("n_group")).alias("share"),
        expected.alias("expected"),
        try_divide(col("n") - expected, sqrt(expected)).alias("residual"),
    )
    statistic = lit(cells.agg(F.sum(col("residual") ** 2)).first()[0] or 0.0)
    dof = lit((n_strata - 1) * (sum(map(bool, totals)) - 1))
    tail_prob = least(chi_square_tail_with_dof(statistic, dof), lit(1.0))
    p_value = when(
        dof > 0, when(tail_prob < SMALLEST_P_VALUE, 0.0).otherwise(tail_prob)
    )
    result_cols = {
        "chi_square": statistic,
        "degrees_of_freedom": dof,
        "p_value": p_value,
    }
    return cells.withColumns(result_cols)


def logrank_tests(subjects: DataFrame, stratum: str) -> DataFrame:
    """Run the log-rank test (Mantel, 1966) for every pair of strata, named ``a`` and ``b``.

    To avoid a self-join, subjects are aggregated to one row per time with the counts of all
    strata pivoted into arrays. Every test is then a sum over those rows.
    """
    counts = materialize(
        subjects.dropna(subset=[stratum, "time", "event"])
        .groupBy(stratum, "time")
        .agg(count("*").alias("leaving"), count_if("event").alias("events"))
    )
    strata = get_distinct_strata(counts, stratum)
    index_pairs = itertools.combinations(range(len(strata)), 2)
    pairs = create_literal_df(subjects.sparkSession, index_pairs, "i int, j int")
    names = lit(strata).cast(f"array<{dict(counts.dtypes)[stratum]}>")
    sums = pairs.join(
        _logrank_sums(counts, stratum, strata), ["i", "j"], "left"
    ).fillna(0)
    chi_square = try_divide((col("observed_a") - col("expected_a")) ** 2, "variance")
    return sums.select(
        get(names, "i").alias("a"),
        get(names, "j").alias("b"),
        "observed_a",
        "observed_b",
        "expected_a",
        "variance",
        chi_square.alias("chi_square"),
    ).withColumn("p_value", chi_square_tail(col("chi_square")))


def _logrank_sums(counts: DataFrame, stratum: str, strata: list) -> DataFrame:
    def pivot_by_stratum(count_col: str):
        sums = [
            F.sum(when(col(stratum) == name, col(count_col)).otherwise(0))
            for name in strata
        ]
        return array(*sums).cast("array<bigint>").alias(count_col)

    per_time = counts.groupBy("time").agg(
        pivot_by_stratum("events"), pivot_by_stratum("leaving")
    )
    at_risk = {
        f"at_risk_{i}": running_sum(get("leaving", i)) for i in range(len(strata))
    }
    risk_table = (
        TimeCounts.of(per_time, [])
        .backwards(**at_risk)
        .rows.select("events", array(*at_risk).cast("array<bigint>").alias("at_risk"))
    )
    # Each time contributes only to pairs with an event at that time, and only once per pair.
    own_idx, other_idx = col("own"), col("other")
    terms = (
        risk_table.select("*", posexplode("events").alias("own", "own_events"))
        .filter(col("own_events") > 0)
        .select("*", posexplode("events").alias("other", "other_events"))
        .filter((own_idx < other_idx) | (col("other_events") == 0))
        .withColumns(
            {"i": least(own_idx, other_idx), "j": greatest(own_idx, other_idx)}
        )
    )
    d = col("own_events") + col("other_events")
    n = get("at_risk", "i") + get("at_risk", "j")
    share_a = get("at_risk", "i") / n
    return terms.groupBy("i", "j").agg(
        F.sum(get("events", "i")).alias("observed_a"),
        F.sum(get("events", "j")).alias("observed_b"),
        F.sum(d * share_a).alias("expected_a"),
        F.sum(try_divide(d * share_a * (1 - share_a) * (n - d), n - 1)).alias(
            "variance"
        ),
    )


def bootstrap_survival_ranking(
    subjects: DataFrame, stratum: str, horizon: float, resamples: int, seed: int
) -> DataFrame:
    """Return each stratum's ``survival`` at ``horizon``, ``std_error`` and share of first ranks.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006), in which every subject is drawn a
    Poisson(1) number of times. A count of n identical subjects then becomes Poisson(n), so only
    the counts are resampled. Resample 0 is the original data.
    """
    time = col("time")
    event = col("event") & (col("time") <= horizon)
    observed = TimeCounts.of(
        subjects.dropna(subset=["time", "event"])
        .groupBy(stratum, least(time, lit(horizon)).alias("time"))
        .agg(count_if(event).alias("n_events"), count_if(~event).alias("n_censored")),
        [stratum],
    )

    def resample_count(name: str) -> Column:
        uniform = (
            xxhash64(lit(seed), lit(name), stratum, "time", "resample") / 2.0**64 + 0.5
        )
        return when(is_original, col(name)).otherwise(
            poisson_quantile(col(name), uniform)
        )

    is_original = col("resample") == 0
    resampled = (
        repartition_scan(observed.rows, "time")
        .select(stratum, "time", "n_events", "n_censored")
        .withColumn("resample", explode(sequence(lit(0), lit(resamples))))
        .withColumns(
            {name: resample_count(name) for name in ("n_events", "n_censored")}
        )
    )
    n_removed = col("n_events") + col("n_censored")
    # Round so that floating-point error from the multiplication order does not break ties.
    survival = F.round(coalesce(product(conditional_survival()), lit(1.0)), 12)
    estimates = (
        TimeCounts(resampled, [stratum, "resample"], observed.split)
        .backwards(n_at_risk=running_sum(n_removed))
        .rows.groupBy(stratum, "resample")
        .agg(F.sum(n_removed).alias("n_subjects"), survival.alias("survival"))
    )
    resample_window = Window.partitionBy("resample")
    is_best = (col("survival") == F.max("survival").over(resample_window)).cast("int")
    return (
        estimates.withColumn("is_best", is_best)
        .withColumn("credit", col("is_best") / F.sum("is_best").over(resample_window))
        .groupBy(stratum)
        .agg(
            F.max(when(is_original, col("n_subjects"))).alias("n_subjects"),
            F.max(when(is_original, col("survival"))).alias("survival"),
            stddev_samp(when(~is_original, col("survival"))).alias("std_error"),
            avg(when(~is_original, col("credit"))).alias("best_share"),
        )
    )
