"""Column expressions for statistics on count data."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    lit,
    log,
    pandas_udf,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)


def chi_square_tail(statistic: Column) -> Column:
    """Compute the chi-square upper-tail probability (p-value) for one degree of freedom.

    This equals erfc(sqrt(x / 2)), computed from the power series of erf for small arguments and
    the continued fraction of erfc for large ones (Abramowitz and Stegun, 7.1.6 and 7.1.14).
    """
    x = sqrt(statistic / 2)
    term_indices = sequence(lit(120), lit(1))
    density = exp(-statistic / 2) / math.sqrt(math.pi)
    series = aggregate(
        term_indices, lit(1.0), lambda acc, n: 1 + acc * statistic / (2 * n + 1)
    )
    continued_fraction = aggregate(term_indices, x, lambda acc, n: x + n / 2 / acc)
    return when(x < 2, 1 - 2 * x * density * series).otherwise(
        density / continued_fraction
    )


def chi_square_tail_with_dof(statistic: Column, dof: Column) -> Column:
    """Compute the chi-square upper-tail probability for any positive degrees of freedom ``dof``.

    Every two degrees of freedom add one term of a Poisson series (Abramowitz and Stegun, 26.4.8).
    The terms are kept in log space because the first one may underflow.
    """
    half_statistic = statistic / 2
    is_odd = dof % 2 == 1
    initial = struct(
        when(is_odd, chi_square_tail(statistic)).otherwise(0.0).alias("tail"),
        (
            when(is_odd, log(half_statistic) / 2 - math.lgamma(1.5)).otherwise(0.0)
            - half_statistic
        ).alias("term"),
    )

    def add_term(acc: Column, current_dof: Column) -> Column:
        tail = acc["tail"] + exp(acc["term"])
        log_term = acc["term"] + log(statistic / current_dof)
        return struct(tail.alias("tail"), log_term.alias("term"))

    dof_steps = F.slice(sequence(dof % 2, dof, lit(2)), 2, dof)
    return when(statistic == 0, 1.0).otherwise(
        aggregate(dof_steps, initial, add_term)["tail"]
    )


def poisson_quantile(count: Column, probability: Column) -> Column:
    """Evaluate the inverse CDF of a Poisson distribution with mean ``count`` at ``probability``.

    A probability hashed from a row key gives a sample that is deterministic across partitionings
    and retries. The CDF is tabulated once per distinct count, and truncated where the tails are
    negligible in double precision.
    """

    @pandas_udf("bigint")
    def inverse_cdf(counts: pd.Series, probabilities: pd.Series) -> pd.Series:
        quantiles = np.zeros(len(counts), np.int64)
        for mean, row_indices in counts.groupby(counts).indices.items():
            if mean > 0:
                half_width = 10 * math.isqrt(mean) + 20
                support = np.arange(max(mean - half_width, 0), mean + half_width)
                log_weights = np.cumsum(np.log(mean / support.clip(1)))
                cum_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
                quantiles[row_indices] = support[
                    np.searchsorted(
                        cum_weights,
                        probabilities.to_numpy()[row_indices] * cum_weights[-1],
                    )
                ]
        return pd.Series(quantiles)

    return inverse_cdf(count, probability)


def cohens_kappa(
    both: Column, first_only: Column, second_only: Column, neither: Column
) -> Column:
    """Compute Cohen's kappa for two binary raters; null if the expected chance agreement is 1."""
    a, b, c, d = (
        count.cast("double") for count in (both, first_only, second_only, neither)
    )
    return try_divide(2 * (a * d - b * c), (a + b) * (b + d) + (a + c) * (c + d))


def retrieval_scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Compute ``precision``, ``recall`` and ``f1``. Each is null if its denominator is zero."""
    return {
        "precision": try_divide(tp, tp + fp),
        "recall": try_divide(tp, tp + fn),
        "f1": try_divide(2 * tp, 2 * tp + fp + fn),
    }
