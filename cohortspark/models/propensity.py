"""Inverse-probability weights that balance two groups for age, sex and hospital.

Patients with the same covariate pattern have the same propensity score (Rosenbaum and Rubin, 1983).
Spark aggregates counts per pattern, which are sufficient for both the fit and the balance report.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, when

from cohortspark.models.newton import binomial_likelihood, maximise
from cohortspark.operators.comparison import get_distinct_strata
from cohortspark.operators.joins import null_safe_left_join
from cohortspark.operators.rows import create_literal_df

COVARIATE_COLUMNS = ("care_site_id", "age", "male")
BASELINE_AGE = 60

# Limits the rows collected and broadcast: 500 hospitals x 2 sexes x 100 ages.
MAX_COVARIATE_PATTERNS = 100_000


@dataclass(frozen=True)
class Propensity:
    """Propensity scores and covariate balance diagnostics.

    ``kinds`` has the treatment ``propensity`` of each covariate pattern. ``balance`` has each
    term's mean per group, before and after weighting.
    """

    kinds: DataFrame
    balance: DataFrame

    @classmethod
    def fit(
        cls, subjects: DataFrame, treatment_col: str, max_iterations: int = 50
    ) -> "Propensity":
        """Fit a logistic regression for ``treatment_col``, with a ridge penalty of 1 on all terms."""
        counts = subjects.groupBy(*COVARIATE_COLUMNS).agg(
            count("*"), count_if(treatment_col)
        )
        rows = counts.orderBy(*COVARIATE_COLUMNS).take(MAX_COVARIATE_PATTERNS + 1)
        if len(rows) > MAX_COVARIATE_PATTERNS:
            raise ValueError(
                f"There are more than {MAX_COVARIATE_PATTERNS} combinations of site, age and sex"
            )
        sites = get_distinct_strata(subjects, COVARIATE_COLUMNS[0]) + [None] * any(
            row[0] is None for row in rows
        )
        terms = ["constant", "age_decades", "male", *(f"site:{site}" for site in sites)]
        x = np.zeros((len(rows), len(terms)))
        for features, (site, age, male, _, _) in zip(x, rows):
            features[:3], features[3 + sites.index(site)] = (
                1,
                (age - BASELINE_AGE) / 10,
                male,
            ), 1
        n, n_treated = (np.array([row[column] for row in rows]) for column in (3, 4))
        likelihood = binomial_likelihood(x, n, n_treated)
        optimum = maximise(likelihood, np.ones(len(terms)), max_iterations)
        p = 1 / (1 + np.exp(-x @ optimum.coefficients))

        balance_rows = []
        for is_treated, sizes, probabilities in (
            (True, n_treated, p),
            (False, n - n_treated, 1 - p),
        ):
            if sizes.any():
                unweighted_means = np.average(x, 0, sizes)
                weighted_means = np.average(x, 0, sizes / probabilities)
                balance_rows += zip(
                    terms, [is_treated] * len(terms), unweighted_means, weighted_means
                )
        spark = subjects.sparkSession
        score_rows = [(*row[:3], score) for row, score in zip(rows, p)]
        score_schema = "care_site_id bigint, age int, male boolean, propensity double"
        balance_schema = (
            f"term string, {treatment_col} boolean, before double, after double"
        )
        return cls(
            create_literal_df(spark, score_rows, score_schema),
            create_literal_df(spark, balance_rows, balance_schema),
        )

    def weigh(self, subjects: DataFrame, treatment_col: str) -> DataFrame:
        """Add ``weight``, the inverse probability of the subject's observed treatment group."""
        probability = when(col(treatment_col), col("propensity")).otherwise(
            1 - col("propensity")
        )
        return null_safe_left_join(
            subjects, broadcast(self.kinds), COVARIATE_COLUMNS
        ).withColumn("weight", 1 / probability)
