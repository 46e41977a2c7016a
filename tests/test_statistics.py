"""Verify distribution functions against their mathematical definitions."""

import math

import pytest
from pyspark.sql.functions import col

from cohortspark.functions.statistics import poisson_quantile
from cohortspark.operators.rows import create_literal_df


@pytest.mark.parametrize("mean", [1, 7, 300, 50_000])
def test_poisson_quantile_inverts_cdf(spark, mean):
    def poisson_cdf(value):
        log_probs = (
            k * math.log(mean) - mean - math.lgamma(k + 1) for k in range(value + 1)
        )
        return math.fsum(map(math.exp, log_probs))

    rows = [
        (n, prob) for n in (0, mean) for prob in (1e-6, 0.05, 0.3, 0.5, 0.9, 0.999999)
    ]
    df = create_literal_df(spark, rows, "n bigint, share double")
    actual = df.withColumn("value", poisson_quantile(col("n"), col("share"))).collect()
    for n, prob, value in actual:
        assert poisson_cdf(value - 1) < prob <= poisson_cdf(value) if n else value == 0
