"""Test propensity-weighted survival and the chi-square association test against references."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cohortspark.functions.statistics import chi_square_tail_with_dof
from cohortspark.models.newton import ConvergenceError
from cohortspark.models.propensity import Propensity
from cohortspark.operators.comparison import association_table
from cohortspark.operators.rows import create_literal_df
from cohortspark.plans import sql
from cohortspark.plans.outcomes import bridging_adjusted_survival
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql

SUBJECTS_QUERY = """-- uses: recipient_subjects coded_recipients treatment_pathways
    SELECT s.*, age, gender_source_value = 'M' AS male, bridge_date IS NOT NULL AS bridged
    FROM recipient_subjects s JOIN coded_recipients USING (person_id)
    JOIN treatment_pathways USING (person_id)
    WHERE age IS NOT NULL AND gender_source_value IN ('M', 'F')"""


def test_adjusted_survival_matches_gradient_ascent_reference(spark, medium, tmp_path):
    subjects = run_sql(medium, sql.with_dependencies(SUBJECTS_QUERY)).to_pandas()
    site_dummies = pd.get_dummies(subjects.care_site_id, dummy_na=True)
    x = np.column_stack(
        [np.ones(len(subjects)), (subjects.age - 60) / 10, subjects.male, site_dummies]
    )
    beta = np.zeros(x.shape[1])
    for _ in range(20_000):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += ((subjects.bridged.to_numpy() - p) @ x - beta) / len(x)
    subjects["weight"] = 1 / np.where(subjects.bridged, p, 1 - p)
    expected, expected_balance = [], []
    for bridged, group in subjects.groupby("bridged"):
        expected_balance.append(
            (bridged, group.male.mean(), np.average(group.male, weights=group.weight))
        )
        unadjusted = adjusted = 1.0
        for day in sorted(set(group.time_days)):
            at_risk_weights = group.weight[group.time_days >= day]
            death_weights = group.weight[group.died & (group.time_days == day)]
            unadjusted *= 1 - len(death_weights) / len(at_risk_weights)
            adjusted *= 1 - death_weights.sum() / at_risk_weights.sum()
            counts = (
                len(at_risk_weights),
                len(death_weights),
                at_risk_weights.sum(),
                death_weights.sum(),
            )
            expected.append((bridged, day, *counts, unadjusted, adjusted))
    survival_df = bridging_adjusted_survival(spark, medium, output=str(tmp_path))
    assert_rows_equal(collect_sorted_rows(survival_df), expected)
    balance_df = spark.read.parquet(f"{tmp_path}/bridging_balance").where(
        "term = 'male'"
    )
    assert_rows_equal(collect_sorted_rows(balance_df.drop("term")), expected_balance)


def test_propensity_fit_raises_on_non_convergence(spark):
    schema = "care_site_id long, age int, male boolean, bridged boolean"
    with pytest.raises(ConvergenceError):
        Propensity.fit(
            create_literal_df(spark, [(1, 70, True, True)], schema), "bridged", 1
        )


def test_association_table_matches_hand_computed_values(spark):
    rows = [("a", 0)] * 3 + [("a", 1)] + [(None, 1)] * 4
    table = association_table(
        create_literal_df(spark, rows, "site string, kind int"), "site", "kind", 3
    )
    cells = [
        ("a", 0, 4, 3, 0.75, 1.5, 1.5**0.5),
        ("a", 1, 4, 1, 0.25, 2.5, -(0.9**0.5)),
        (None, 0, 4, 0, 0.0, 1.5, -(1.5**0.5)),
        (None, 1, 4, 4, 1.0, 2.5, 0.9**0.5),
        *[(site, 2, 4, 0, 0.0, 0.0, None) for site in ("a", None)],
    ]
    assert_rows_equal(
        collect_sorted_rows(table),
        [(*cell, 4.8, 1, math.erfc(2.4**0.5)) for cell in cells],
    )


def test_chi_square_p_values_at_five_percent_critical_values(spark):
    critical_values = [
        (3.841, 1),
        (5.991, 2),
        (7.815, 3),
        (18.307, 10),
        (47.400, 33),
        (2105.154, 2000),
    ]
    df = create_literal_df(
        spark, [*critical_values, (0.0, 5)], "statistic double, degrees int"
    )
    p_values = collect_sorted_rows(
        df.select(chi_square_tail_with_dof(col("statistic"), col("degrees")))
    )
    assert [p_value for (p_value,) in p_values] == pytest.approx(
        [0.05] * len(critical_values) + [1], abs=1e-4
    )
