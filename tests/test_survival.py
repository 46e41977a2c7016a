"""Verify survival estimates against worked examples and reference computations."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from cohortspark.functions.statistics import chi_square_tail
from cohortspark.models import cox
from cohortspark.models.newton import ConvergenceError
from cohortspark.operators import comparison
from cohortspark.operators import survival as estimates
from cohortspark.operators.rows import create_literal_df
from cohortspark.plans import sql, survival
from tests.support import (
    assert_tables_equal,
    make_records,
    collect_sorted_rows,
    run_sql,
    settings,
    write_tables,
)

OUTCOME_COLUMNS = (
    "person_id lib_hop fail_death_dtsort fail_soin_palliatif_dtsort followup"
)


def test_composite_endpoint(spark, tmp_path):
    nan, inf = math.nan, math.inf
    cases = [(0, 0, 9), (5, 0, 1), (5, 2, 9), (3, 3, 9), (nan, -4, 9), (None, inf, nan)]
    outcomes = make_records(
        OUTCOME_COLUMNS, *[(n, "A", *case) for n, case in enumerate(cases)]
    )
    result_df = survival.first_event(spark, write_tables(tmp_path, outcomes=outcomes))
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (0, "0", 9, False),
        (5, "fail_death_dtsort", 5, True),
        (2, "fail_soin_palliatif_dtsort", 2, True),
        (3, "fail_death_dtsort", 3, True),
        (-4, "fail_soin_palliatif_dtsort", -4, True),
        (0, "0", None, False),
    ]


def test_kaplan_meier_curve_matches_worked_example(spark, tmp_path):
    subjects = [(1, 9), (2, 9), (0, 2), (0, 3), (4, 9), (5, 9)]
    rows = [(0, "A", death_time, 0, followup) for death_time, followup in subjects]
    source = write_tables(
        tmp_path, outcomes=make_records(OUTCOME_COLUMNS, *rows, (0, "B", 1, 0, 1))
    )
    curve_df = survival.site_survival_curves(spark, source, sites=["A"]).drop("lib_hop")
    expected = [
        (1, 6, 1, 0, 0.833333, 0.273123, 0.974712, False),
        (2, 5, 1, 1, 0.666667, 0.194617, 0.904434, True),
        (3, 3, 0, 1, 0.666667, 0.194617, 0.904434, True),
        (4, 2, 1, 0, 0.333333, 0.013685, 0.754844, False),
        (5, 1, 1, 0, 0, 0, 0, False),
    ]
    np.testing.assert_allclose(collect_sorted_rows(curve_df), expected, rtol=1e-4)
    at_risk_df = survival.at_risk_table(spark, source, sites=["A"], step_years=[0.01])
    assert collect_sorted_rows(at_risk_df) == [("A", 0.01, 2, 2, 2, 2)]


@pytest.mark.parametrize(
    "name",
    [
        "site_survival_curves",
        "site_survival_summary",
        "competing_event_incidence",
        "site_logrank_pairs",
    ],
)
def test_bucketed_running_aggregates_match_reference_sql(
    spark, medium, monkeypatch, name
):
    monkeypatch.setattr(estimates, "MAX_UNSPLIT_COUNTS", 0)
    assert_tables_equal(
        getattr(survival, name)(spark, medium), run_sql(medium, sql.statement(name))
    )


def test_chi_square_tail(spark):
    statistics = [0.0, 1e-9, 0.5, 3.841459, 7.99, 8.0, 8.01, 30.0, 200.0, 1e6]
    df = create_literal_df(spark, zip(statistics), "x double")
    for x, p_value in df.select("x", chi_square_tail(col("x"))).collect():
        assert p_value == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-11, abs=0)


def test_logrank_rejects_too_many_strata(spark, medium, monkeypatch):
    monkeypatch.setattr(comparison, "MAX_STRATA", 3)
    with pytest.raises(ValueError, match="more than 3 values of lib_hop"):
        survival.site_logrank_pairs(spark, medium)


def compute_penalised_gradient(x, time, event, beta):
    """Compute the gradient of the ridge-penalised partial log-likelihood by summing over events."""
    risk = np.exp(x @ beta)
    return -beta + sum(
        x[i] - np.average(x[time >= time[i]], axis=0, weights=risk[time >= time[i]])
        for i in np.flatnonzero(event)
    )


def test_cox_fit_across_ranges_batches_and_ties(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(size=300), rng.integers(0, 2, 300)])
    time = np.minimum(np.ceil(rng.exponential(5 / np.exp(x @ [1.5, -1]))), 8) - 2
    event = rng.random(300) < 0.7
    rows = zip(*x.T.tolist(), time.tolist(), event.tolist())
    subjects_df = create_literal_df(
        spark, rows, "a double, b double, time double, event boolean"
    )
    monkeypatch.setattr(cox, "VALUES_PER_RANGE", 150)
    with settings(spark, {"execution.arrow.maxRecordsPerBatch": 17}):
        fit = cox.fit_cox(subjects_df, {"a": col("a"), "b": col("b")})
    beta = np.array(list(fit.coefficients.values()))
    np.testing.assert_allclose(
        compute_penalised_gradient(x, time, event, beta), 0, atol=1e-8
    )
    assert (fit.n_subjects, fit.n_events) == (300, event.sum())


@pytest.mark.parametrize("tables", ["medium", "rough"])
def test_hazard_ratios_maximise_penalised_likelihood(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = """-- uses: site_subjects
        FROM site_subjects JOIN person USING (person_id)
        WHERE year_of_birth IS NOT NULL AND gender_source_value IN ('M', 'F')"""
    subjects = run_sql(data_dir, sql.with_dependencies(query)).to_pandas()
    covariates = {
        "age_decades": (1960 - subjects.year_of_birth) / 10,
        "male": subjects.gender_source_value == "M",
        **{
            f"site:{site}": subjects.lib_hop == site
            for site in sorted(set(subjects.lib_hop))
        },
    }
    names, hazard_ratios, subject_counts, event_counts = zip(
        *collect_sorted_rows(survival.site_hazard_ratios(spark, data_dir))
    )
    assert names == tuple(covariates)
    assert (set(subject_counts), set(event_counts)) == (
        {len(subjects)},
        {subjects.event.sum()},
    )
    x = np.column_stack(list(covariates.values()))
    gradient = compute_penalised_gradient(
        x, subjects.time.to_numpy(), subjects.event, np.log(hazard_ratios)
    )
    np.testing.assert_allclose(gradient, 0, atol=1e-8)


def test_cox_fit_raises_on_non_convergence(spark, medium):
    with pytest.raises(ConvergenceError, match="in 2 iterations"):
        survival.site_hazard_ratios(spark, medium, max_iterations=2)


def test_bootstrap_matches_greenwood_and_is_reproducible(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [
        (0, site, math.ceil(rng.exponential(mean_days)), 0, 0)
        for site, mean_days in (("poor", 300), ("fair", 600))
        for _ in range(300)
    ]
    censored_rows = [(0, site, 0, 0, 400) for site in ("one", "other")]
    source = write_tables(
        tmp_path, outcomes=make_records(OUTCOME_COLUMNS, *rows, *censored_rows)
    )
    ranking = collect_sorted_rows(survival.site_ranking_bootstrap(spark, source))
    assert ranking[1:3] == [("one", 1, 1, 0, 0.5), ("other", 1, 1, 0, 0.5)]
    for site, n_subjects, one_year_survival, std_error, prob_best in (
        ranking[0],
        ranking[3],
    ):
        survival_rate = sum(row[1] == site and row[2] > 365.25 for row in rows) / 300
        assert (n_subjects, one_year_survival, prob_best) == (
            300,
            pytest.approx(survival_rate),
            0,
        )
        assert std_error == pytest.approx(
            math.sqrt(survival_rate * (1 - survival_rate) / 300), rel=0.15
        )
    with settings(spark, {"shuffle.partitions": 7}):
        assert (
            collect_sorted_rows(survival.site_ranking_bootstrap(spark, source))
            == ranking
        )
    assert (
        collect_sorted_rows(survival.site_ranking_bootstrap(spark, source, seed=1))
        != ranking
    )
