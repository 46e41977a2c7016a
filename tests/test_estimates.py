"""Tests that compare sketch estimates and samples with exact SQL results."""

import numpy as np
import pytest

from cohortspark.plans import sql
from cohortspark.plans.labs import approx_lab_quantiles
from cohortspark.plans.mention_reports import approx_patient_counts
from cohortspark.plans.screening import chart_review_sample
from tests.support import collect_sorted_rows, run_sql, settings, write_tables


@pytest.fixture(params=["medium", "rough"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_rows_by_key(folder, query, n_keys):
    table = run_sql(folder, sql.with_dependencies(query))
    return {row[:n_keys]: row[n_keys:] for row in zip(*table.to_pydict().values())}


def test_approx_patient_counts_are_within_tolerance(spark, folder):
    query = """-- uses: resolve_overlaps
        SELECT label, ['site_year', 'site', 'year', 'all'][1 + grouping(care_site_id, note_year)],
               care_site_id, note_year, count(*), count(DISTINCT person_id)
        FROM resolve_overlaps NATURAL JOIN (SELECT *, year(note_datetime) AS note_year FROM note)
        GROUP BY label, CUBE (care_site_id, note_year)"""
    exact_counts = query_rows_by_key(folder, query, 4)
    for *group_key, n_mentions, estimate in approx_patient_counts(
        spark, folder
    ).collect():
        exact_mentions, exact_patients = exact_counts.pop(tuple(group_key))
        assert (n_mentions, estimate) == (
            exact_mentions,
            pytest.approx(exact_patients, rel=0.05, abs=3),
        )
    assert not exact_counts


def test_approx_patient_counts_beyond_exact_range_of_sketch(spark, tmp_path):
    notes = [
        {
            "note_id": n,
            "person_id": n // 2,
            "care_site_id": n % 2,
            "note_text": "lymphome",
        }
        for n in range(60_000)
    ]
    estimates = approx_patient_counts(
        spark, write_tables(tmp_path, note=notes)
    ).toPandas()
    np.testing.assert_allclose(estimates.approx_patients, [30_000] * 6, rtol=0.03)


def test_approx_lab_quantiles_are_within_rank_error(spark, folder):
    query = """-- uses: lab_results
        SELECT test, unit, list(value_as_number) FROM lab_results GROUP BY ALL"""
    exact_values = query_rows_by_key(folder, query, 2)
    for test, unit, n, min_value, max_value, *estimates in approx_lab_quantiles(
        spark, folder
    ).collect():
        values = np.array(*exact_values.pop((test, unit)))
        assert (n, min_value, max_value) == (len(values), values.min(), values.max())
        for quantile, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), estimates, strict=True
        ):
            assert (values < estimate).sum() <= (quantile + 0.002) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * n - 1
    assert not exact_values


def test_chart_review_sample_is_stratified_and_deterministic(spark, folder):
    query = """-- uses: stay_screening_matrix infusion_codes
        SELECT care_site_id, injection, coded IS NOT NULL, list(visit_occurrence_id)
        FROM stay_screening_matrix LEFT JOIN visit USING (visit_occurrence_id)
        LEFT JOIN (SELECT DISTINCT visit_occurrence_id, true AS coded FROM infusion_codes)
        USING (visit_occurrence_id) GROUP BY ALL"""
    sample = collect_sorted_rows(chart_review_sample(spark, folder, per_stratum=5))
    for stratum, (stays,) in query_rows_by_key(folder, query, 3).items():
        ranks, sampled_stays, sizes, weights = zip(
            *(row[3:] for row in sample if row[:3] == stratum)
        )
        assert ranks == tuple(range(1, min(5, len(stays)) + 1))
        assert len(set(sampled_stays) & set(stays)) == len(ranks)
        assert (set(sizes), sum(weights)) == ({len(stays)}, pytest.approx(len(stays)))
    with settings(spark, {"shuffle.partitions": 7}):
        assert (
            collect_sorted_rows(chart_review_sample(spark, folder, per_stratum=5))
            == sample
        )
    assert (
        collect_sorted_rows(chart_review_sample(spark, folder, per_stratum=5, seed=1))
        != sample
    )
