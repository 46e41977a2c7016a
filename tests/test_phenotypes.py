"""Tests for recipient phenotype clustering, checked against NumPy reference calculations."""

import numpy as np
import pytest

from cohortspark.models import kmeans
from cohortspark.models.kmeans import fit_centres
from cohortspark.models.newton import ConvergenceError
from cohortspark.operators.rows import create_literal_df
from cohortspark.plans import phenotypes, sql
from cohortspark.plans.phenotypes import MEASURES
from cohortspark.sources.store import read_published
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    settings,
)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("profiles"))


@pytest.fixture(scope="module")
def members(spark, medium, output):
    return phenotypes.phenotype_clusters(spark, medium, output=output)


def standardize_features(members_pdf):
    log_values = np.log1p(members_pdf[list(MEASURES)].astype(float))
    return ((log_values - log_values.mean()) / log_values.std(ddof=0)).fillna(0)


def within_cluster_sum_of_squares(points, clusters):
    return ((points - points.groupby(clusters).transform("mean")) ** 2).to_numpy().sum()


def test_measures_are_min_and_max_lab_values_of_infusion_stay(spark, rough):
    query = """-- uses: coded_recipients lab_results
        SELECT r.person_id, max(v) FILTER (test = 'CRP') AS max_crp,
               max(v) FILTER (test = 'FERRITIN') AS max_ferritin,
               max(v) FILTER (test = 'LDH') AS max_ldh, min(v) FILTER (test = 'NEUT') AS min_neut,
               min(v) FILTER (test = 'PLT') AS min_plt, stay_days
        FROM coded_recipients r
        LEFT JOIN (SELECT *, value_as_number AS v FROM lab_results WHERE v >= 0)
        USING (visit_occurrence_id) GROUP BY ALL"""
    clusters_df = phenotypes.phenotype_clusters(spark, rough)
    assert_tables_equal(
        clusters_df.drop("cluster"), run_sql(rough, sql.with_dependencies(query))
    )


def test_clusters_are_compact(members):
    members_pdf = members.toPandas()
    points = standardize_features(members_pdf)
    centroids = points.groupby(members_pdf.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == members_pdf.cluster).mean() >= 0.95
    assert (
        within_cluster_sum_of_squares(points, members_pdf.cluster)
        <= 0.6 * (points**2).to_numpy().sum()
    )


def test_rerun_and_saved_model_reproduce_clusters(spark, medium, output, members):
    with settings(spark, {"shuffle.partitions": 7}):
        assert collect_sorted_rows(
            phenotypes.phenotype_clusters(spark, medium)
        ) == collect_sorted_rows(members)
    clusters_df = phenotypes.phenotype_clusters(
        spark, medium, saved_model=f"{output}/profile_model"
    )
    assert collect_sorted_rows(clusters_df) == collect_sorted_rows(members)


def test_no_empty_clusters_when_most_points_are_duplicates(spark):
    rows = [([0.0],)] * 500 + [([1e-3],), ([1.0],), ([900.0],)]
    points_df = create_literal_df(spark, rows, "point array<double>")
    distinct_points = [[0.0], [1e-3], [1.0], [900.0]]
    for centres in fit_centres(points_df, [4, 6], seed=0).values():
        np.testing.assert_allclose(centres, distinct_points)


def test_recovers_well_separated_clusters_across_seeds(spark):
    true_centres = np.array([[-3, 0], [0, -3], [1, 3], [3, 0], [6, 6]])
    noise = np.random.default_rng(0).normal(0, 0.2, (1300, 2))
    rows = zip(
        (np.repeat(true_centres, [1000, 100, 100, 50, 50], axis=0) + noise).tolist()
    )
    points_df = create_literal_df(spark, rows, "point array<double>")
    for seed in range(5):
        np.testing.assert_allclose(
            fit_centres(points_df, [5], seed)[5], true_centres, atol=0.1
        )


def test_recovers_small_distant_clusters_in_imbalanced_data(spark):
    true_centres = np.vstack([np.zeros(6), 14 * np.eye(6)[:3]])
    x = np.repeat(true_centres, [91_000, 3000, 3000, 3000], axis=0)
    x += np.random.default_rng(0).normal(size=x.shape)
    points_df = create_literal_df(
        spark, zip(x.tolist()), "point array<double>"
    ).checkpoint()
    centres = np.array(fit_centres(points_df, [4], seed=0)[4])
    assert np.abs(centres[:, None] - true_centres).max(axis=2).min(axis=0).max() < 0.1


def test_raises_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError, match="did not settle"):
        fit_centres(
            spark.range(9).selectExpr("array(double(id)) AS point"), [2], seed=0
        )


def test_selects_cluster_count_by_calinski_harabasz_score(
    spark, medium, output, members
):
    report = collect_sorted_rows(
        phenotypes.phenotype_cluster_count(spark, medium, output=output)
    )
    candidates_pdf = (
        read_published(spark, f"{output}/profile_candidates")
        .toPandas()
        .set_index("person_id")
    )
    points = standardize_features(members.toPandas().set_index("person_id"))
    n = len(points)
    total_ss = (points**2).to_numpy().sum()
    expected = []
    for k, assignments in candidates_pdf.groupby("k"):
        wcss = within_cluster_sum_of_squares(points, assignments.cluster)
        sizes = assignments.cluster.value_counts()
        assert len(sizes) == k
        assert k < 4 or wcss <= 0.6 * total_ss
        assert k == 2 or wcss <= 1.1 * expected[-1][3]
        score = ((total_ss - wcss) / (k - 1)) / (wcss / (n - k))
        expected.append((k, n, total_ss, wcss, sizes.min(), score))
    best_score = max(row[-1] for row in expected)
    assert [row[0] for row in report] == [2, 3, 4, 5, 6, 7, 8]
    assert_rows_equal(report, [(*row, row[-1] == best_score) for row in expected])


def test_cluster_survival_matches_kaplan_meier_estimate(spark, medium, members):
    subjects = run_sql(medium, sql.statement("recipient_subjects")).to_pandas()
    expected = []
    for cluster, group in members.toPandas().groupby("cluster"):
        cohort = subjects[subjects.person_id.isin(group.person_id)]
        deaths = cohort.time_days[
            cohort.died & (cohort.time_days <= 365)
        ].value_counts()
        one_year_survival = np.prod(
            [1 - n / (cohort.time_days >= day).sum() for day, n in deaths.items()]
        )
        medians = [
            None if group[name].isna().all() else group[name].median()
            for name in MEASURES
        ]
        expected.append(
            (
                cluster,
                len(group),
                *medians,
                len(cohort),
                cohort.died.sum(),
                one_year_survival,
            )
        )
    assert_rows_equal(
        collect_sorted_rows(phenotypes.phenotype_survival(spark, medium)), expected
    )
