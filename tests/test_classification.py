"""Test the stay classifier's convergence, accuracy on held-out patients and downstream jobs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cohortspark.models.stay_classifier import (
    StayClassifier,
    cross_validate,
    fit_classifier,
)
from cohortspark.operators.features import FEATURES
from cohortspark.operators.rows import create_literal_df
from cohortspark.plans import classification, sql
from cohortspark.sources.store import get_current_version, read_published
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
)


def auc(stays):
    probability = stays.probability.to_numpy()
    label = stays.label.to_numpy(bool)
    positive = probability[label]
    negative = probability[~label]
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def f1(stays):
    return (
        2
        * (stays.label & stays.predicted).sum()
        / (stays.label.sum() + stays.predicted.sum())
    )


@pytest.fixture(scope="module")
def screened(spark, medium, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("screening"))
    classification.recipient_screening(spark, medium, output=output)
    return output


@pytest.fixture(scope="module")
def decisions(spark, screened):
    return read_published(spark, f"{screened}/stay_decisions")


@pytest.mark.parametrize("tables", ["medium", "rough"])
def test_odds_ratios_maximize_penalized_likelihood(spark, request, tables):
    folder = request.getfixturevalue(tables)
    query = """-- uses: stay_screening_matrix procedure_labels
        FROM stay_screening_matrix NATURAL JOIN procedure_labels WHERE in_training"""
    stays = (
        run_sql(folder, sql.with_dependencies(query)).to_pandas().assign(intercept=True)
    )
    terms, odds_ratios, counts = zip(
        *collect_sorted_rows(classification.screening_feature_weights(spark, folder))
    )
    x = stays[list(terms)].to_numpy(float)
    beta = np.log(odds_ratios)
    gradient = (stays.label - 1 / (1 + np.exp(-x @ beta))) @ x - beta * np.isin(
        terms, FEATURES
    )
    np.testing.assert_allclose(gradient, 0, atol=1e-8)
    np.testing.assert_array_equal(counts, x.sum(axis=0))


@pytest.mark.parametrize(
    ("labels", "probability"), [([None], 0), ([False], 0), ([True, None], 1)]
)
def test_training_without_both_classes(spark, tmp_path, labels, probability):
    stays = create_literal_df(
        spark, [(True, label) for label in labels], "a boolean, label boolean"
    )
    fit_classifier(stays, ["a"]).save(spark, str(tmp_path))
    model = StayClassifier.load(spark, str(tmp_path))
    assert set(collect_sorted_rows(stays.select(model.probability()))) == {
        (probability,)
    }


def test_training_auc_and_f1_meet_thresholds(decisions):
    training = decisions.where("in_training").toPandas()
    assert auc(training) >= 0.9
    assert f1(training) >= 0.75


def test_saved_model_reproduces_scores_without_procedure_codes(
    spark, medium, empty, screened, decisions
):
    uncoded_source = {
        "folder": medium,
        "procedure_occurrence": f"{empty}/procedure_occurrence.parquet",
    }
    rescored_df = classification.stay_classifier(
        spark, uncoded_source, saved_model=f"{screened}/stay_model"
    )
    columns = ("visit_occurrence_id", "probability", "predicted")
    assert collect_sorted_rows(rescored_df, *columns) == collect_sorted_rows(
        decisions, *columns
    )


def test_patient_decisions_aggregate_stay_decisions(spark, screened, decisions):
    patients = read_published(spark, f"{screened}/recipient_screening")
    expected = [
        (
            person_id,
            len(stays),
            stays.in_training.any(),
            stays.probability.max(),
            n_positive,
            n_positive > 0,
        )
        for person_id, stays in decisions.toPandas().groupby("person_id")
        for n_positive in [(stays.probability >= 0.5).sum()]
    ]
    assert_rows_equal(collect_sorted_rows(patients), expected)
    recipient_rate = patients.toPandas().groupby("coded").recipient.mean()
    assert recipient_rate[True] >= 0.6
    assert 0 < recipient_rate[False] < 1 / 3


def test_recipient_counts_match_stay_decisions(spark, medium, decisions):
    sites = pd.read_parquet(f"{medium}/visit.parquet")[
        ["visit_occurrence_id", "care_site_id"]
    ]
    stays = decisions.toPandas().merge(sites, how="left")

    def compute_counts(group):
        masks = (
            group.in_training,
            group.predicted,
            group.predicted & ~group.in_training,
        )
        person_ids = group.person_id
        return (
            len(group),
            person_ids.nunique(),
            *(person_ids[mask].nunique() for mask in masks),
        )

    expected = [(True, None, *compute_counts(stays))] + [
        (False, None if pd.isna(site) else int(site), *compute_counts(group))
        for site, group in stays.groupby("care_site_id", dropna=False)
    ]
    assert_rows_equal(
        collect_sorted_rows(classification.recipient_counts(spark, medium)), expected
    )


def test_cross_validation_on_held_out_patients(spark, medium, tmp_path):
    scored_df = classification.stay_classifier_validation(
        spark, medium, output=str(tmp_path)
    )
    stays = scored_df.toPandas()
    assert stays.groupby("person_id").fold.nunique().max() == 1
    assert sorted(set(stays.fold)) == [0, 1, 2, 3, 4]
    assert auc(stays) >= 0.88
    assert f1(stays) >= 0.7
    report = read_published(spark, f"{tmp_path}/stay_classifier_scores")
    groups = [(None, stays), *stays.groupby("fold")]
    expected = [(fold, len(group), f1(group), auc(group)) for fold, group in groups]
    assert_rows_equal(
        collect_sorted_rows(report, "fold", "n_stays", "f1", "auc"), expected
    )


def test_threshold_metrics_match_validation_scores(spark, rough):
    stays = classification.stay_classifier_validation(spark, rough).toPandas()
    expected = []
    for threshold in (0.0, 0.3, 1.0):
        predicted = stays.probability >= threshold
        label = stays.label
        tp = (predicted & label).sum()
        fp = (predicted & ~label).sum()
        expected.append(
            (threshold, tp, fp, label.sum() - tp, f1(stays.assign(predicted=predicted)))
        )
    report = classification.screening_thresholds(spark, rough, thresholds=[0, 0.3, 1])
    assert_rows_equal(
        collect_sorted_rows(report, "threshold", "tp", "fp", "fn", "f1"), expected
    )


def test_screened_recipient_survival_matches_sql_reference(spark, medium, screened):
    folder = get_current_version(
        spark, f"{screened}/stay_decisions"
    ).folder.removeprefix("file:")
    query = f"""-- uses: patient_followup
        WITH subjects AS (
            SELECT in_training AS coded, death_datetime IS NOT NULL AS died,
                   coalesce(death_datetime, latest_news)::DATE
                       - min(visit_start_datetime)::DATE AS t
            FROM '{folder}/*.parquet' d JOIN patient_followup USING (person_id)
            JOIN visit USING (visit_occurrence_id)
            WHERE predicted AND visit_start_datetime <= TIMESTAMP '2024-12-31'
            GROUP BY d.person_id, in_training, death_datetime, latest_news
        ), counts AS (
            SELECT coded, t::INT AS time_days,
                   sum(count(*)) OVER (PARTITION BY coded ORDER BY t DESC)::BIGINT AS n_at_risk,
                   count(*) FILTER (died) AS n_deaths, count(*) FILTER (NOT died) AS n_censored
            FROM subjects WHERE t >= 0 GROUP BY coded, t
        )
        SELECT *, product(1 - n_deaths / n_at_risk) OVER so_far AS survival
        FROM counts WINDOW so_far AS (PARTITION BY coded ORDER BY time_days)"""
    curves = classification.screened_recipient_survival(spark, medium)
    assert_tables_equal(curves, run_sql(medium, sql.with_dependencies(query)))


def test_patient_labels_do_not_leak_into_own_scores(spark):
    stays = spark.range(200).selectExpr(
        "id", "id div 4 AS person_id", "id % 2 = 0 AS a"
    )
    is_target_patient = col("person_id") == 7

    def compute_scores(label):
        return cross_validate(stays.withColumn("label", label), 5, 0, ["a"]).drop(
            "label"
        )

    baseline_df = compute_scores(col("a"))
    flipped_df = compute_scores(col("a") != is_target_patient)
    assert collect_sorted_rows(
        baseline_df.where(is_target_patient)
    ) == collect_sorted_rows(flipped_df.where(is_target_patient))
    assert collect_sorted_rows(
        baseline_df.where(~is_target_patient)
    ) != collect_sorted_rows(flipped_df.where(~is_target_patient))
