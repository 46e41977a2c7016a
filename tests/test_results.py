"""Verify that each job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cohortspark.cli import available_jobs
from cohortspark.operators import joins
from cohortspark.plans import sql
from tests.support import assert_tables_equal, run_sql, settings

JOBS = available_jobs()
JOBS_WITH_SQL = sorted(
    JOBS.keys() & {file.stem for file in Path(sql.__file__).parent.glob("*.sql")}
)
BATCH_TABLE_JOBS = [
    name for name in JOBS if not name.startswith(("stream_", "claims_extract"))
]

# Reports that return rows even when the input tables are empty.
EXPECTED_ROW_COUNTS = {
    "claims_patient_counts": 1,
    "cohort_summary": 1,
    "feature_label_association": 18,
    "followup_by_cutoff": 6,
    "recipient_counts": 1,
    "rule_span_scores": 1,
    "screening_feature_weights": 19,
    "screening_funnel": 5,
    "screening_sensitivity": 36,
    "screening_thresholds": 9,
    "site_hazard_ratios": 2,
    "warehouse_quality_report": 25,
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the jobs for the selected tests and return futures keyed by (job name, dataset).

    Query planning dominates the runtime on tables this small, so the jobs run concurrently.
    """

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    tests = request.session.items
    test_params = [
        test.callspec.params for test in tests if "results" in test.fixturenames
    ]
    futures = {}
    for dataset in ("empty", "rough", "medium"):
        data_dir = request.getfixturevalue(dataset)
        with ThreadPoolExecutor(4) as pool:
            for name in (
                params["name"] for params in test_params if params["tables"] == dataset
            ):
                futures[name, dataset] = pool.submit(run_job, name, data_dir)
    return futures


@pytest.mark.parametrize("tables", ["medium", "rough"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, request, name, tables):
    expected = run_sql(request.getfixturevalue(tables), sql.statement(name))
    assert_tables_equal(results[name, tables].result(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "baseline_labs",
        "lab_trajectories",
        "note_intake",
        "procedure_labels",
        "side_effects_by_site",
        "treatment_pathways",
    ],
)
def test_job_matches_reference_sql_without_broadcast(spark, rough, monkeypatch, name):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
    with settings(spark, {"autoBroadcastJoinThreshold": -1}):
        assert_tables_equal(
            JOBS[name](spark, rough), run_sql(rough, sql.statement(name))
        )


def test_lab_profiles_match_reference_sql_for_skewed_stays(spark, rough, monkeypatch):
    monkeypatch.setattr("cohortspark.operators.labs.RESULTS_PER_STAY", 20)
    name = "stay_lab_profiles"
    assert_tables_equal(JOBS[name](spark, rough), run_sql(rough, sql.statement(name)))


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", BATCH_TABLE_JOBS)
def test_job_accepts_empty_tables(results, name, tables):
    assert len(results[name, tables].result()) == EXPECTED_ROW_COUNTS.get(name, 0)
