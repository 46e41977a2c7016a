"""Verify that streaming tables match batch results regardless of micro-batching and restarts."""

import random
import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortspark.plans import sql
from cohortspark.sources.schemas import SCHEMAS, SchemaError
from cohortspark.sources.tables import read_table
from cohortspark.streaming.labs import StreamingLabResults
from cohortspark.streaming.notes import (
    StreamingCodeConfirmation,
    StreamingMentions,
    StreamingSiteActivity,
    StreamingStayScreening,
)
from cohortspark.streaming.patients import StreamingClaimsCohort, StreamingLastContact
from cohortspark.study import INFUSION_CODE
from tests.support import (
    assert_tables_equal,
    make_records,
    collect_sorted_rows,
    run_sql,
    write_rows,
)

# Streaming table -> (input feeds, SQL for the expected final values of a subset of its columns).
STREAMING_CASES = {
    StreamingMentions: (
        ["note"],
        """-- uses: mention_qualifiers
        FROM mention_qualifiers""",
    ),
    StreamingStayScreening: (
        ["note"],
        """-- uses: stay_screening_matrix note_features
        FROM stay_screening_matrix NATURAL JOIN (
            SELECT visit_occurrence_id, count(*) AS n_notes FROM note_features GROUP BY ALL)""",
    ),
    StreamingSiteActivity: (
        ["note"],
        """-- uses: note_features
        SELECT date_trunc('week', note_datetime)::DATE AS week_start, care_site_id,
               count(*) AS n_notes, count(*) FILTER (injection) AS n_injection_notes
        FROM note LEFT JOIN note_features USING (note_id)
        WHERE note_datetime IS NOT NULL GROUP BY ALL""",
    ),
    StreamingCodeConfirmation: (
        ["note", "procedure_occurrence"],
        """-- uses: infusion_codes affirmed_mentions
        SELECT DISTINCT procedure_occurrence_id, note_id
        FROM infusion_codes JOIN affirmed_mentions USING (person_id)
        WHERE label = 'injection'
          AND note_datetime::DATE - procedure_datetime::DATE BETWEEN 0 AND 30""",
    ),
    StreamingLastContact: (
        ["visit", "note", "measurement"],
        """-- uses: records
        SELECT person_id, max(ended) AS last_contact,
               max(greatest(ended, death_datetime)) AS latest_news
        FROM records LEFT JOIN person USING (person_id) WHERE ended IS NOT NULL GROUP BY ALL""",
    ),
    StreamingClaimsCohort: (
        ["ccam_claims", "ucd_claims"],
        """-- uses: claims_cohort
        SELECT nir_ano_17, source, claim_id, exe_soi_dtd, cancer FROM claims_cohort""",
    ),
}


def run_with_crashes(spark, job_cls, feeds, data_dir, work_dir):
    """Stream each feed in three shuffled batches, deleting the last commit before each restart."""
    source = {"folder": data_dir, **{feed: str(work_dir / feed) for feed in feeds}}
    for batch_id in range(3):
        for feed in feeds:
            rows = pq.read_table(f"{data_dir}/{feed}.parquet").to_pylist()
            random.Random(0).shuffle(rows)
            write_rows(work_dir / feed / f"{batch_id}.parquet", feed, rows[batch_id::3])
        table = job_cls(spark, source, str(work_dir / "output"))
        for commit_file in Path(table.checkpoint, "commits").glob(f"*{batch_id - 1}*"):
            commit_file.unlink()
        table.catch_up()
    return table


@pytest.mark.parametrize("job", STREAMING_CASES)
def test_streaming_table_matches_batch_result(spark, rough, tmp_path, job):
    feeds, query = STREAMING_CASES[job]
    expected = run_sql(rough, sql.with_dependencies(query))
    table = run_with_crashes(spark, job, feeds, rough, tmp_path)
    assert len(expected) > 0
    assert_tables_equal(table.read().select(*expected.column_names), expected)


def test_lab_results_are_stored_exactly_once(spark, rough, tmp_path, capsys):
    table = run_with_crashes(
        spark, StreamingLabResults, ["measurement"], rough, tmp_path
    )
    distinct_rows = collect_sorted_rows(
        read_table(spark, rough, "measurement").distinct()
    )
    assert repr(collect_sorted_rows(table.results(), *SCHEMAS["measurement"])) == repr(
        distinct_rows
    )
    assert set(collect_sorted_rows(table.results(), "status", "destination")) == {
        ("accepted", "accepted"),
        ("no_test", "quarantine"),
        ("no_time", "quarantine"),
        ("no_value", "quarantine"),
    }
    assert sum(row.n_results for row in table.read().collect()) == len(distinct_rows)

    first_day = min(row[-1].date() for row in distinct_rows)
    first_day_df = table.stored_on([(first_day - date(1970, 1, 1)).days])
    assert first_day_df.count() == sum(
        row[-1].date() == first_day for row in distinct_rows
    )
    first_day_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(
        r"PartitionFilters.*arrival_month.*\s*PushedFilters.*arrival_day", plan
    )


def test_rejects_invalid_feed(spark, small, tmp_path):
    with pytest.raises(ValueError, match="must be a folder"):
        StreamingMentions(spark, small, str(tmp_path)).catch_up()
    write_rows(tmp_path / "feed" / "0.parquet", "person", [])
    with pytest.raises(SchemaError, match="column note_text is missing"):
        StreamingMentions(
            spark, {"note": str(tmp_path / "feed")}, str(tmp_path)
        ).catch_up()


def test_rejects_existing_table_without_checkpoint(spark, small, tmp_path):
    table = StreamingLastContact(spark, small, str(tmp_path))
    Path(table.path).mkdir(parents=True)
    with pytest.raises(FileExistsError, match="lost its checkpoint"):
        table.catch_up()


def test_running_stream_ingests_new_files(spark, small, tmp_path):
    measurements = pq.read_table(f"{small}/measurement.parquet").to_pylist()
    write_rows(tmp_path / "feed" / "0.parquet", "measurement", measurements[:10])
    table = StreamingLabResults(
        spark, {"measurement": str(tmp_path / "feed")}, str(tmp_path)
    )
    query = table.start("100 milliseconds")
    try:
        query.processAllAvailable()
        write_rows(tmp_path / "whole.parquet", "measurement", measurements)
        (tmp_path / "feed" / "1.parquet").hardlink_to(tmp_path / "whole.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert table.results().count() == len(
        {row["measurement_id"] for row in measurements}
    )


def test_confirmation_uses_one_stateful_operator_and_matches_each_note_once(
    spark, small, tmp_path
):
    # The notes are synthetic test data.
    affirmed = "Injection de Velmarta."
    negated = "Pas d'injection de Velmarta."
    texts = [
        f"{affirmed}\n\n{affirmed}",
        f"{negated}\n\n{affirmed}",
        negated,
        None,
    ] * 20
    event_time = datetime(2022, 3, 1)
    notes = [(note_id, 1, event_time, text) for note_id, text in enumerate(texts)]
    feeds = {
        "note": make_records("note_id person_id note_datetime note_text", *notes),
        "procedure_occurrence": make_records(
            "procedure_occurrence_id person_id procedure_datetime procedure_source_value",
            (7, 1, event_time, INFUSION_CODE),
        ),
    }
    for feed, rows in feeds.items():
        write_rows(tmp_path / feed / "0.parquet", feed, rows)
    source = {"folder": small, **{feed: str(tmp_path / feed) for feed in feeds}}
    table = StreamingCodeConfirmation(spark, source, str(tmp_path / "output"))
    table.catch_up()
    assert collect_sorted_rows(table.read(), "note_id") == [
        (n,) for n in range(len(texts)) if n % 4 < 2
    ]
    assert len(list(Path(table.checkpoint, "state").iterdir())) == 1
