"""Tests for schema validation on read, idempotent writes and failure recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error, when

from cohortspark.functions.scalars import timestamp
from cohortspark.operators.rows import create_literal_df
from cohortspark.plans import sql
from cohortspark.plans.mention_upkeep import mention_backfill, mention_table_upsert
from cohortspark.scratch import materialize, get_checkpoint_dir
from cohortspark.sources.mention_store import MentionArchive, MentionTable
from cohortspark.sources.schemas import SchemaError, conform_to_schema
from cohortspark.sources.store import (
    KeyedTable,
    Stored,
    publish,
    publish_as_table,
    read_published,
)
from cohortspark.sources.tables import read_notes, read_table
from cohortspark.sources.vocabulary import read_drugs
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql


def inject_failure(df, column, condition):
    """The frame with a made-up fault that strikes when some rows are computed."""
    failing_col = when(expr(condition), raise_error("made-up fault")).otherwise(
        col(column)
    )
    return df.withColumn(column, failing_col)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_schema_error_reports_all_mismatches(spark):
    df = spark.sql("SELECT 1.5D AS NOTE_ID, 1 AS PERSON_ID")
    expected_message = "note_id is double, not bigint; column note_text is missing"
    with pytest.raises(SchemaError, match=expected_message):
        conform_to_schema(df, "note", ["note_id", "person_id", "note_text"])
    assert conform_to_schema(df, "note", ["person_id"]).dtypes == [
        ("person_id", "bigint")
    ]


def test_reads_table_from_catalog(spark):
    spark.sql("SELECT 'x' AS drug, 1 AS other").createOrReplaceTempView("my_drugs")
    assert collect_sorted_rows(
        read_table(spark, {"drugs": "catalog:my_drugs"}, "drugs")
    ) == [("x",)]
    with pytest.raises(ValueError, match="No location is given for table note"):
        read_table(spark, {"drugs": "catalog:my_drugs"}, "note")


def test_materialize_writes_to_checkpoint_dir(spark):
    mtimes_before = get_file_mtimes(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(spark.range(3))
    assert (
        get_file_mtimes(spark.conf.get("spark.checkpoint.dir")).keys()
        - mtimes_before.keys()
    )
    assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_readers_see_only_latest_successful_publish(spark, tmp_path, monkeypatch):
    def failing_move(*_):
        raise OSError("made-up fault")

    path = str(tmp_path / "table")
    publish(spark.range(5), path)
    publish(spark.range(3), path)
    with pytest.raises(Exception, match="made-up fault"):
        publish(inject_failure(spark.range(10, 20), "id", "id = 19"), path)
    with monkeypatch.context() as patcher, pytest.raises(
        OSError, match="made-up fault"
    ):
        patcher.setattr(Stored, "move", failing_move)
        publish(spark.range(30, 40), path)
    assert collect_sorted_rows(spark.read.parquet(path)) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(read_published(spark, path)) == [(0,), (1,), (2,)]
    assert (
        collect_sorted_rows(publish(spark.range(7, 8), path))
        == collect_sorted_rows(spark.read.parquet(path))
        == [(7,)]
    )


def test_publish_recovers_from_failure_between_renames(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    original_move = Stored.move
    publish(spark.range(1), path)
    with monkeypatch.context() as patcher, pytest.raises(
        OSError, match="Could not rename"
    ):
        patcher.setattr(
            Stored,
            "move",
            lambda src, dst: original_move(src, src.folder if dst == path else dst),
        )
        publish(spark.range(5), path)
    assert collect_sorted_rows(read_published(spark, path)) == [(0,)]
    assert (
        publish(spark.range(2), path).count() == spark.read.parquet(path).count() == 2
    )


def test_publish_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "theirs.txt").write_text("not ours")
    with pytest.raises(FileExistsError, match="not a published table"):
        publish(spark.range(3), str(tmp_path))
    assert list(get_file_mtimes(tmp_path)) == [tmp_path / "theirs.txt"]


def test_publish_as_table_rejects_name_conflict(spark, tmp_path):
    publish_as_table(spark.range(1), str(tmp_path / "one"), "taken")
    with pytest.raises(ValueError, match="taken"):
        publish_as_table(spark.range(2).toDF("other"), str(tmp_path / "other"), "taken")
    assert collect_sorted_rows(spark.table("taken")) == [(0,)]


def test_upsert_ignores_replayed_batches_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=3)
    expected = {}
    for batch_id, key in enumerate(["a", "b", None, "a", "c", None, "b", "d"]):
        for value in (batch_id, -1):
            table.upsert(
                create_literal_df(spark, [(key, value)], "key string, value int"),
                batch_id,
            )
        expected[key] = batch_id
        assert dict(table.read().collect()) == expected
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_corrections_supersede_notes_regardless_of_arrival_order(spark, tmp_path):
    def make_notes_df(*rows):
        schema = "note_id bigint, note_text string, replaces_note_id bigint"
        constant_cols = {
            "person_id": lit(1),
            "insert_datetime": timestamp("2024-01-01"),
        }
        return (
            create_literal_df(spark, rows, schema)
            .repartition(2)
            .withColumns(constant_cols)
        )

    # The notes are synthetic test data.
    table = MentionTable(spark, str(tmp_path))
    table.apply_load(
        1, make_notes_df((1, "lymphome", None), (2, "bridge", 3), (4, "endoxan", 4)), []
    )
    second_load_df = make_notes_df(
        (3, "myélome", None), (5, "rien", 1), (6, "aphérèse", 2)
    )
    with pytest.raises(Exception, match="made-up fault"):
        table.apply_load(
            2,
            inject_failure(
                second_load_df.filter("note_id <> 5"), "note_text", "note_id = 6"
            ),
            [],
        )
    assert collect_sorted_rows(table.read(), "note_id") == [(1,), (2,), (4,)]
    table.apply_load(2, second_load_df, [])
    mtimes_before = get_file_mtimes(tmp_path)
    table.apply_load(2, second_load_df, [])
    assert collect_sorted_rows(table.read(), "note_id", "load_number") == [
        (4, 1),
        (6, 2),
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before
    table.apply_load(1, make_notes_df((4, "endoxan", 4), (7, "fludarabine", 4)), [])
    assert collect_sorted_rows(table.read(), "note_id", "load_number") == [
        (6, 2),
        (7, 1),
    ]


def test_rerun_merges_late_arriving_notes_into_original_loads(spark, small, tmp_path):
    early_notes_path = str(tmp_path / "early")
    output_path = str(tmp_path / "output")
    read_table(spark, small, "note").filter("hash(note_id) % 2 = 0").write.parquet(
        early_notes_path
    )
    mention_table_upsert(
        spark, {"folder": small, "note": early_notes_path}, output=output_path
    )
    current_df = mention_table_upsert(spark, small, output=output_path)
    assert_tables_equal(
        current_df, run_sql(small, sql.statement("mention_table_upsert"))
    )
    yearly_starts = [f"{year}-01-01" for year in range(2020, 2024)]
    yearly_df = mention_table_upsert(
        spark, small, output=output_path, load_starts=yearly_starts
    )
    assert collect_sorted_rows(yearly_df) == collect_sorted_rows(current_df)


def test_backfill_resumes_after_failure(spark, rough, tmp_path):
    archive = MentionArchive(spark, f"{tmp_path}/mention_archive")
    notes_df = read_notes(spark, rough, "person_id", "note_datetime")
    with pytest.raises(Exception, match="made-up fault"):
        failing_df = inject_failure(
            notes_df, "note_text", "year(note_datetime) >= 2022"
        )
        archive.backfill(failing_df, read_drugs(spark, rough))
    completed_years = archive.years.parts()
    first_run_mtimes = get_file_mtimes(tmp_path)
    assert 2021 in completed_years and 2022 not in completed_years

    progress_df = mention_backfill(spark, rough, output=str(tmp_path))
    for year, run_number in collect_sorted_rows(
        progress_df, "note_year", "finished_in_run"
    ):
        assert run_number == (1 if year in completed_years else 2)
    expected_counts = run_sql(rough, sql.statement("mentions_per_year"))
    assert_tables_equal(progress_df.drop("finished_in_run"), expected_counts)
    archived_df = spark.read.parquet(archive.years.path).drop("person_id", "note_year")
    assert_tables_equal(archived_df, run_sql(rough, sql.statement("resolve_overlaps")))

    second_run_mtimes = get_file_mtimes(tmp_path)
    assert first_run_mtimes.items() <= second_run_mtimes.items()
    mention_backfill(spark, rough, output=str(tmp_path))
    assert get_file_mtimes(tmp_path) == second_run_mtimes
