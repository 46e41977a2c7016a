"""Test the CLI and its configuration file."""

from pathlib import Path

import pytest

from cohortspark.cli import available_jobs, main
from cohortspark.config import Config
from cohortspark.sources.store import list_published_versions, read_published
from cohortspark.study import Concept
from tests.support import collect_sorted_rows, settings


def write_config(folder, source_folder, extra_toml=""):
    path = folder / "study.toml"
    path.write_text(
        f'output = "{folder}"\n[tables]\nfolder = "{source_folder}"\n{extra_toml}'
    )
    return str(path)


def test_runs_jobs_from_config_file(spark, small, tmp_path):
    extra_toml = """
        [study]
        cutoff = 2017-01-01
        [jobs.qualified_mentions.concepts]
        fever = { trigger = "fievre" }
    """
    config_path = write_config(tmp_path, small, extra_toml)
    with settings(spark, {"session.timeZone": "UTC"}):
        main(["run", "qualified_mentions", "patient_followup", "--config", config_path])
    assert list(list_published_versions(spark, f"{tmp_path}/qualified_mentions")) == [1]
    mentions = read_published(spark, f"{tmp_path}/qualified_mentions")
    assert set(collect_sorted_rows(mentions, "label")) == {("fever",)}
    assert set(
        collect_sorted_rows(read_published(spark, f"{tmp_path}/patient_followup"), "t0")
    ) == {(None,)}


@pytest.mark.parametrize(
    ("job", "more", "complaint"),
    [
        ("nothing", "", "There is no job nothing"),
        ("first_event", "[study]\ncut_off = 1", "No job has a parameter cut_off"),
        (
            "first_event",
            "[jobs.first_event]\nseed = 1",
            "first_event has no parameter seed",
        ),
        ("first_event", "[other]", "unknown entries: other"),
        ("first_event", "=", "Cannot read"),
    ],
)
def test_invalid_job_or_config_fails_fast(tmp_path, capsys, job, more, complaint):
    with pytest.raises(SystemExit):
        main(["run", job, "--config", write_config(tmp_path, "nowhere", more)])
    assert complaint in capsys.readouterr().err


def test_every_job_is_listed_and_documented(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name in available_jobs():
        assert f"{name}(" in listing
        assert f"`{name}`" in readme


def test_example_config_is_valid():
    config = Config.read(Path(__file__).parents[1] / "examples" / "study.toml")
    concepts = config.arguments("match_concepts", {"concepts"})["concepts"]
    assert concepts["collection"] == Concept("collecte|prelevement", 2)
