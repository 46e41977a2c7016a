"""Run a study's jobs from the command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from cohortspark import plans, streaming
from cohortspark.config import Config, ConfigError
from cohortspark.scratch import resolve_output_dir
from cohortspark.session import build_session
from cohortspark.sources.store import (
    get_current_version,
    publish,
    list_published_versions,
)
from cohortspark.streaming.live_table import LiveTable

logger = logging.getLogger(__name__)

Job = Callable[..., DataFrame] | type[LiveTable]


def available_jobs() -> dict[str, Job]:
    """Return all batch jobs and streaming tables, keyed by name."""
    batch_jobs = {
        member.__name__: member
        for member in _iter_public_members(plans)
        if inspect.isfunction(member) and not member.__module__.endswith(".inputs")
    }
    streaming_jobs = {
        member.name: member
        for member in _iter_public_members(streaming)
        if hasattr(member, "name")
    }
    return batch_jobs | streaming_jobs


def run_job(
    spark: SparkSession, config: Config, name: str, interval: str | None = None
) -> str:
    """Run one job and return its output directory.

    A streaming table processes the available data and stops, unless a trigger ``interval`` is set.
    """
    job = available_jobs()[name]
    job_kwargs = config.arguments(name, _parameters(job))
    if inspect.isclass(job):
        table = job(spark, config.tables, **job_kwargs)
        if interval:
            table.start(interval)
        else:
            table.catch_up()
        return table.path

    path = resolve_output_dir(spark, config.output, name)
    previous_versions = list_published_versions(spark, path)
    result_df = job(spark, config.tables, **job_kwargs)
    # Some jobs publish to this path themselves, so only publish if no new version appeared.
    if list_published_versions(spark, path) == previous_versions:
        publish(result_df, path)
    return get_current_version(spark, path).folder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="cohortspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="say what each job does and which parameters it takes"
    )
    run_parser = subparsers.add_parser("run", help="run jobs and store their results")
    run_parser.add_argument("jobs", nargs="+", metavar="JOB")
    run_parser.add_argument("--config", required=True, help="the study's TOML file")
    run_parser.add_argument(
        "--interval", help="keep live tables running, e.g. '5 minutes'"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}({', '.join(sorted(_parameters(job)))})")
            print(f"    {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        config = Config.read(args.config)
        _validate_job_config(config, args.jobs, jobs)
    except ConfigError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(settings=config.spark)
    for name in args.jobs:
        logger.info("%s is in %s", name, run_job(spark, config, name, args.interval))
    if args.interval and spark.streams.active:
        spark.streams.awaitAnyTermination()


def _validate_job_config(
    config: Config, requested_jobs: Sequence[str], jobs: dict[str, Job]
) -> None:
    """Fail fast on unknown job or parameter names, so a typo cannot fall back to a default."""
    if unknown := {*requested_jobs, *config.jobs} - jobs.keys():
        raise ConfigError(f"There is no job {', '.join(sorted(unknown))}")
    if unknown := set(config.study).difference(*map(_parameters, jobs.values())):
        raise ConfigError(f"No job has a parameter {', '.join(sorted(unknown))}")
    for name in config.jobs:
        config.arguments(name, _parameters(jobs[name]))


def _parameters(job: Job) -> set[str]:
    return set(inspect.signature(job).parameters) - {"spark", "source"}


def _iter_public_members(package: ModuleType) -> Iterator[object]:
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        if not module_info.ispkg:
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    not name.startswith("_")
                    and getattr(member, "__module__", None) == module_info.name
                ):
                    yield member
