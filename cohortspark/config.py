"""TOML configuration for the CLI: a study's table locations and job parameters."""

import tomllib
from dataclasses import dataclass, field, fields
from pathlib import Path

from cohortspark.study import Concept, Feature


class ConfigError(ValueError):
    """Raised when the configuration is unreadable or invalid."""


@dataclass(frozen=True)
class Config:
    """Study configuration. See ``examples/study.toml`` for a description of each setting."""

    output: str
    tables: dict[str, str]
    spark: dict[str, object] = field(default_factory=dict)
    study: dict[str, object] = field(default_factory=dict)
    jobs: dict[str, dict[str, object]] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str | Path) -> "Config":
        """Parse and validate a configuration file."""
        try:
            raw_config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"Cannot read {path}: {error}") from error
        if missing := {"output", "tables"} - raw_config.keys():
            raise ConfigError(f"{path} lacks: {', '.join(sorted(missing))}")
        if unknown := raw_config.keys() - {
            config_field.name for config_field in fields(cls)
        }:
            raise ConfigError(
                f"{path} has unknown entries: {', '.join(sorted(unknown))}"
            )
        return cls(**raw_config)

    def arguments(self, job: str, parameters: set[str]) -> dict[str, object]:
        """Return values for a job's ``parameters``. Job settings override study settings."""
        overrides = self.jobs.get(job, {})
        if unknown := overrides.keys() - parameters:
            raise ConfigError(
                f"Job {job} has no parameter {', '.join(sorted(unknown))}"
            )
        merged = {"output": self.output, **self.study, **overrides}
        job_kwargs = {
            name: value for name, value in merged.items() if name in parameters
        }
        for name, rule_class in (("concepts", Concept), ("features", Feature)):
            if name in job_kwargs:
                job_kwargs[name] = {
                    key: rule_class(**rule) for key, rule in job_kwargs[name].items()
                }
        return job_kwargs
