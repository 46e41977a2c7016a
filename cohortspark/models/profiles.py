"""Cluster recipients into clinical and biological profiles with k-means."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    lit,
    log1p,
    stddev_pop,
    try_divide,
)

from cohortspark.models.kmeans import Centres, nearest_centre
from cohortspark.operators.rows import create_literal_df
from cohortspark.scratch import materialize
from cohortspark.sources.store import get_current_version, publish

POINTS_PER_PARTITION = 25_000


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of ln(1 + x), by measure."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, recipients: DataFrame, measures: Sequence[str]) -> "Scaling":
        """Compute each measure's moments from its non-null values."""
        log_measures = [log1p(measure) for measure in measures]
        # Round away floating-point differences caused by summation order.
        moments = [
            array(F.round(avg(x), 10), F.round(stddev_pop(x), 10)) for x in log_measures
        ]
        stats = recipients.agg(*moments).first()
        return cls(
            {
                name: (mean or 0.0, sd or 0.0)
                for name, (mean, sd) in zip(measures, stats)
            }
        )

    def point(self) -> Column:
        """Return the standardised feature vector. Null or constant measures map to 0, the mean."""
        return array(
            *[
                coalesce(try_divide(log1p(measure) - mean, lit(sd)), lit(0.0))
                for measure, (mean, sd) in self.moments.items()
            ]
        )


@dataclass(frozen=True)
class ProfileModel:
    """The fitted scaling and cluster centres used to assign profiles to existing or new recipients."""

    scaling: Scaling
    centres: Centres

    def assign(self, recipients: DataFrame) -> DataFrame:
        """Add ``cluster``, the index of the nearest centre."""
        points = recipients.withColumn("point", self.scaling.point())
        return points.withColumn("cluster", nearest_centre(self.centres)).drop("point")

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the centres as a table, storing the scaling in its version metadata."""
        centres = create_literal_df(
            spark, enumerate(self.centres), "cluster int, centre array<double>"
        )
        publish(centres.coalesce(1), path, moments=self.scaling.moments)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProfileModel":
        """Load a saved model."""
        version = get_current_version(spark, path)
        scaling = Scaling(
            {name: tuple(pair) for name, pair in version.details["moments"].items()}
        )
        return cls(scaling, [centre for _, centre in sorted(version.read().collect())])


def materialize_points(recipients: DataFrame, scaling: Scaling) -> DataFrame:
    """Materialize ``person_id`` and ``point`` in a deterministic layout so seeded fits are reproducible."""
    n_partitions = math.ceil(recipients.count() / POINTS_PER_PARTITION) or 1
    points = recipients.select("person_id", scaling.point().alias("point"))
    partitioned = points.repartition(n_partitions, "person_id")
    return materialize(partitioned.sortWithinPartitions("person_id"))
