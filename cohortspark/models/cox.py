"""Cox proportional-hazards regression with Breslow's method for ties and a ridge penalty.

In descending time order the risk set only grows, so subjects and event times are sorted that way
and range-partitioned evenly. Each likelihood evaluation is a two-job prefix sum: the first totals
the risk per partition, and the second scans each partition starting from the totals of the
preceding ones. Only one vector of sums per partition is collected to the driver.
"""

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    lit,
    spark_partition_id,
)

from cohortspark.models.newton import maximise
from cohortspark.scratch import materialize

logger = logging.getLogger(__name__)

VALUES_PER_RANGE = 500_000

_SUMS_SCHEMA = "part int, sums array<double>"


@dataclass(frozen=True)
class CoxFit:
    """Fitted coefficients by term, with subject, event and iteration counts."""

    coefficients: dict[str, float]
    n_subjects: int
    n_events: int
    iterations: int


def fit_cox(
    subjects: DataFrame,
    terms: Mapping[str, Column],
    ridge: float = 1.0,
    max_iterations: int = 50,
) -> CoxFit:
    """Fit a Cox model to the ``time`` and ``event`` columns using numeric, non-null ``terms``.

    Raises :class:`~cohortspark.models.newton.ConvergenceError` if the fit does not converge.
    """
    x = array(*terms.values()).cast("array<double>").alias("x")
    group_counts = materialize(
        subjects.groupBy("time", x).agg(
            count("*").alias("n"), count_if("event").alias("d")
        )
    )
    n_groups, n_subjects, n_events = group_counts.agg(
        count("*"), F.sum("n"), F.sum("d")
    ).first()
    if not n_events:
        return CoxFit(dict.fromkeys(terms, 0.0), n_subjects or 0, 0, 0)

    timeline = _build_risk_timeline(
        group_counts, math.ceil(n_groups * len(terms) / VALUES_PER_RANGE)
    )
    optimum = maximise(
        lambda beta: _likelihood(timeline, beta),
        np.full(len(terms), ridge),
        max_iterations,
    )
    logger.info("The Cox model converged in %d iterations", optimum.iterations)
    coefficients = dict(zip(terms, optimum.coefficients.tolist()))
    return CoxFit(coefficients, n_subjects, n_events, optimum.iterations)


def _build_risk_timeline(group_counts: DataFrame, n_partitions: int) -> DataFrame:
    """Sort risk-set entries (``n``) and events (``d``) by descending time, entries first on ties."""
    entries = group_counts.withColumn("d", lit(0))
    events = group_counts.filter(col("d") > 0).withColumn("n", lit(0))
    sort_keys = (desc("time"), "d", "x")
    partitioned = entries.unionByName(events).repartitionByRange(
        n_partitions, *sort_keys
    )
    return materialize(
        partitioned.sortWithinPartitions(*sort_keys).select(
            spark_partition_id().alias("part"), *"xnd"
        )
    )


def _likelihood(
    timeline: DataFrame, beta: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    p = len(beta)
    n_partitions = timeline.rdd.getNumPartitions()
    moments = np.zeros((n_partitions + 1, p + 1, p + 1))
    if n_partitions > 1:
        partition_moments = timeline.mapInArrow(
            lambda batches: _range_moments(batches, beta), _SUMS_SCHEMA
        )
        for part, sums in partition_moments.collect():
            moments[part + 1] = np.reshape(sums, (p + 1, p + 1))
    prefix_sums = np.cumsum(moments, axis=0)
    partials = timeline.mapInArrow(
        lambda batches: _range_likelihood_terms(batches, beta, prefix_sums),
        _SUMS_SCHEMA,
    )
    total = np.sum([sums for _, sums in sorted(partials.collect())], axis=0)
    return total[0], total[1 : p + 1], total[p + 1 :].reshape(p, p)


def _design_matrix_and_risk(
    batch: pa.RecordBatch, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix ``[1, x]`` and each row's risk contribution."""
    x = batch["x"].flatten().to_numpy().reshape(len(batch), len(beta))
    return np.column_stack([np.ones(len(batch)), x]), batch["n"].to_numpy() * np.exp(
        x @ beta
    )


def _range_moments(
    batches: Iterator[pa.RecordBatch], beta: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the risk-weighted sum of the outer products of ``[1, x]`` for one partition."""
    part, moments = None, 0.0
    for batch in batches:
        design, risk = _design_matrix_and_risk(batch, beta)
        part = batch["part"][0].as_py()
        moments = moments + (design.T * risk) @ design
    if part is not None:
        yield _sums_batch(part, moments.ravel())


def _range_likelihood_terms(
    batches: Iterator[pa.RecordBatch], beta: np.ndarray, before: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's log-likelihood, gradient and information terms as a flat vector.

    ``before[i]`` holds the summed moments of all partitions preceding partition ``i``.
    """
    part, total = None, 0.0
    for batch in batches:
        if part is None:
            part = batch["part"][0].as_py()
            running_moments = before[part]
        design, risk = _design_matrix_and_risk(batch, beta)
        x, events = design[:, 1:], batch["d"].to_numpy()
        risk_set_sums = running_moments[0] + np.cumsum(design * risk[:, None], axis=0)
        total_risk = risk_set_sums[:, 0]
        mean = risk_set_sums[:, 1:] / risk_set_sums[:, :1]
        cumulative_hazard = np.cumsum((events / total_risk)[::-1])[::-1]
        log_likelihood = events @ (x @ beta - np.log(total_risk))
        information = (
            running_moments[1:, 1:] * cumulative_hazard[0]
            + (x.T * (risk * cumulative_hazard)) @ x
            - (mean.T * events) @ mean
        )
        total = total + np.concatenate(
            [[log_likelihood], events @ (x - mean), information.ravel()]
        )
        running_moments = running_moments + (design.T * risk) @ design
    if part is not None:
        yield _sums_batch(part, total)


def _sums_batch(part: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"part": pa.array([part], pa.int32()), "sums": [sums]})
