"""Fit k-means for several values of k at once.

A single k-means run often converges to a poor local optimum, and restarting on the full dataset
for every k is expensive. Candidate centres are therefore sampled first, favouring points far from
the existing candidates (k-means||, Bahmani et al., 2012), which finds even small, distant clusters.
Each candidate is weighted by the number of points nearest to it. The restarts run on these weighted
candidates, and the best initialisation for each k is refined on the full dataset. Each pass over
the data is shared by all values of k.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    lit,
    log,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from cohortspark.functions.arrays import constant
from cohortspark.models.newton import ConvergenceError

SEEDING_ROUNDS = 3
CANDIDATES_PER_ROUND = 128
RESTARTS = 30

# Refinement stops when a pass reduces the sum of squared distances by less than this fraction.
TOLERANCE = 1e-3
MAX_PASSES = 100

DISTANCES_PER_STEP = 1 << 16

Centres = list[list[float]]


def nearest_centre(centres: Centres) -> Column:
    """Return the index of the centre nearest to the ``point`` column."""

    def squared_distance(centre: Column) -> Column:
        squares = zip_with("point", centre, lambda x, c: (x - c) * (x - c))
        return aggregate(squares, lit(0.0), lambda acc, x: acc + x)

    distances = transform(
        constant(centres, "array<array<double>>"),
        lambda centre, index: struct(squared_distance(centre), index.alias("number")),
    )
    return array_min(distances)["number"]


def fit_centres(points: DataFrame, ks: Sequence[int], seed: int) -> dict[int, Centres]:
    """Fit k non-empty clusters for each k, or fewer if there are not enough distinct points.

    ``points`` has the array column ``point`` and is scanned several times. The result is
    deterministic given the same partitioning and order. Raises :class:`ConvergenceError` if a fit
    does not converge.
    """
    candidates = _sample_candidates(points, seed)
    if not candidates or not ks:
        return {k: [] for k in ks}
    [(sizes, centroids, _, _)] = _compute_cluster_stats(
        points, {len(candidates): np.array(candidates)}
    ).values()
    weights = sizes[sizes > 0]
    active = {
        k: _best_initial_centres(
            centroids, weights, k, np.random.default_rng([seed, k])
        )
        for k in ks
    }
    costs, converged = dict.fromkeys(ks, np.inf), {}
    for _ in range(MAX_PASSES):
        for k, (sizes, means, cost, farthest_point) in _compute_cluster_stats(
            points, active
        ).items():
            is_complete = sizes.all() and (len(sizes) == k or farthest_point is None)
            if is_complete and cost >= (1 - TOLERANCE) * costs[k]:
                converged[k] = sorted(active.pop(k).tolist())
            else:
                can_add_centre = len(means) < k and farthest_point is not None
                active[k] = (
                    np.vstack([means, farthest_point]) if can_add_centre else means
                )
            costs[k] = cost
        if not active:
            return converged
    raise ConvergenceError(
        f"k-means did not settle in {MAX_PASSES} passes for k in {list(active)}"
    )


def _sample_candidates(points: DataFrame, seed: int) -> Centres:
    """Sample distinct points in rounds, weighted by squared distance to the nearest candidate.

    Each round does weighted sampling without replacement: every point gets an exponentially
    distributed key whose rate is its weight, and the points with the smallest keys are selected.
    """
    candidates: set[tuple[float, ...]] = set()

    def add_sampling_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
            weights = (
                _find_nearest_centres(x, np.array(list(candidates)))[1]
                if candidates
                else np.ones(len(x))
            )
            yield batch.append_column("odds", pa.array(weights))

    for round_index in range(SEEDING_ROUNDS):
        uniform = xxhash64(lit(seed), lit(round_index), *points.columns) / 2.0**64 + 0.5
        keyed_points = points.select("point", uniform.alias("lot"))
        sampled_rows = (
            keyed_points.mapInArrow(
                add_sampling_weights, "point array<double>, lot double, odds double"
            )
            .filter("odds > 0")
            .orderBy(-log("lot") / col("odds"), "point")
            .take(CANDIDATES_PER_ROUND)
        )
        candidates.update(tuple(row.point) for row in sampled_rows)
        if len(sampled_rows) < CANDIDATES_PER_ROUND:
            break
    return sorted(map(list, candidates))


def _best_initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the best centres from several weighted k-means++ runs (Arthur and Vassilvitskii, 2007)."""

    def run_kmeans() -> tuple[float, np.ndarray]:
        centres, sampling_weights = points[:0], weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * _find_nearest_centres(points, centres)[1]
        cost = np.inf
        while True:
            assignments, distances = _find_nearest_centres(points, centres)
            if weights @ distances >= (1 - TOLERANCE) * cost:
                return cost, centres
            membership = (np.unique(assignments)[:, None] == assignments) * weights
            cost = weights @ distances
            centres = membership @ points / membership.sum(axis=1, keepdims=True)

    return min((run_kmeans() for _ in range(RESTARTS)), key=lambda result: result[0])[1]


def _compute_cluster_stats(
    points: DataFrame, centres_by_k: dict[int, np.ndarray]
) -> dict[int, tuple]:
    """Return the cluster sizes, non-empty cluster means, cost and farthest point for each k.

    The farthest point is None if every point coincides with its centre.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = [
            batch["point"].flatten().to_numpy().reshape(len(batch), -1)
            for batch in batches
        ]
        if blocks:
            x = np.vstack(blocks)
            yield pa.RecordBatch.from_pylist(
                [
                    _batch_cluster_stats(x, k, centres)
                    for k, centres in centres_by_k.items()
                ]
            )

    schema = (
        "k bigint, sizes array<bigint>, sums array<array<double>>, cost double, "
        "worst_distance double, worst_point array<double>"
    )
    partition_stats = (
        points.select("point").mapInArrow(aggregate_partition, schema).collect()
    )
    stats_by_k = {}
    for k in centres_by_k:
        _, sizes, sums, costs, *farthest = zip(
            *(row for row in partition_stats if row.k == k)
        )
        sizes = np.sum(sizes, axis=0)
        sums = np.sum(sums, axis=0)
        max_distance, farthest_point = max(zip(*farthest))
        means = sums[sizes > 0] / sizes[sizes > 0, None]
        stats_by_k[k] = (
            sizes,
            means,
            sum(costs),
            farthest_point if max_distance > 1e-20 else None,
        )
    return stats_by_k


def _batch_cluster_stats(x: np.ndarray, k: int, centres: np.ndarray) -> dict:
    assignments, distances = _find_nearest_centres(x, centres)
    sums = np.zeros_like(centres)
    np.add.at(sums, assignments, x)
    return {
        "k": k,
        "sizes": np.bincount(assignments, minlength=len(centres)),
        "sums": sums.tolist(),
        "cost": distances.sum(),
        "worst_distance": distances.max(),
        "worst_point": x[distances.argmax()],
    }


def _find_nearest_centres(
    x: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest centre and the squared distance to it."""
    assignments, distances = [], []
    for block in np.array_split(x, 1 + len(x) * len(centres) // DISTANCES_PER_STEP):
        deltas = block[:, None] - centres
        squared_distances = np.einsum("ijk,ijk->ij", deltas, deltas)
        assignments.append(squared_distances.argmin(axis=1))
        distances.append(squared_distances.min(axis=1))
    return np.concatenate(assignments), np.concatenate(distances)
