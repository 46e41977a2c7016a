"""Link 64-bit fingerprints within a small Hamming distance using a meet-in-the-middle search.

Two fingerprints are within distance r if and only if some variant lies within ``r // 2`` bits of
one and ``r - r // 2`` bits of the other. Each fingerprint therefore emits the variants in its
Hamming ball, and fingerprints that collide on a variant are linked.

At distance 3 a ball has 2,081 variants but only 137 distinct prefixes (the low 16 bits, held in
the ``stem`` column). Variants that share a prefix are therefore shuffled as one row and expanded
by the receiving task. A hot prefix is extended, up to the whole variant if necessary, so that no
group is too large for one task.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, explode, get, isnotnull, isnull

from cohortspark.functions.arrays import constant
from cohortspark.llm.batches import Columns, map_groups, slices
from cohortspark.operators.joins import hot_key_salt_counts
from cohortspark.operators.rows import union_by_name

BITS = 64
PREFIX_LENGTHS = (16, 24, 32, 40, 48, 56, BITS)
ROWS_PER_STEM = 10_000
VARIANTS_PER_STEP = 1 << 18
MAX_DISTANCE = 6


def hamming_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return distinct edges (``one``, ``other``) between the distinct ``fingerprint`` values.

    Each edge is within ``max_distance``, and any two fingerprints within that distance are
    connected by a path of at most two edges. Fingerprints that collide on a variant are linked to
    a single hub rather than pairwise.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    radius = max_distance - max_distance // 2
    rows = fingerprints.select("fingerprint", col("fingerprint").alias("variant"))
    edge_dfs = []
    for prev_length, length in itertools.pairwise((0, *PREFIX_LENGTHS)):
        rows = _extend_prefixes(rows, prev_length, length, radius)
        hot_prefixes = hot_key_salt_counts(rows, "stem", ROWS_PER_STEM, "slices")
        if hot_prefixes.is_empty or length == BITS:
            edge_dfs.append(_link_to_hubs(rows, length, max_distance))
            break
        rows = hot_prefixes.attach(rows, "stem")
        edge_dfs.append(
            _link_to_hubs(rows.where(isnull("slices")), length, max_distance)
        )
        rows = rows.where(isnotnull("slices"))
    distance = bit_count(col("one").bitwiseXOR(col("other")))
    return union_by_name(edge_dfs).distinct().where(distance <= max_distance)


def _bit_flip_masks(first_bit: int, end_bit: int, max_flips: int) -> np.ndarray:
    """Return every mask with at most ``max_flips`` bits set in ``[first_bit, end_bit)``."""
    bits = [1 << bit for bit in range(first_bit, end_bit)]
    masks = [
        sum(subset)
        for n in range(max_flips + 1)
        for subset in itertools.combinations(bits, n)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _prefix_mask(length: int) -> int:
    return -1 if length == BITS else (1 << length) - 1


def _extend_prefixes(
    rows: DataFrame, prev_length: int, length: int, radius: int
) -> DataFrame:
    """Emit a row for each way to flip bits in ``[prev_length, length)`` within the radius."""
    masks_by_n_flipped = [
        _bit_flip_masks(prev_length, length, radius - n_flipped).tolist()
        for n_flipped in range(radius + 1)
    ]
    n_flipped = bit_count(col("fingerprint").bitwiseXOR(col("variant")))
    flips = explode(
        get(constant(masks_by_n_flipped, "array<array<bigint>>"), n_flipped)
    )
    variant = col("variant").bitwiseXOR(col("flips"))
    prefix = variant.bitwiseAND(_prefix_mask(length))
    exploded_df = rows.select("fingerprint", "variant", flips.alias("flips"))
    return exploded_df.select(
        "fingerprint", variant.alias("variant"), prefix.alias("stem")
    )


def _link_to_hubs(rows: DataFrame, length: int, max_distance: int) -> DataFrame:
    """Link each fingerprint to the hubs of its variants.

    A variant's hub is the smallest fingerprint within the inner radius of it. By the triangle
    inequality, the hub is within ``max_distance`` of every fingerprint that emits the variant.
    """
    inner_radius = max_distance // 2
    mask = _prefix_mask(length)
    outer_radius = max_distance - inner_radius
    suffix_masks = [
        _bit_flip_masks(length, BITS, max_flips)
        for max_flips in range(outer_radius + 1)
    ]

    def find_edges(batch: pa.RecordBatch) -> Columns:
        fingerprints = batch["fingerprint"].to_numpy()
        centres = fingerprints & ~mask | batch["stem"].to_numpy()
        n_flipped = np.bitwise_count((fingerprints ^ centres).view(np.uint64))

        def iter_variants(radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            """Yield variants and their source fingerprints in bounded chunks."""
            for n_remaining, flips in enumerate(suffix_masks[: radius + 1]):
                indices = np.flatnonzero(n_flipped == radius - n_remaining)
                for chunk in slices(
                    np.full(len(indices), len(flips)), VARIANTS_PER_STEP
                ):
                    variants = (centres[indices[chunk], None] ^ flips).ravel()
                    yield variants, np.repeat(fingerprints[indices[chunk]], len(flips))

        variants, sources = map(np.concatenate, zip(*iter_variants(inner_radius)))
        hubs = pd.Series(sources).groupby(variants, sort=False).min()
        edge_chunks = []
        for variants, sources in iter_variants(outer_radius):
            hub_indices = hubs.index.get_indexer(variants)
            edge_chunks.append(
                np.stack(
                    [
                        hubs.to_numpy()[hub_indices[hub_indices >= 0]],
                        sources[hub_indices >= 0],
                    ]
                )
            )
        edges = np.concatenate(edge_chunks, axis=1)
        src, dst = np.sort(edges[:, edges[0] != edges[1]], axis=0)
        distinct_edges = pd.DataFrame({"one": src, "other": dst}).drop_duplicates()
        return {name: column.to_numpy() for name, column in distinct_edges.items()}

    prefixes = rows.select("stem", "fingerprint")
    return map_groups(prefixes, "stem", find_edges, "one bigint, other bigint")
