"""Connected components, for resolving transitively linked identifiers."""

import itertools
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cohortspark.operators.joins import MAX_HOT_KEYS
from cohortspark.scratch import materialize, written

logger = logging.getLogger(__name__)

# Nodes above this degree are hot keys, such as a placeholder id or the root of a large component.
LINKS_PER_SLICE = 10_000


def find_component_roots(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node of its component.

    Each iteration sets a node's parent to its smallest lower neighbour. The edge to that parent is
    shortcut to the grandparent, and every other edge moves to the parents of its endpoints (after
    Liu and Tarjan, 2019). The edge count never grows and paths halve, so the number of iterations
    is logarithmic in the longest path. Every iteration is checkpointed before the next begins.
    """
    edges = written(_normalize_edges(links, col(src_col), col(dst_col)))
    for iteration in itertools.count():
        nodes = materialize(_aggregate_nodes(edges))
        # At convergence each component is a star: a node with a parent has no other edge.
        not_converged, is_skewed = nodes.agg(
            bool_or(isnotnull("parent") & (col("degree") > 1)),
            bool_or(col("degree") > LINKS_PER_SLICE),
        ).first()
        if not not_converged:
            logger.info("Components settled after %d passes", iteration)
            return edges.select(col("high").alias("node"), col("low").alias("root"))
        joined = _with_parent(
            _with_parent(edges, nodes, "high", is_skewed), nodes, "low", is_skewed
        )
        is_parent_edge = col("low") == col("high_parent")
        new_high = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
        edges = written(
            _normalize_edges(joined, new_high, coalesce("low_parent", "low"))
        )


def _normalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = (greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return edges.filter(src != dst).select(*endpoints).distinct()


def _aggregate_nodes(edges: DataFrame) -> DataFrame:
    lower_neighbour = when(col("node") == col("high"), col("low"))
    return (
        edges.withColumn("node", explode(array("high", "low")))
        .groupBy("node")
        .agg(F.min(lower_neighbour).alias("parent"), count("*").alias("degree"))
    )


def _with_parent(
    edges: DataFrame, nodes: DataFrame, endpoint: str, is_skewed: bool
) -> DataFrame:
    """Add the parent of each edge's ``endpoint``, salting hot keys to avoid join skew."""
    nodes = nodes.withColumnsRenamed({"node": endpoint, "parent": f"{endpoint}_parent"})
    parents = nodes.drop("degree").dropna()
    if not is_skewed:
        return edges.join(parents, endpoint, "left")
    high_degree = nodes.filter(col("degree") > LINKS_PER_SLICE).orderBy(
        desc("degree"), endpoint
    )
    hot_keys = broadcast(high_degree.limit(MAX_HOT_KEYS).select(endpoint, "degree"))
    n_salts = coalesce(ceil(col("degree") / LINKS_PER_SLICE), lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, endpoint, "left").select(
            *df.columns, salt.alias("slice")
        )

    salted_edges = add_salt(edges, pmod(xxhash64("high", "low"), n_salts))
    replicated_parents = add_salt(parents, explode(sequence(lit(0), n_salts - 1)))
    return salted_edges.join(replicated_parents, [endpoint, "slice"], "left").drop(
        "slice"
    )
