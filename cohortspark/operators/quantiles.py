"""Exact quantiles for groups that may be too large for a single task.

Spark's ``percentile`` holds a group's distinct values in memory. That is fine for whole-day
values, which have bounded cardinality, but not for continuous measurements.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnotnull, struct, when

from cohortspark.functions.scalars import any_of
from cohortspark.operators.running import magnitude_bucket


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a non-null ``value_col`` and one column per ``quantiles`` entry.

    Quantile q of n sorted finite values is interpolated at position q(n-1). A first pass counts
    the values in narrow buckets, and only the buckets that contain a target position are then
    sorted. ``df`` is read twice.
    """
    block = struct(
        struct(*keys).alias("group"), magnitude_bucket(col(value_col)).alias("number")
    )
    values = df.filter(isnotnull(value_col)).select(
        block.alias("block"), col(value_col).cast("double").alias("value")
    )

    def quantile_position(q: float) -> Column:
        return (col("n_group") - 1) * q

    def contains_rank(rank: Column, start_col: str, count_col: str) -> Column:
        return (col(start_col) <= rank) & (rank < col(start_col) + col(count_col))

    group_window = Window.partitionBy("block.group")
    target_blocks = (
        values.groupBy("block")
        .agg(count("*").alias("n_block"))
        .withColumns(
            {
                "n_group": F.sum("n_block").over(group_window),
                "block_rank": F.sum("n_block").over(
                    group_window.orderBy("block.number")
                )
                - col("n_block"),
            }
        )
        .filter(
            any_of(
                contains_rank(round_fn(quantile_position(q)), "block_rank", "n_block")
                for q in quantiles.values()
                for round_fn in (floor, ceil)
            )
        )
    )
    block_window = Window.partitionBy("block").orderBy("value")
    ranked = (
        values.groupBy("block", "value")
        .agg(count("*").alias("n"))
        .join(target_blocks, "block")
        .withColumn(
            "rank", col("block_rank") + F.sum("n").over(block_window) - col("n")
        )
    )

    def interpolate_quantile(q: float) -> Column:
        position = quantile_position(q)
        lower = F.max(when(contains_rank(floor(position), "rank", "n"), col("value")))
        upper = F.max(when(contains_rank(ceil(position), "rank", "n"), col("value")))
        return lower + (upper - lower) * (position - floor(position))

    return (
        ranked.groupBy(col("block.group").alias("group"), "n_group")
        .agg(*[interpolate_quantile(q).alias(name) for name, q in quantiles.items()])
        .select("group.*", *quantiles)
    )
