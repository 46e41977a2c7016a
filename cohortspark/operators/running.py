"""Running sums, products and maxima over ordered groups of any size.

A window partitioned by group would process each group in a single task. Instead, each group is
split into blocks along its sort order and the blocks are scanned independently. Only the block
totals, one row per block, are shuffled to a single task to compute each block's starting offset.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    greatest,
    hour,
    lead,
    lit,
    log2,
    product,
    struct,
    when,
)

from cohortspark.functions.scalars import epoch_day

MAX_UNSPLIT_ROWS = 10_000
MAX_SKEWED_KEYS = 10_000

_BUCKETS_PER_DOUBLING = 256


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value`` that skips nulls and is null until the first non-null."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    include_row: bool


def running_sum(value: Column, include_row: bool = True) -> RunningAggregate:
    """Define a running sum, including the current row if ``include_row`` is true."""
    return RunningAggregate(value, F.sum, operator.add, include_row)


def running_product(value: Column, include_row: bool = True) -> RunningAggregate:
    """Define a running product, including the current row if ``include_row`` is true."""
    return RunningAggregate(value, product, operator.mul, include_row)


def running_max(value: Column, include_row: bool = True) -> RunningAggregate:
    """Define a running maximum, including the current row if ``include_row`` is true."""
    return RunningAggregate(value, F.max, greatest, include_row)


def find_skewed_keys(df: DataFrame, key: str) -> list:
    """Return the keys with too many rows for one task, up to the ``MAX_SKEWED_KEYS`` most frequent.

    Any key omitted by this limit accounts for less than ``1 / MAX_SKEWED_KEYS`` of the table.
    """
    key_counts = df.groupBy(key).count().filter(col("count") > MAX_UNSPLIT_ROWS)
    return [
        value
        for value, _ in key_counts.orderBy(desc("count"), key).take(MAX_SKEWED_KEYS)
    ]


def hour_bucket(timestamp: Column) -> Column:
    """Return an hourly bucket number, for splitting time-ordered rows into blocks."""
    return epoch_day(timestamp) * 24 + hour(timestamp)


def magnitude_bucket(number: Column) -> Column:
    """Return a log-scale bucket number, for splitting rows ordered by a finite number into blocks.

    Each bucket spans 0.3% of its value, so the unit and range need not be known in advance.
    There are at most about a million buckets.
    """
    min_exponent = -1075
    bucket = floor((log2(F.abs(number)) - min_exponent) * _BUCKETS_PER_DOUBLING)
    return when(number > 0, bucket).when(number < 0, -bucket).otherwise(0)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column | None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates``, partitioned by ``keys`` and sorted by ``order_by``.

    The sort order must have no ties, and ``block`` must be non-decreasing along it. ``block`` may
    be null throughout a group that is known to be small, or None if all groups are small. With
    blocks, ``df`` is read twice.
    """
    if block is None:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: _scan(agg, group_window) for name, agg in aggregates.items()}
        )

    # Packing the keys into a struct makes the join null-safe and lets it reuse the window's shuffle.
    block_window = Window.partitionBy("_block").orderBy(*order_by)
    partials = df.withColumn(
        "_block", struct(*keys, block.alias("_number"))
    ).withColumns(
        {
            "_is_last": lead(lit(False), 1, True).over(block_window),
            **{f"_value_{name}": agg.value for name, agg in aggregates.items()},
            **{name: _scan(agg, block_window) for name, agg in aggregates.items()},
        }
    )

    def block_total(name: str) -> Column:
        if aggregates[name].include_row:
            return col(name)
        return _merge_partials(aggregates[name], col(name), col(f"_value_{name}"))

    preceding_blocks = (
        Window.partitionBy(*[f"_block.{key}" for key in keys])
        .orderBy("_block._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = partials.filter("_is_last AND _block._number IS NOT NULL").select(
        "_block",
        *[
            agg.aggregate(block_total(name))
            .over(preceding_blocks)
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ],
    )
    return partials.join(block_offsets, "_block", "left").select(
        *df.columns,
        *[
            _merge_partials(agg, col(f"_carried_{name}"), col(name)).alias(name)
            for name, agg in aggregates.items()
        ],
    )


def _scan(total: RunningAggregate, window: WindowSpec) -> Column:
    frame_end = Window.currentRow if total.include_row else -1
    window_frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return total.aggregate(total.value).over(window_frame)


def _merge_partials(total: RunningAggregate, left: Column, right: Column) -> Column:
    return coalesce(total.combine(left, right), left, right)
