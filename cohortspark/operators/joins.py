"""Skew-resistant joins for tables in which one key accounts for a large share of the rows."""

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from cohortspark.functions.scalars import epoch_day, is_true
from cohortspark.operators.rows import quoted
from cohortspark.scratch import materialize

# Broadcast limit for rows of a few fixed-width columns: roughly 100 MB in memory.
MAX_BROADCAST_ROWS = 1_000_000
NARROW_ROW_BYTES = 32

# A key with more rows than this is salted into buckets of about this size.
ROWS_PER_SLICE = 10_000

# Only the most frequent keys are salted. Any other holds at most 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 50_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a size estimate, for joining to a much larger table.

    Adaptive query execution only detects that one side is small after it has started to shuffle
    the other. Measuring the size up front avoids shuffling the large side, such as note text.
    """

    rows: DataFrame
    is_small: bool
    is_empty: bool

    @classmethod
    def of(
        cls, table: DataFrame, row_bytes: Column | int = NARROW_ROW_BYTES
    ) -> "Lookup":
        """Materialize ``table`` and estimate its size. Pass ``row_bytes`` for wide or variable rows."""
        return cls.of_stored(materialize(table), row_bytes)

    @classmethod
    def of_stored(
        cls, stored_df: DataFrame, row_bytes: Column | int = NARROW_ROW_BYTES
    ) -> "Lookup":
        """Estimate the size of an already materialized table without copying it."""
        row_size = greatest(lit(row_bytes), lit(NARROW_ROW_BYTES))
        n_bytes = stored_df.agg(F.sum(row_size)).first()[0] or 0
        return cls(
            stored_df, n_bytes <= MAX_BROADCAST_ROWS * NARROW_ROW_BYTES, n_bytes == 0
        )

    @property
    def join_side(self) -> DataFrame:
        """The lookup rows, with a broadcast hint if they are within the broadcast limit."""
        return broadcast(self.rows) if self.is_small else self.rows

    def attach(self, large_df: DataFrame, key: str) -> DataFrame:
        """Left join the lookup onto ``large_df`` on ``key``, which must be their only shared column."""
        if self.is_small:
            return large_df.join(self.join_side, key, "left")
        lookup_df = self.rows.withColumnRenamed(key, "_known")
        return salted_left_join(large_df, key, lookup_df, "_known").drop("_known")

    def mark(self, large_df: DataFrame, key: str, name: str) -> DataFrame:
        """Add the boolean column ``name`` to ``large_df``: whether its ``key`` is in the lookup.

        The lookup's keys must be unique.
        """
        lookup_keys = self.join_side.select(col(key).alias("_known"))
        if self.is_small:
            joined = large_df.join(lookup_keys, col(key) == col("_known"), "left")
        else:
            joined = salted_left_join(large_df, key, lookup_keys, "_known")
        return joined.select(
            *map(quoted, large_df.columns), isnotnull("_known").alias(name)
        )

    def restrict(self, large_df: DataFrame, key: str) -> DataFrame:
        """Filter ``large_df`` to rows whose ``key`` is in the lookup. Lookup keys must be unique."""
        return self.mark(large_df, key, "_wanted").filter("_wanted").drop("_wanted")

    def within_days(
        self,
        events: DataFrame,
        event_time: str,
        anchor_time: str,
        first_day: int,
        last_day: int,
    ) -> DataFrame:
        """Apply :func:`join_within_days` with the lookup rows as anchors.

        Above the broadcast limit, the events of skewed persons are salted and their anchors are
        replicated to every salt bucket.
        """
        day_range = (first_day, last_day)
        if self.is_small:
            return join_within_days(
                events, event_time, self.join_side, anchor_time, *day_range
            )
        counts = (
            events.groupBy("person_id").count().filter(col("count") > ROWS_PER_SLICE)
        )
        top_counts = counts.orderBy(desc("count"), "person_id").limit(MAX_HOT_KEYS)
        n_salts = ceil(col("count") / ROWS_PER_SLICE).alias("_slice")
        hot_keys = broadcast(materialize(top_counts.select("person_id", n_salts)))
        salted_events, replicated_anchors = (
            df.join(hot_keys, "person_id", "left").withColumn("_slice", salt)
            for df, salt in [
                (events, assign_salt("_slice", _deterministic_salt(events))),
                (self.rows, explode_salts("_slice")),
            ]
        )
        keys = ["person_id", "_slice"]
        return join_within_days(
            salted_events, event_time, replicated_anchors, anchor_time, *day_range, keys
        ).drop("_slice")


def hot_key_salt_counts(
    df: DataFrame, key: str, rows_per_salt: int, name: str
) -> Lookup:
    """Return the keys with more than ``rows_per_salt`` rows, with their salt count as ``name``."""
    salt_counts = df.groupBy(key).agg(ceil(count("*") / rows_per_salt).alias(name))
    return Lookup.of(salt_counts.filter(col(name) > 1))


def assign_salt(salt_count_col: str, *hash_cols: Column | str) -> Column:
    """Hash a row into one of ``salt_count_col`` salt buckets. A null count means one bucket."""
    return pmod(xxhash64(*hash_cols), coalesce(salt_count_col, lit(1)))


def explode_salts(salt_count_col: str) -> Column:
    """Return a generator that replicates a row for every salt :func:`assign_salt` can produce."""
    return explode(sequence(lit(0), coalesce(salt_count_col, lit(1)) - 1))


def with_exists_flag(df: DataFrame, other: DataFrame, key: str, name: str) -> DataFrame:
    """Add the boolean column ``name``: whether the row's key exists in ``other``.

    The key should be unique in ``df``. If it may be skewed, use :meth:`Lookup.mark`.
    """
    flagged_keys = other.select(key).distinct().withColumn(name, lit(True))
    return df.join(flagged_keys, key, "left").select(
        *df.columns, is_true(col(name)).alias(name)
    )


def null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join two aggregated tables on their grouping keys, treating null keys as equal."""
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    conditions = [col(key).eqNullSafe(col(f"_right_{key}")) for key in keys]
    joined = left.join(renamed, functools.reduce(operator.and_, conditions), "left")
    return joined.drop(*[f"_right_{key}" for key in keys])


def join_within_days(
    events: DataFrame,
    event_time: str,
    anchors: DataFrame,
    anchor_time: str,
    first_day: int,
    last_day: int,
    keys: Sequence[str] = ("person_id",),
) -> DataFrame:
    """Range join each person's anchors to their events ``first_day`` to ``last_day`` days later.

    Adds ``days_after``, in calendar days. The join key includes a date bin as wide as the window,
    so a skewed person's records are spread over many tasks and each event is compared only with
    nearby anchors. Both sides may be streaming DataFrames.
    """
    bin_width = last_day - first_day + 1
    event_day = epoch_day(col(event_time))
    anchor_day = epoch_day(col(anchor_time))
    anchor_bins = [
        floor((anchor_day + offset) / bin_width) for offset in (first_day, last_day)
    ]
    binned_anchors = anchors.filter(isnotnull(anchor_time)).withColumn(
        "_stretch", explode(array_distinct(array(*anchor_bins)))
    )
    return (
        events.filter(isnotnull(event_time))
        .withColumn("_stretch", floor(event_day / bin_width))
        .join(binned_anchors, [*keys, "_stretch"])
        .withColumn("days_after", event_day - anchor_day)
        .filter(col("days_after").between(first_day, last_day))
        .drop("_stretch")
    )


def salted_left_join(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Left equi-join two tables with no shared column names, salting hot keys on either side.

    When a key is hot on one side, its rows there are split across salt buckets and its rows on the
    other side are replicated to every bucket. All other rows are joined as usual.
    """
    right = right.filter(isnotnull(right_key))
    hot_keys = broadcast(_find_hot_keys(left.select(left_key), right.select(right_key)))

    def add_salt_columns(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        n_salts, n_replicas = (
            coalesce(f"_{side}_slices", lit(1)) for side in (own, other)
        )
        return df.join(hot_keys, col(key).eqNullSafe(col("_key")), "left").select(
            *map(quoted, df.columns),
            (n_replicas > 1).alias(f"_{own}_copied"),
            pmod(_deterministic_salt(df), n_salts).alias(f"_{own}_slice"),
            explode(sequence(lit(0), n_replicas - 1)).alias(f"_{own}_copy"),
        )

    joined = add_salt_columns(left, left_key, "left", "right").join(
        add_salt_columns(right, right_key, "right", "left"),
        (col(left_key) == col(right_key))
        & (col("_left_slice") == col("_right_copy"))
        & (col("_left_copy") == col("_right_slice")),
        "left",
    )
    # A replicated left row always matches in some bucket, so drop its unmatched replicas.
    matched_or_unreplicated = isnotnull(right_key) | ~col("_left_copied")
    return joined.filter(matched_or_unreplicated).select(
        *map(quoted, left.columns + right.columns)
    )


def _deterministic_salt(df: DataFrame) -> Column:
    """Hash each row with its partition id, which spreads out identical rows.

    Unlike a random salt, the result is the same when a task is retried.
    """
    hashable_cols = [
        quoted(name) for name, data_type in df.dtypes if "map<" not in data_type
    ]
    return xxhash64(spark_partition_id(), *hashable_cols)


def _find_hot_keys(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Return up to MAX_HOT_KEYS hot keys, with the number of salts each needs on either side."""
    on_left = col("on_left")
    keys = left_keys.withColumn("on_left", lit(True)).union(
        right_keys.withColumn("on_left", lit(False))
    )

    def count_salts(on_side: Column) -> Column:
        return greatest(ceil(count_if(on_side) / ROWS_PER_SLICE), lit(1))

    total_salts = col("_left_slices") + col("_right_slices")
    return (
        keys.toDF("_key", "on_left")
        .groupBy("_key")
        .agg(
            count_salts(on_left).alias("_left_slices"),
            count_salts(~on_left).alias("_right_slices"),
        )
        .filter(total_salts > 2)
        .orderBy(total_salts.desc(), "_key")
        .limit(MAX_HOT_KEYS)
    )


def with_group_aggregates(
    df: DataFrame, key: str, row_id: str, *aggregates: Column
) -> DataFrame:
    """Add aggregates over the rows that share the non-null ``key``. ``df`` is read twice.

    A window function would send a whole group to one task. Instead, rows are salted by ``row_id``
    and each group's aggregates are replicated to the salt buckets that contain its rows.
    """
    n_salts = df.sparkSession.sparkContext.defaultParallelism
    salted = df.withColumn("_slice", pmod(xxhash64(row_id), lit(n_salts)))
    replicated_aggregates = (
        salted.groupBy(key)
        .agg(collect_set("_slice").alias("_slice"), *aggregates)
        .withColumn("_slice", explode("_slice"))
    )
    return salted.join(replicated_aggregates, [key, "_slice"]).drop("_slice")
