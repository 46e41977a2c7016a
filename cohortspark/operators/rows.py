"""Generic DataFrame helpers for exploding, deduplicating and grouping rows."""

import functools
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small JVM-backed DataFrame that can be read without starting a Python worker."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that it is parsed as a single identifier."""
    return f"`{name.replace('`', '``')}`"


def prefix_conflicting_columns(
    df: DataFrame, reserved_names: Iterable[str], prefix: str
) -> DataFrame:
    """Add ``prefix`` to the columns whose names are in ``reserved_names``, ignoring case."""
    reserved_lower = {name.lower() for name in reserved_names}
    new_names = [
        prefix + name if name.lower() in reserved_lower else name for name in df.columns
    ]
    return df.toDF(*new_names)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def repartition_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that may have too few input splits to use every core.

    Text compresses well and is costly to analyse, so a few small files can hold a lot of work,
    and a split without the start of a row group is empty. A large table is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < 2 * parallelism
        else df
    )


def explode_structs(
    df: DataFrame, structs: Column, index_col: str | None = None
) -> DataFrame:
    """Explode ``structs`` into rows, with fields as columns and the position as ``index_col``.

    A plain explode would make Catalyst add a non-empty filter and push it down to the scan,
    where the whole array would be recomputed. An outer explode avoids this.
    """
    position_col = index_col or "_position"
    return (
        df.withColumn("_records", structs)
        .selectExpr("*", f"posexplode_outer(_records) AS ({position_col}, _record)")
        .where(f"{position_col} IS NOT NULL")
        .select("*", "_record.*")
        .drop("_records", "_record", "_position")
    )


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which
    multiplies the cost of chained text expressions. It cannot push the filter past a generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields))))


def min_row_per_key(df: DataFrame, keys: Sequence[str], sort_key: Column) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``sort_key``.

    Uses an aggregate instead of a window: partial aggregation keeps one row per key in each task
    before the shuffle, so a skewed key costs no more than any other.
    """
    return _select_row_per_key(df, keys, min_by(_non_key_struct(df, keys), sort_key))


def max_row_per_key(df: DataFrame, keys: Sequence[str], sort_key: Column) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``sort_key``."""
    return _select_row_per_key(df, keys, max_by(_non_key_struct(df, keys), sort_key))


def nulls_last(column: str) -> Column:
    """Return a sort key that orders by ``column`` with nulls last."""
    return struct(isnull(column).alias("missing"), col(column).alias("value"))


def group_with_grand_total(df: DataFrame, key: str) -> GroupedData:
    """Group by ``key`` and add a grand total group with ``is_total`` true and a null key.

    Unlike a rollup, this also produces a total for empty input, because the total group contains
    one extra row of nulls. Aggregates must therefore count a column and not ``*``.
    """
    placeholder_row = df.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("is_total")
    )
    duplicated = df.withColumn("is_total", explode(lit([False, True])))
    keyed = duplicated.withColumn(key, when(~col("is_total"), col(key)))
    return keyed.unionByName(placeholder_row, allowMissingColumns=True).groupBy(
        "is_total", key
    )


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, computed in a single pass, even for empty input."""
    return df.agg(array(*agg_structs).alias("lines")).select(inline("lines"))


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*[quoted(name) for name in df.columns if name not in keys])


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(row_agg.alias("_row")).select(*keys, "_row.*")
