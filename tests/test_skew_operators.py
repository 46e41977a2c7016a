"""Verify that skew-handling operators match their unpartitioned equivalents."""

import itertools
import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from cohortspark.operators import joins
from cohortspark.operators.components import find_component_roots
from cohortspark.operators.joins import (
    Lookup,
    join_within_days,
    salted_left_join,
    with_group_aggregates,
)
from cohortspark.operators.quantiles import exact_quantiles
from cohortspark.operators.rows import create_literal_df
from cohortspark.operators.running import (
    magnitude_bucket,
    running_max,
    running_product,
    running_sum,
    with_running_aggregates,
)
from tests.support import assert_rows_equal, collect_sorted_rows, settings


@pytest.mark.parametrize("split", [True, False])
def test_running_aggregates(spark, split):
    rng = random.Random(3)
    clustered = [rng.gauss(9, 0.1) for _ in range(400)]
    positions = sorted([-1e300, -3.0, 0.0, 5e-324, 1e300, *clustered])
    groups = {
        key: [rng.choice([None, 0.5, 1.0, 2.0]) for _ in positions]
        for key in ("a", None)
    }
    rows = [
        (key, *pair)
        for key, values in groups.items()
        for pair in zip(positions, values)
    ]
    value_col = col("value")
    result_df = with_running_aggregates(
        create_literal_df(spark, rows, "key string, position double, value double"),
        ["key"],
        ["position"],
        magnitude_bucket(col("position")) if split else None,
        total=running_sum(value_col),
        product=running_product(value_col, include_row=False),
        highest=running_max(value_col, include_row=False),
    )
    expected = []
    for key, values in groups.items():
        for i, position in enumerate(positions):
            preceding, inclusive = (
                list(filter(None, values[:end])) for end in (i, i + 1)
            )
            aggregates = (
                sum(inclusive) or None,
                math.prod(preceding) if preceding else None,
            )
            expected.append(
                (key, position, values[i], *aggregates, max(preceding, default=None))
            )
    assert_rows_equal(collect_sorted_rows(result_df), expected)


def test_exact_quantiles(spark):
    rng = random.Random(5)
    groups = {
        "wide": [rng.gauss(0, 100) for _ in range(2001)],
        "narrow": [rng.gauss(50, 0.01) for _ in range(500)],
        "tied": [0.0] * 40 + [1.0] * 40,
        None: [-7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_literal_df(
        spark, [*rows, ("no values", None)], "key string, value double"
    )
    probabilities = {
        "lowest": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p99": 0.99,
        "highest": 1.0,
    }
    expected = [
        (key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_rows_equal(
        collect_sorted_rows(exact_quantiles(df, ["key"], "value", probabilities)),
        expected,
    )


@pytest.mark.parametrize("max_hot_keys", [2, 100])
def test_salted_join_matches_unsalted_left_join(spark, monkeypatch, max_hot_keys):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    left_keys = (
        ["left"] * 300
        + ["both"] * 50
        + [None] * 200
        + ["right", "alone"]
        + ["lost"] * 99
    )
    right_keys = ["right"] * 300 + ["both"] * 50 + [None] * 200 + ["left", "unused"]
    left_df = create_literal_df(
        spark, zip(left_keys, itertools.cycle(range(40))), "a string, x int"
    )
    right_df = create_literal_df(
        spark, zip(right_keys, itertools.cycle(range(2))), "b string, y int"
    )
    expected_df = left_df.join(right_df, col("a") == col("b"), "left")
    assert collect_sorted_rows(
        salted_left_join(left_df, "a", right_df, "b")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("hot_key", ["0", "CAST(NULL AS BIGINT)"])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_key):
    left_df = spark.range(300_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) AS a"
    )
    right_df = spark.range(300_000).toDF("b")
    shuffle_join_conf = {"autoBroadcastJoinThreshold": -1, "adaptive.enabled": False}
    with settings(spark, {**shuffle_join_conf, "shuffle.partitions": 64}):
        partition_sizes_df = (
            salted_left_join(left_df, "a", right_df, "b")
            .groupBy(spark_partition_id())
            .count()
        )
        assert (
            max(row_count for _, row_count in partition_sizes_df.collect())
            < 300_000 / 8
        )


@pytest.mark.parametrize("limit", [100, 1])
def test_lookup_broadcasts_only_within_row_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    lookup = Lookup.of(create_literal_df(spark, [(1,), (3,)], "key int"))
    large_df = create_literal_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    assert lookup.is_small == (limit == 100)
    assert collect_sorted_rows(lookup.mark(large_df, "key", "known")) == [
        (None, False),
        (1, True),
        (1, True),
        (2, False),
    ]


@pytest.mark.parametrize(("first", "last"), [(0, 30), (-7, 30), (-180, 0), (0, 0)])
def test_join_within_days(spark, first, last):
    days = [date(1970, 1, 1) + timedelta(n) for n in range(-250, 250)]
    events_df = create_literal_df(
        spark, [(1, day) for day in [*days, None]], "person_id int, seen date"
    )
    anchor_rows = [(1, day) for day in days[::61]] + [(1, None), (2, days[0])]
    anchors_df = create_literal_df(spark, anchor_rows, "person_id int, anchor date")
    expected = [
        (event_date, anchor_date, (event_date - anchor_date).days)
        for event_date, anchor_date in itertools.product(days, days[::61])
        if first <= (event_date - anchor_date).days <= last
    ]
    result_df = join_within_days(events_df, "seen", anchors_df, "anchor", first, last)
    assert collect_sorted_rows(result_df, "seen", "anchor", "days_after") == expected


def test_group_aggregates(spark):
    df = spark.range(100).selectExpr("id", "least(id, 3) AS key")
    result_df = with_group_aggregates(df, "key", "id", count("*").alias("size"))
    assert collect_sorted_rows(result_df, "id", "size") == [
        (n, 1 if n < 3 else 97) for n in range(100)
    ]


@pytest.mark.parametrize("links_per_slice", [20, 10_000])
def test_connected_components_of_long_chains_stars_and_cycles(
    spark, monkeypatch, links_per_slice
):
    monkeypatch.setattr(
        "cohortspark.operators.components.LINKS_PER_SLICE", links_per_slice
    )
    shuffled_nodes = random.Random(2).sample(range(1000, 1400), 400)
    components = [
        list(itertools.pairwise(range(600))),
        list(itertools.pairwise(shuffled_nodes)),
        [(2999, leaf) for leaf in range(2000, 2500)],
        [(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000)],
    ]
    edges = [*itertools.chain(*components), (4000, 4000), (4001, None)]
    expected = []
    for component in components:
        root, *other_nodes = sorted(set(itertools.chain(*component)))
        expected += [(node, root) for node in other_nodes]
    roots_df = find_component_roots(
        create_literal_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert collect_sorted_rows(roots_df) == expected
