"""Helpers for array expressions."""

import json
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    coalesce,
    from_json,
    get,
    greatest,
    lit,
    log2,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)

_SHORT_ARRAY_LENGTH = 32


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark re-evaluates an expression referenced in a lambda for every array element, which makes
    a pass over a long text quadratic. A value bound here is read without being recomputed.
    """
    return get(transform(F.array(value), lambda bound: body(bound)), 0)


def constant(value: object, data_type: str) -> Column:
    """Convert a list or dict of any size to a single literal of ``data_type``."""
    return from_json(lit(json.dumps(value)), data_type)


def sorted_by(array: Column, key: Callable[[Column], Column]) -> Column:
    """Sort an array by ``key``, breaking ties by element value."""
    keyed = transform(
        array, lambda element: struct(key(element), element.alias("element"))
    )
    return sort_array(keyed)["element"]


def running_totals(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the prefix sums ``[0, n0, n0 + n1, ...]`` of non-negative integers.

    Pass ``combine`` to use an operator other than addition. Appending to an array copies it, so
    a fold would be quadratic. Instead, each pass combines every element with the one 1, 2, 4, ...
    positions before it (the prefix scan of Hillis and Steele, 1986).
    """

    def scan_step(totals: Column, step: Column) -> Column:
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - step), lit(0))),
        )

    return let(
        numbers,
        lambda values: aggregate(
            _binary_search_steps(values), array_prepend(values, 0), scan_step
        ),
    )


def count_leading(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the leading elements that satisfy ``predicate``, using binary search.

    The predicate must hold only for a prefix of the array. ``array`` is read many times, so bind
    it with :func:`let` first.
    """

    def advance(count: Column, step: Column) -> Column:
        return when(predicate(get(array, count + step - 1)), count + step).otherwise(
            count
        )

    return aggregate(reverse(_binary_search_steps(array)), lit(0), advance)


def _binary_search_steps(array: Column) -> Column:
    """Return the powers of two up to the array's length.

    Short arrays use a lookup table, because computing the steps costs more than the search.
    """
    powers = [1 << bit for bit in range(31)]
    steps_by_length = [
        powers[: length.bit_length()] for length in range(_SHORT_ARRAY_LENGTH)
    ]
    n_steps = log2(greatest(size(array), lit(1)) + 0.5).cast("int") + 1
    return coalesce(
        get(constant(steps_by_length, "array<array<int>>"), size(array)),
        F.slice(constant(powers, "array<int>"), 1, n_steps),
    )
