"""Array expressions that run in linear time even when nested in lambdas."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def slice_array(items: Column, start: Column, end: Column) -> Column:
    """Return zero-based ``items[start:end]``. In a lambda, ``slice`` copies all items each time."""
    indices = when(start < end, sequence(start, end - 1)).otherwise(array())
    return transform(indices, lambda i: items[i])


def split_array(
    items: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into segments wherever ``is_boundary`` is true for two adjacent elements."""

    def build_segments(arr: Column) -> Column:
        indices = transform(arr, lambda _, i: i)
        starts = F.filter(
            indices,
            lambda i: when(i > 0, is_boundary(arr[i - 1], arr[i])).otherwise(True),
        )
        ends = array_append(array_remove(starts, 0), size(arr))
        segments = zip_with(
            starts, ends, lambda start, end: slice_array(arr, start, end)
        )
        return F.filter(segments, lambda segment: size(segment) > 0)

    return bind_once(items, build_segments)


def total(numbers: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
