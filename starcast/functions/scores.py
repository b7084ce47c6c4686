"""Column expressions for ratings, predictions and error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    isnan,
    lit,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from starcast.settings import MAX_STARS, MIN_STARS


def clamp_rating(
    value: Column, low: float = MIN_STARS, high: float = MAX_STARS
) -> Column:
    """Clamp ``value`` to the rating scale. Null and NaN propagate so they don't look like ratings."""
    return (
        when(value < low, low)
        .when((value > high) & ~isnan(value), high)
        .otherwise(value)
    )


def blend(first: Column, second: Column, weight: float | Column) -> Column:
    """Return ``weight * first + (1 - weight) * second``, exact when the two scores are equal."""
    return second + weight * (first - second)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the arithmetic mean of an array, or null if it is empty."""
    return try_divide(array_sum(values), size(values))


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two equal-length arrays, or null if either is null."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def squared_error(prediction: Column, label: str = "stars") -> Column:
    """Return the per-row squared error, or null if the label is null."""
    return F.pow(col(label) - prediction, 2)


def rmse(prediction: Column, label: str = "stars") -> Column:
    """Aggregate the root mean squared error over labelled rows; null if there are none."""
    return sqrt(avg(squared_error(prediction, label)))
