"""Numeric column expressions with well-defined null handling."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from criticlens.settings import SEED


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to a range, preserving nulls, which `least` and `greatest` would skip."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return when(F.abs(value) < math.inf, value)


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls with a constant default."""
    return coalesce(value, lit(default))


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return fill_null(try_divide(numerator, denominator), 0.0)


def weighted_sum(terms: Iterable[tuple[float, Column]]) -> Column:
    """Return the weighted sum of (weight, value) pairs, or null if any value is null."""
    return reduce(operator.add, (weight * value for weight, value in terms))


def seeded_hash(*keys: Column | str, seed: int = SEED) -> Column:
    """Return a deterministic, pseudo-random 64-bit hash of the keys and seed.

    Unlike `rand`, the result is unaffected by row order, partitioning and task retries.
    """
    return xxhash64(lit(seed), *keys)
