"""Exact quantiles at scale, using iterative histogram refinement.

Spark's `percentile` gathers every distinct value in one task, and a sort shuffles them all.
Here each scan builds a histogram with a fixed number of bins, and the next scan splits only the
bins that contain a target position. Each scan narrows the range by a factor of about 4,000, ties
add no cost, and only bin counts are shuffled or collected.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, log1p, signum

from criticlens.functions.numeric import finite_or_null
from criticlens.operators.shapes import unpivot_features
from criticlens.sources.tables import create_local_dataframe

_BINS_PER_LOG_UNIT = 256
_BINS_PER_SPLIT = 4096


class _Bin(NamedTuple):
    """A histogram bin covering a feature's values at sorted positions `first` through `last`."""

    feature: str
    first: int
    last: int
    low: float
    high: float

    def settles(self, position: int) -> bool:
        return self.low == self.high or position in (self.first, self.last)

    def value_at(self, position: int) -> float:
        return self.low if position == self.first else self.high


def exact_quantiles(
    df: DataFrame, features: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles for each feature that has finite values.

    `df` is scanned two to four times, so it should be materialised.
    """
    value = col("value")
    values = unpivot_features(df, features).where(finite_or_null(value).isNotNull())
    # A log scale bounds the number of bins without an extra scan for the min and max.
    log_scaled = signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT
    bins = _count_bins(values.withColumn("first", lit(0)), log_scaled)

    ranks = {
        name: [p * feature_bins[-1].last for p in probabilities]
        for name, feature_bins in bins.items()
    }
    target_bins = {
        (name, position): _find_bin(bins[name], position)
        for name in ranks
        for rank in ranks[name]
        for position in (math.floor(rank), math.ceil(rank))
    }
    while unresolved := [
        key for key, bin_ in target_bins.items() if not bin_.settles(key[1])
    ]:
        bins = _split_bins(values, {target_bins[key] for key in unresolved})
        target_bins |= {
            (name, pos): _find_bin(bins[name], pos) for name, pos in unresolved
        }

    def interpolate(name: str, rank: float) -> float:
        lower, upper = (
            target_bins[name, pos].value_at(pos) for pos in (int(rank), math.ceil(rank))
        )
        return lower + (rank - int(rank)) * (upper - lower)

    return {name: [interpolate(name, rank) for rank in ranks[name]] for name in ranks}


def _find_bin(bins: list[_Bin], position: int) -> _Bin:
    return bins[bisect_right(bins, position, key=lambda bin_: bin_.first) - 1]


def _split_bins(values: DataFrame, bins: set[_Bin]) -> dict[str, list[_Bin]]:
    schema = "feature string, first bigint, last bigint, low double, high double"
    parent_bins = create_local_dataframe(values.sparkSession, bins, schema)
    value = col("value")
    low = col("low")
    high = col("high")
    values_in_bins = values.join(broadcast(parent_bins), "feature").where(
        value.between(low, high)
    )
    return _count_bins(values_in_bins, (value - low) / (high - low) * _BINS_PER_SPLIT)


def _count_bins(values: DataFrame, bin_expr: Column) -> dict[str, list[_Bin]]:
    """Count values by the floor of `bin_expr`, within parent bins that start at position `first`."""
    counts = (
        values.groupBy("feature", "first", floor(bin_expr).alias("bin"))
        .agg(F.count("*"), F.min("value"), F.max("value"))
        .collect()
    )
    bins: dict[str, list[_Bin]] = {}
    for feature, parent_first, _, count, low, high in sorted(counts):
        feature_bins = bins.setdefault(feature, [])
        first = (
            max(parent_first, feature_bins[-1].last + 1)
            if feature_bins
            else parent_first
        )
        feature_bins.append(_Bin(feature, first, first + count - 1, low, high))
    return bins
