"""Per-group minimum covariance determinant (MCD) estimation (Rousseeuw and Van Driessen, 1999).

A group's estimate is the mean and covariance of its most concentrated subset of rows, which makes
it robust to outliers. It is computed with concentration steps (C-steps): calculate each row's
distance from the current estimate, then refit on the nearest rows. Each step is one aggregation
with map-side partial sums, and matrices are factorised using column expressions. Neither a large
group nor a large number of groups is ever collected on a single node.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    log,
    log1p,
    min_by,
    sqrt,
    struct,
    transform,
)

from criticlens.llm.expressions import let
from criticlens.operators.joins import join_dimension
from criticlens.sources.files import materialise

# Distances are ranked in log-scale bins; rows in the cutoff bin get a fractional weight.
_BINS_PER_LOG_UNIT = 64
_REWEIGHTING_QUANTILE = 0.975


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the Wilson-Hilferty approximation of a chi-squared quantile."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _consistency_factor(fraction: float, n_features: int) -> float:
    """Return the correction for a covariance fitted on the central `fraction` of a normal sample."""
    variance = 2 / (9 * (n_features + 2))
    cube_root = (chi_squared_quantile(fraction, n_features) / (n_features + 2)) ** (
        1 / 3
    )
    return fraction / NormalDist(1 - variance, math.sqrt(variance)).cdf(cube_root)


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for (group, point) rows, where `point` is an array of `width` finite numbers.

    `support` is the fraction of each group used for its estimate. `ridge` is added to the diagonal
    to keep the matrix invertible with constant features, duplicate rows or tiny groups. A group has
    converged when a step lowers its log determinant by less than `tolerance`.
    """

    width: int
    support: float = 0.6
    ridge: float = 1.0
    tolerance: float = 0.01

    def fit(self, points: DataFrame) -> DataFrame:
        """Return one row per group with its `estimate`. The points are scanned once per step."""
        estimates = materialise(self._starts(points))
        while not estimates.where("moving").isEmpty():
            estimates = materialise(self._concentrated(points, estimates))
        sort_key = struct("estimate.log_determinant", "start")
        best = estimates.groupBy("group").agg(
            min_by("estimate", sort_key).alias("estimate")
        )
        return materialise(self._reweighted(points, best))

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of a row's `point` from its `estimate`."""
        terms = (
            " + ".join(
                f"estimate.whitening[{i}][{j}] * (point[{j}] - estimate.centre[{j}])"
                for j in range(i + 1)
            )
            for i in range(self.width)
        )
        return expr(" + ".join(f"pow({term}, 2)" for term in terms))

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates per group: one empirical, one spherical around the medians."""
        # Rounding bounds the number of distinct values that the median aggregate has to buffer.
        medians = [f"median(round(point[{i}], 1))" for i in range(self.width)]
        moments = self._moments(points, expr(f"{_array(medians)} AS medians"))
        zero_cov = transform(
            "spread", lambda row: transform(row, lambda value: value * 0)
        )
        initial_moments = array(
            struct(lit("all rows").alias("start"), "centre", "spread"),
            struct(
                lit("medians").alias("start"),
                col("medians").alias("centre"),
                zero_cov.alias("spread"),
            ),
        )
        estimates = self._factored(
            moments.select("group", inline(initial_moments)), 1.0
        )
        initial_estimate = col("estimate").withField("log_determinant", lit(math.inf))
        return estimates.select(
            "group",
            "start",
            initial_estimate.alias("estimate"),
            lit(True).alias("moving"),
        )

    def _concentrated(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step on the estimates that have not converged."""
        keys = ["group", "start", "before"]
        binned = join_dimension(
            points, estimates.where("moving"), "group", how="inner"
        ).select(
            "group",
            "start",
            "point",
            col("estimate.log_determinant").alias("before"),
            floor(log1p(self.squared_distance()) * _BINS_PER_LOG_UNIT).alias("bin"),
        )
        products = self._products()
        sums = (expr(f"sum({product}) AS {name}") for name, product in products.items())
        bins = binned.groupBy(*keys, "bin").agg(count("*").alias("n"), *sums)
        window = Window.partitionBy(*keys)
        n_closer = F.sum("n").over(window.orderBy("bin")) - col("n")
        n_support = ceil(F.sum("n").over(window) * self.support)
        weighted = bins.withColumn(
            "part", least((n_support - n_closer) / col("n"), lit(1.0))
        )
        means = {name: f"sum(part * {name}) / sum(part * n)" for name in products}
        moments = (
            weighted.where("part > 0")
            .groupBy(*keys)
            .agg(*self._centre_and_spread(means))
        )
        updated = self._factored(moments, _consistency_factor(self.support, self.width))
        is_improving = col("before") - col("estimate.log_determinant") > self.tolerance
        updated = updated.select(
            "group", "start", "estimate", is_improving.alias("moving")
        )
        return updated.unionByName(estimates.where("NOT moving"))

    def _reweighted(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Refit on all inliers to improve statistical efficiency."""
        threshold = chi_squared_quantile(_REWEIGHTING_QUANTILE, self.width)
        inliers = join_dimension(points, estimates, "group").where(
            self.squared_distance() <= threshold
        )
        moments = self._moments(inliers)
        correction = _consistency_factor(_REWEIGHTING_QUANTILE, self.width)
        return self._factored(moments, correction).select("group", "estimate")

    def _products(self) -> dict[str, str]:
        """Return the SQL for each coordinate and pairwise product, keyed by its aggregate alias."""
        dims = range(self.width)
        return {f"x{i}": f"point[{i}]" for i in dims} | {
            f"x{i}_{j}": f"point[{i}] * point[{j}]" for i in dims for j in range(i + 1)
        }

    def _moments(self, points: DataFrame, *extra_aggs: Column) -> DataFrame:
        means = {name: f"avg({x})" for name, x in self._products().items()}
        return points.groupBy("group").agg(*self._centre_and_spread(means), *extra_aggs)

    def _centre_and_spread(self, means: dict[str, str]) -> list[Column]:
        """Return the mean vector and the lower triangle of the covariance matrix."""
        centre = [f"({means[f'x{i}']})" for i in range(self.width)]
        cov = [
            _array(
                f"{means[f'x{i}_{j}']} - {centre[i]} * {centre[j]}"
                for j in range(i + 1)
            )
            for i in range(self.width)
        ]
        return [expr(_array(centre)).alias("centre"), expr(_array(cov)).alias("spread")]

    def _factored(self, moments: DataFrame, correction: float) -> DataFrame:
        """Add `estimate`: the centre, the inverse Cholesky factor and the log determinant.

        The factor is built row by row, with each row computed from the previous ones.
        """

        def append_row(factor: Column, cov_row: Column) -> Column:
            def compute_row(loadings: Column) -> Column:
                variance = element_at(cov_row, -1) * correction + self.ridge
                weights = transform(
                    factor, lambda _, i: -_dot(_column(factor, i), loadings)
                )
                return let(
                    sqrt(variance - _dot(loadings, loadings)),
                    lambda diag: transform(
                        array_append(weights, 1.0), lambda w: w / diag
                    ),
                )

            loadings = transform(factor, lambda row: _dot(row, cov_row) * correction)
            return array_append(factor, let(loadings, compute_row))

        def build_estimate(factor: Column) -> Column:
            log_terms = transform(factor, lambda row: -2 * log(element_at(row, -1)))
            return struct(
                "centre",
                factor.alias("whitening"),
                _sum(log_terms).alias("log_determinant"),
            )

        empty_factor = array().cast("array<array<double>>")
        return moments.withColumn(
            "estimate", aggregate("spread", empty_factor, append_row, build_estimate)
        )


def _array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _dot(left: Column, right: Column) -> Column:
    return _sum(transform(left, lambda value, i: value * right[i]))


def _column(lower_triangle: Column, index: Column) -> Column:
    return transform(lower_triangle, lambda row: coalesce(get(row, index), lit(0.0)))
