"""Feature standardisation and the bias score, a weighted sum of four standardised features."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when

from criticlens.functions.numeric import fill_null, weighted_sum
from criticlens.operators.shapes import require_columns

# Bias score components: deviation from the critic's baseline, the review's text sentiment,
# the consensus and the publisher's baseline.
BIAS_WEIGHTS = {
    "z_score_critic": 0.4,
    "sentiment_diff": 0.2,
    "consensus_diff": 0.3,
    "publisher_z_score": 0.1,
}


def _null_to_zero(feature: str) -> Column:
    return fill_null(col(feature).cast("double"), 0.0)


@dataclass(frozen=True)
class Scaler:
    """Standardises features by mean and population standard deviation, treating nulls as 0.

    Spark ML's StandardScaler uses the sample standard deviation instead.
    """

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    rows: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute the mean and standard deviation of every feature in one scan."""
        require_columns(df, features)
        # Detect constant columns by min and max, as rounding can give them a tiny nonzero stddev.
        stddev_exprs = (
            when(F.min(name) < F.max(name), stddev_pop(name)) for name in features
        )
        stats = (
            df.select(*(_null_to_zero(name).alias(name) for name in features))
            .agg(array(*map(avg, features)), array(*stddev_exprs), count("*"))
            .first()
        )
        means, stddevs = (
            tuple(value or 0.0 for value in values) for values in stats[:2]
        )
        return cls(tuple(features), means, stddevs, stats[2])

    def standardised(self) -> dict[str, Column]:
        """Return each feature's z-score, or 0 if the feature was constant during fitting."""
        return {
            name: (_null_to_zero(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        }


@dataclass(frozen=True)
class BiasScale:
    """Min-max scales the weighted sum of the standardised bias components to [1, 10]."""

    scaler: Scaler
    lowest: float = 0.0
    highest: float = 0.0

    @classmethod
    def fit(cls, reviews: DataFrame) -> "BiasScale":
        """Fit the scaler and record the minimum and maximum raw score of `reviews`."""
        unbounded = cls(Scaler.fit(reviews, list(BIAS_WEIGHTS)))
        raw_scores = reviews.select(unbounded._blend().alias("blend"))
        min_score, max_score = raw_scores.agg(F.min("blend"), F.max("blend")).first()
        return replace(unbounded, lowest=min_score or 0.0, highest=max_score or 0.0)

    def with_bias_score(self, reviews: DataFrame) -> DataFrame:
        """Add `bias_score`. Reviews beyond the fitted range score outside [1, 10]."""
        score_range = self.highest - self.lowest
        normalised = (
            (self._blend() - self.lowest) / score_range if score_range else lit(0.0)
        )
        return reviews.withColumn("bias_score", 1 + 9 * normalised)

    def _blend(self) -> Column:
        z_scores = self.scaler.standardised()
        return weighted_sum(
            (weight, z_scores[name]) for name, weight in BIAS_WEIGHTS.items()
        )
