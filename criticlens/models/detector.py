"""Review anomaly detection using an isolation forest over behavioural and text features.

The model is unsupervised. A flag means a review is among the most anomalous, not that it is fake,
and the fraction of flagged training rows is configured rather than estimated from the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat

from criticlens.errors import NotFittedError
from criticlens.functions.numeric import clip
from criticlens.models.forest import IsolationForest
from criticlens.models.scaling import BiasScale, Scaler
from criticlens.models.text_channels import LatentSpace, TextChannel
from criticlens.operators.quantiles import exact_quantiles
from criticlens.operators.shapes import require_columns
from criticlens.sources.files import materialise

BEHAVIOURAL_FEATURES = (
    "reviewer_reviews_last_7d",
    "reviewer_burst_ratio_7d",
    "positive_ratio",
    "critic_std_score_10",
    "days_since_release",
    "word_count",
    "score_residual",
    "z_score_critic",
    "sentiment_diff",
    "consensus_diff",
    "publisher_z_score",
    "bias_score",
)
SCORE_COLUMNS = ("anomaly_score", "is_fake_review", "fraud_probability")


@dataclass(frozen=True, eq=False)
class Detector:
    """Anomaly detector holding the state needed to score new rows consistently with training.

    Attributes:
        features: Behavioural feature columns. Nulls are treated as 0, and each is standardised.
        text_channel: Produces text embeddings, appended unscaled. Reused if already fitted.
        contamination: Fraction of training rows to flag.
        lowest, threshold, highest: Minimum, `contamination` quantile and maximum of the training
            normality scores.
    """

    features: tuple[str, ...] = BEHAVIOURAL_FEATURES
    text_channel: TextChannel = LatentSpace()
    forest: IsolationForest = IsolationForest()
    contamination: float = 0.05
    scaler: Scaler | None = None
    lowest: float = 0.0
    threshold: float = 0.0
    highest: float = 0.0

    @property
    def input_names(self) -> list[str]:
        """The names of the forest's input features, in order."""
        return [
            *self.features,
            *(f"text_emb_{n}" for n in range(self.text_channel.dimensions)),
        ]

    def fit(
        self, df: DataFrame, key: str, keep: Sequence[str] = ()
    ) -> tuple["Detector", DataFrame]:
        """Fit on a materialised DataFrame with a unique key.

        Returns the fitted detector and a DataFrame of the key, `keep` columns and training scores.
        """
        scaler = Scaler.fit(df, self.features)
        channel = self.text_channel
        if channel.axes is None:
            channel = channel.fit(df)
        prepared = replace(self, scaler=scaler, text_channel=channel)
        trained = replace(
            prepared, forest=self.forest.fit(df, key, prepared._point(), scaler.rows)
        )
        scored = materialise(
            df.select(key, *keep, trained._normality().alias("normality"))
        )
        quantiles = exact_quantiles(
            scored, ["normality"], [0.0, self.contamination, 1.0]
        )
        lowest, threshold, highest = quantiles.get("normality", (0.0, 0.0, 0.0))
        fitted = replace(trained, lowest=lowest, threshold=threshold, highest=highest)
        return fitted, fitted._with_scores(scored)

    def score(self, df: DataFrame) -> DataFrame:
        """Add score columns to a batch or streaming DataFrame. Rows are scored independently."""
        require_columns(df, self.features)
        return self._with_scores(df.withColumn("normality", self._normality()))

    def inputs(self, df: DataFrame, *keep: str) -> DataFrame:
        """Return the `keep` columns plus one column for each of the forest's input features."""
        vectors = df.select(*keep, self._point().alias("point"))
        feature_cols = (
            col("point")[i].alias(name) for i, name in enumerate(self.input_names)
        )
        return vectors.select(*keep, *feature_cols)

    def _behaviour(self) -> list[Column]:
        if self.scaler is None:
            raise NotFittedError("The detector has not been fitted.")
        return list(self.scaler.standardised().values())

    def _point(self) -> Column:
        return concat(array(*self._behaviour()), self.text_channel.project())

    def _normality(self) -> Column:
        """Embed and score texts in a single UDF call, so each task needs only one Python worker."""
        feature_cols = self._behaviour()
        projection = self.text_channel.projection()

        def assemble_features(texts: pa.Array, *features: pa.Array) -> np.ndarray:
            columns = (feature.to_numpy(zero_copy_only=False) for feature in features)
            return np.column_stack([*columns, projection(texts)])

        return self.forest.normality_of(
            assemble_features, self.text_channel.column, *feature_cols
        )

    def _with_scores(self, df: DataFrame) -> DataFrame:
        normality = col("normality")
        scaled_normality = (normality - self.lowest) / (
            (self.highest - self.lowest) or 1.0
        )
        return df.withColumns(
            {
                "anomaly_score": normality - self.threshold,
                "is_fake_review": (normality < self.threshold).cast("int"),
                "fraud_probability": clip(100 * (1 - scaled_normality), 0.0, 100.0),
            }
        ).drop("normality")


@dataclass(frozen=True, eq=False)
class ReviewDetector:
    """A critic review detector and the scale used to compute its `bias_score` feature."""

    bias_scale: BiasScale
    detector: Detector
