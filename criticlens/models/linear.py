"""Linear text models for sentiment classification and score regression."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exp, when

from criticlens.errors import NotFittedError
from criticlens.functions.labels import NEGATIVE, POSITIVE
from criticlens.functions.numeric import clip
from criticlens.kernels.losses import LogLoss, SquaredLoss
from criticlens.models.solver import fit_linear
from criticlens.models.term_matrix import term_matrix
from criticlens.models.vectoriser import Vectoriser


@dataclass(frozen=True, eq=False)
class LinearTextModel:
    """An intercept and one coefficient per vocabulary term, fitted with an L2 `penalty`."""

    vectoriser: Vectoriser
    penalty: float = 1.0
    intercept: float = 0.0
    coefficients: np.ndarray | None = None

    def margin(self) -> Column:
        """Return the raw prediction for `text_cleaned`. Equal texts give bit-identical values."""
        if self.coefficients is None:
            raise NotFittedError(f"The {type(self).__name__} has not been fitted.")
        encoder = self.vectoriser.encoder()
        coefficients = self.coefficients

        @arrow_udf("double")
        def sum_weighted_terms(texts: pa.Array) -> pa.Array:
            return pa.array(encoder.encode(texts).dot(coefficients))

        return sum_weighted_terms("text_cleaned") + self.intercept

    def term_table(self, spark: SparkSession) -> DataFrame:
        """Return each vocabulary term with its document frequency and coefficient."""
        columns = {
            "term": self.vectoriser.term_array(),
            "doc_count": self.vectoriser.doc_counts,
            "coefficient": self.coefficients,
        }
        return spark.createDataFrame(pa.table(columns))


@dataclass(frozen=True, eq=False)
class SentimentModel(LinearTextModel):
    """Logistic regression for `label`. If `balanced`, both classes get equal total weight."""

    vectoriser: Vectoriser = Vectoriser(max_terms=10_000, use_idf=False)
    balanced: bool = True

    def fit(self, documents: DataFrame) -> "SentimentModel":
        """Fit the model on the `text_cleaned` and `label` columns of all input rows."""
        vectoriser = self.vectoriser.fit(documents)
        is_positive = (col("label") == POSITIVE).cast("int")
        with term_matrix(documents, vectoriser, is_positive) as matrix:
            class_counts = (matrix.height - matrix.target_sum, matrix.target_sum)
            class_weights = [
                matrix.height / (2 * max(count, 1)) for count in class_counts
            ]
            loss = LogLoss(*class_weights) if self.balanced else LogLoss()
            intercept, coefficients = fit_linear(matrix, loss, self.penalty, 0.0)
        return replace(
            self, vectoriser=vectoriser, intercept=intercept, coefficients=coefficients
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add `positive_probability` and `predicted_sentiment`, computed from `text_cleaned`."""
        is_positive = col("positive_probability") > 0.5
        return df.withColumn(
            "positive_probability", 1 / (1 + exp(-self.margin()))
        ).withColumn(
            "predicted_sentiment", when(is_positive, POSITIVE).otherwise(NEGATIVE)
        )


@dataclass(frozen=True, eq=False)
class ScoreModel(LinearTextModel):
    """Ridge regression that predicts a 1-10 score from text."""

    vectoriser: Vectoriser = Vectoriser(max_terms=30_000)

    def fit(self, documents: DataFrame, target_col: str = "score_10") -> "ScoreModel":
        """Fit the model on the `text_cleaned` and target columns of all input rows."""
        vectoriser = self.vectoriser.fit(documents)
        with term_matrix(documents, vectoriser, col(target_col)) as matrix:
            target_mean = matrix.target_sum / max(matrix.height, 1)
            intercept, coefficients = fit_linear(
                matrix, SquaredLoss(), self.penalty, target_mean
            )
        return replace(
            self, vectoriser=vectoriser, intercept=intercept, coefficients=coefficients
        )

    def implied_score(self) -> Column:
        """Return the score predicted from `text_cleaned`, clipped to [1, 10]."""
        return clip(self.margin(), 1.0, 10.0)

    def with_residuals(self, reviews: DataFrame) -> DataFrame:
        """Add `predicted_score` and `score_residual` (`score_10` minus the prediction)."""
        return reviews.withColumn("predicted_score", self.implied_score()).withColumn(
            "score_residual", col("score_10") - col("predicted_score")
        )
