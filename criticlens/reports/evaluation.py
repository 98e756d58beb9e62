"""Evaluation metrics for the sentiment classifier and the score model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
    var_pop,
    when,
)

from criticlens.functions.labels import NEGATIVE, POSITIVE, in_training, verdict_label
from criticlens.functions.numeric import divide_or_zero

ERROR_TOLERANCES = {
    "within_half_point": 0.5,
    "within_1_point": 1.0,
    "within_1_5_points": 1.5,
}
HEADLINE_METRICS = {
    "sentiment_en": ("accuracy",),
    "score_regressor": ("mae", "r2", "within_1_point"),
    "anomaly": ("n_features", "flagged", "flagged_pct", "sentiment_vs_label_agreement"),
}


def _confusion_count(label: Column, actual: int, predicted: int) -> Column:
    return count_if((label == actual) & (col("predicted_sentiment") == predicted))


def class_report(predictions_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute confusion matrix counts, precision, recall, F1 and overall accuracy per `label`."""
    label = col("label")
    predicted = col("predicted_sentiment")

    def build_row(actual: int) -> Column:
        support = count_if(label == actual)
        predicted_count = count_if(predicted == actual)
        true_positives = _confusion_count(label, actual, actual)
        return struct(
            lit(actual).alias("label"),
            support.alias("support"),
            _confusion_count(label, actual, NEGATIVE).alias("predicted_negative"),
            _confusion_count(label, actual, POSITIVE).alias("predicted_positive"),
            divide_or_zero(true_positives, predicted_count).alias("precision_score"),
            divide_or_zero(true_positives, support).alias("recall_score"),
            divide_or_zero(2 * true_positives, support + predicted_count).alias(
                "f1_score"
            ),
            divide_or_zero(count_if(label == predicted), count(label)).alias(
                "accuracy"
            ),
        )

    classes_df = predictions_df.groupBy(*group_cols).agg(
        array(build_row(NEGATIVE), build_row(POSITIVE)).alias("classes")
    )
    return classes_df.select(*group_cols, inline("classes"))


def class_metrics(class_rows: Sequence[Row]) -> dict:
    """Convert the two `class_report` rows to a nested dict with averages for the metrics store."""
    metric_cols = {
        "precision": "precision_score",
        "recall": "recall_score",
        "f1-score": "f1_score",
    }
    total = sum(row.support for row in class_rows)

    def average_metrics(weights: Sequence[float]) -> dict:
        return {
            name: sum(weight * row[column] for weight, row in zip(weights, class_rows))
            for name, column in metric_cols.items()
        }

    report = {
        str(row.label): {
            **{name: row[column] for name, column in metric_cols.items()},
            **{
                name: row[name]
                for name in ("support", "predicted_negative", "predicted_positive")
            },
        }
        for row in class_rows
    }
    report["macro avg"] = average_metrics([0.5, 0.5])
    report["weighted avg"] = average_metrics(
        [row.support / max(total, 1) for row in class_rows]
    )
    return {
        "accuracy": class_rows[0].accuracy if total else None,
        "report": report,
        "n_eval": total,
    }


def verdict_agreement() -> Column:
    """Return an aggregate for the share of non-null verdicts that match the predicted sentiment."""
    is_match = verdict_label(col("review_type_encoded")) == col("predicted_sentiment")
    return avg(is_match.cast("int"))


def verdict_crosstab(predictions_df: DataFrame) -> DataFrame:
    """Cross-tabulate critic verdicts against predicted sentiment, including zero-count cells."""
    verdict = col("review_type_encoded")
    cells = (
        struct(
            lit(verdict_code).alias("review_type_encoded"),
            lit(predicted).alias("predicted_sentiment"),
            _confusion_count(verdict, verdict_code, predicted).alias("reviews"),
            count_if(verdict == verdict_code).alias("label_reviews"),
        )
        for verdict_code in (0, 1)
        for predicted in (NEGATIVE, POSITIVE)
    )
    return (
        predictions_df.agg(
            array(*cells).alias("cells"), verdict_agreement().alias("overall")
        )
        .select(inline("cells"), "overall")
        .where(col("label_reviews") > 0)
        .withColumn("row_pct", 100 * col("reviews") / col("label_reviews"))
        .withColumn("agreement", col("overall"))
        .drop("overall")
    )


def residual_measures() -> list[Column]:
    """Return regression metrics as aggregates over `score_residual` and `score_10`."""
    residual = col("score_residual")
    score = col("score_10")
    mse = avg(residual * residual)
    return [
        avg(F.abs(residual)).alias("mae"),
        sqrt(mse).alias("rmse"),
        when(F.min(score) < F.max(score), 1 - mse / var_pop(score)).alias("r2"),
        *(
            avg((F.abs(residual) <= tolerance).cast("int")).alias(name)
            for name, tolerance in ERROR_TOLERANCES.items()
        ),
        avg(residual).alias("residual_mean"),
        stddev_samp(residual).alias("residual_std"),
    ]


def score_report(predictions_df: DataFrame) -> DataFrame:
    """Compute the score model's metrics per split, with the MAE of a training-mean baseline."""
    training_mean = predictions_df.where(in_training()).agg(avg("score_10")).scalar()
    return predictions_df.groupBy("split").agg(
        count("*").alias("reviews"),
        avg(F.abs(col("score_10") - training_mean)).alias("baseline_mae"),
        *residual_measures(),
    )


def headline_metrics(metrics_df: DataFrame) -> DataFrame:
    """Return each production model's key metrics with its training and evaluation row counts."""

    def get_metric(model: str, *names: str) -> Column:
        is_match = (col("model_name") == model) & col("metric").isin(*names)
        return F.max(when(is_match, col("number_value")))

    metric_structs = (
        struct(
            lit(model).alias("model_name"),
            lit(name).alias("metric"),
            get_metric(model, name).alias("metric_value"),
            get_metric(model, "n_train", "n_reviews").cast("long").alias("n_train"),
            get_metric(model, "n_eval", "n_reviews").cast("long").alias("n_eval"),
        )
        for model, names in HEADLINE_METRICS.items()
        for name in names
    )
    return metrics_df.agg(array(*metric_structs).alias("rows")).select(inline("rows"))
