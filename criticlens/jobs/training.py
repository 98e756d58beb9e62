"""Train the three production models: sentiment, score regression and anomaly detection.

Each `fit_` function only fits a model. Its `train_` counterpart also saves the model, predicts
with the saved copy, and records the run's metrics.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from criticlens.functions.labels import in_holdout, in_training
from criticlens.functions.text import clean_text
from criticlens.jobs import build
from criticlens.jobs.ingest import union_incremental_reviews
from criticlens.jobs.parallel import run_concurrently
from criticlens.models.detector import BEHAVIOURAL_FEATURES, Detector, ReviewDetector
from criticlens.models.linear import ScoreModel, SentimentModel
from criticlens.models.scaling import BiasScale
from criticlens.models.store import load_model, save_model
from criticlens.models.text_channels import LatentSpace, PrincipalAxes, TextChannel
from criticlens.operators.corpus import sentiment_corpus
from criticlens.operators.marts import with_features
from criticlens.operators.vectors import usable_vectors, with_text_key, with_vectors
from criticlens.operators.wording import with_cleaned_text
from criticlens.reports import evaluation
from criticlens.settings import DEFAULTS, Settings
from criticlens.sources.files import materialise, materialised
from criticlens.sources.metrics import record_metrics
from criticlens.sources.warehouse import Warehouse

SENTIMENT = "sentiment_en"
SCORE = "score_regressor"
ANOMALY = "anomaly"
# Non-feature review columns that reports need.
_CONTEXT = (
    "review_id",
    "critic_name",
    "title",
    "review_date",
    "review_type_encoded",
    "score_10",
    "predicted_score",
    "text_cleaned",
)
_TRAINING_CONTEXT = ("review_id", "review_type_encoded", "text_cleaned")


def sentiment_documents(staged: DataFrame, raw_corpus: DataFrame | None) -> DataFrame:
    """Return labelled, cleaned texts for both splits. Only critic reviews have a `review_id`."""
    reviews_df = with_cleaned_text(staged).withColumn(
        "review_text", col("text_cleaned")
    )
    if raw_corpus is not None:
        non_null_df = raw_corpus.dropna(subset="review")
        raw_corpus = non_null_df.withColumn("review", clean_text(col("review")))
    labelled_df = sentiment_corpus(reviews_df, raw_corpus).where(
        col("label").isNotNull()
    )
    return labelled_df.selectExpr(
        "review_id", "label", "split", "review_text AS text_cleaned"
    )


def fit_sentiment(
    staged: DataFrame, raw_corpus: DataFrame | None
) -> tuple[SentimentModel, DataFrame]:
    """Fit the classifier on the training split and return it with the documents of both splits.

    Reviews that already have `text_cleaned` are read directly, so materialise them first.
    """
    if "text_cleaned" not in staged.columns:
        documents_df = materialise(sentiment_documents(staged, raw_corpus))
    else:
        documents_df = sentiment_documents(staged, None)
        if raw_corpus is not None:
            audience_df = materialise(sentiment_documents(staged.limit(0), raw_corpus))
            documents_df = documents_df.unionByName(audience_df)
    return SentimentModel().fit(documents_df.where(in_training())), documents_df


def train_sentiment(
    warehouse: Warehouse, staged: DataFrame, raw_corpus: DataFrame | None
) -> DataFrame:
    """Train and save the sentiment classifier, and return its holdout predictions."""
    model, documents_df = fit_sentiment(staged, raw_corpus)
    save_model(warehouse, SENTIMENT, model)
    classified_df = load_model(warehouse, SENTIMENT).classify(
        documents_df.where(in_holdout())
    )
    predictions_df = warehouse.table("sentiment_predictions").replace(
        classified_df.select(
            "review_id", "label", "positive_probability", "predicted_sentiment"
        )
    )
    metrics = evaluation.class_metrics(
        evaluation.class_report(predictions_df).collect()
    )
    record_metrics(
        warehouse, SENTIMENT, {**metrics, "n_train": model.vectoriser.documents}
    )
    return predictions_df


def has_score() -> Column:
    """Return a predicate matching reviews whose score was parsed successfully."""
    return col("score_10").isNotNull()


def select_scored_reviews(reviews: DataFrame) -> DataFrame:
    """Return the staged or mart rows that have a score, with their cleaned text."""
    return with_cleaned_text(reviews.where(has_score()))


def fit_score(staged: DataFrame) -> tuple[ScoreModel, DataFrame]:
    """Fit the score model on the training split and return it with the documents of both splits.

    Reviews that already have `text_cleaned` are read directly, so materialise them first.
    """
    documents_df = select_scored_reviews(staged).select(
        "review_id", "split", "score_10", "text_cleaned"
    )
    if "text_cleaned" not in staged.columns:
        documents_df = materialise(documents_df)
    return ScoreModel().fit(documents_df.where(in_training())), documents_df


def train_score(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Train and save the score model, and return its prediction for every scored review."""
    model, documents_df = fit_score(staged)
    save_model(warehouse, SCORE, model)
    predictions_df = warehouse.table("score_predictions").replace(
        load_model(warehouse, SCORE).with_residuals(documents_df).drop("text_cleaned")
    )
    metric_exprs = (*evaluation.residual_measures(), count("*").alias("n_eval"))
    metrics = predictions_df.where(in_holdout()).agg(*metric_exprs).first().asDict()
    record_metrics(warehouse, SCORE, {**metrics, "n_train": model.vectoriser.documents})
    return predictions_df


def with_score_residual(reviews: DataFrame, score_model: ScoreModel) -> DataFrame:
    """Add the score predicted from `text_cleaned` and its signed and absolute residuals."""
    return score_model.with_residuals(reviews).withColumn(
        "sentiment_diff", F.abs("score_residual")
    )


def fit_bias(
    reviews: DataFrame,
    score_model: ScoreModel,
    keep_cols: Sequence[str] = (),
    context_cols: Sequence[str] = _CONTEXT,
) -> tuple[BiasScale, DataFrame]:
    """Fit the bias scale on mart rows from `select_scored_reviews`.

    Return the scale and the detector input, which contains the behavioural features, `keep_cols`
    and `context_cols` (by default, the review columns shown in reports).
    """
    feature_cols = (name for name in BEHAVIOURAL_FEATURES if name != "bias_score")
    features_df = materialise(
        with_score_residual(reviews, score_model).select(
            *context_cols, *keep_cols, *feature_cols
        )
    )
    scale = BiasScale.fit(features_df)
    return scale, scale.with_bias_score(features_df)


def fit_model_features(
    staged: DataFrame,
    raw_titles: DataFrame,
    keep_cols: Sequence[str] = (),
    by_critic: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build the `fit_bias` features from staged reviews, for studies that save no mart or model.

    Only scored reviews are joined, with a single text column: the raw text if it is in `keep_cols`,
    otherwise the cleaned text. `by_critic` derives extra columns from all staged reviews.
    """
    scored_text = when(has_score(), clean_text(col("review_text")))
    cleaned_df = staged.withColumn("text_cleaned", scored_text)
    keep_raw_text = "review_text" in keep_cols
    with materialised(
        cleaned_df if keep_raw_text else cleaned_df.drop("review_text")
    ) as history_df:
        scored_df = history_df.where(has_score())
        model = ScoreModel().fit(scored_df.where(in_training()))
        pruned_df = scored_df.drop("text_cleaned") if keep_raw_text else scored_df
        critics_df = by_critic(history_df) if by_critic else None
        features_df = with_features(
            pruned_df, raw_titles, history_df, by_critic=critics_df
        )
        _, reviews_df = fit_bias(with_cleaned_text(features_df), model, keep_cols)
    return reviews_df


def filter_nonempty_text(reviews: DataFrame) -> DataFrame:
    """Keep the materialised reviews with non-empty cleaned text, as text channels require."""
    return reviews.where(col("text_cleaned") != "")


class _TextChannelInputs(NamedTuple):
    """A detector's text channel and, if it uses them, the materialised valid sentence vectors."""

    channel: TextChannel
    vectors: DataFrame | None = None


def _fit_vectors(text_vectors: DataFrame) -> _TextChannelInputs:
    vectors_df = materialise(usable_vectors(text_vectors))
    return _TextChannelInputs(PrincipalAxes().fit(vectors_df), vectors_df)


def fit_vector_channel(
    reviews: DataFrame, text_vectors: DataFrame
) -> tuple[PrincipalAxes, DataFrame]:
    """Return principal axes fitted on all cached sentence vectors, and the reviews with a vector."""
    axes, vectors_df = _fit_vectors(text_vectors)
    return axes, with_vectors(reviews, vectors_df)


def train_anomaly(
    warehouse: Warehouse,
    text_vectors: DataFrame | None = None,
    with_sentiment: bool = True,
) -> DataFrame:
    """Train the detector on the stored feature mart, save it, and return the saved scores.

    Args:
        warehouse: Holds the feature mart and the trained score and sentiment models.
        text_vectors: Sentence vectors to use as the text channel instead of term features.
        with_sentiment: Whether to record how often the sentiment model agrees with the critics.
    """
    sentiment_model = load_model(warehouse, SENTIMENT) if with_sentiment else None
    scale_and_features = _compute_bias_features(
        warehouse, warehouse.read("review_feature_mart"), text_vectors
    )
    text_inputs = (
        _TextChannelInputs(LatentSpace())
        if text_vectors is None
        else _fit_vectors(text_vectors)
    )
    return _fit_and_save_detector(
        warehouse, *scale_and_features, text_inputs, sentiment_model
    )


def _compute_bias_features(
    warehouse: Warehouse, mart: DataFrame, text_vectors: DataFrame | None
) -> tuple[BiasScale, DataFrame]:
    """Run `fit_bias` with the saved score model, omitting report-only columns."""
    keep_cols = () if text_vectors is None else ("text_md5",)
    reviews_df = select_scored_reviews(with_text_key(mart))
    return fit_bias(
        reviews_df, load_model(warehouse, SCORE), keep_cols, _TRAINING_CONTEXT
    )


def _fit_and_save_detector(
    warehouse: Warehouse,
    scale: BiasScale,
    features: DataFrame,
    text_inputs: _TextChannelInputs,
    sentiment_model: SentimentModel | None,
) -> DataFrame:
    """Fit the detector, save it with its scores and metrics, and return the saved scores."""
    reviews_df, keep_cols = filter_nonempty_text(features), ()
    if sentiment_model is not None:
        reviews_df = sentiment_model.classify(reviews_df).drop("positive_probability")
    if text_inputs.vectors is not None:
        # The text is already classified, so drop it to avoid shuffling and materialising it again.
        reviews_df = materialise(
            with_vectors(reviews_df.drop("text_cleaned"), text_inputs.vectors)
        )
        keep_cols = ("text_md5",)
    detector, scores_df = Detector(text_channel=text_inputs.channel).fit(
        reviews_df, "review_id", keep_cols
    )

    def compute_agreement() -> float | None:
        if sentiment_model is None:
            return None
        return reviews_df.agg(evaluation.verdict_agreement()).first()[0]

    saved_df, _, agreement_rate = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("anomaly_scores").replace(scores_df),
        lambda: save_model(warehouse, ANOMALY, ReviewDetector(scale, detector)),
        compute_agreement,
    )
    total_count = detector.scaler.rows
    flagged_count = saved_df.where(col("is_fake_review") == 1).count()
    metrics = {
        "n_reviews": total_count,
        "n_features": len(detector.input_names),
        "flagged": flagged_count,
        "flagged_pct": 100 * flagged_count / total_count if total_count else None,
        "embedder": detector.text_channel.name,
        "sentiment_vs_label_agreement": agreement_rate,
    }
    record_metrics(warehouse, ANOMALY, metrics)
    return saved_df


def train_models(
    warehouse: Warehouse,
    raw_reviews: DataFrame,
    raw_titles: DataFrame,
    raw_corpus: DataFrame | None = None,
    *,
    text_vectors: DataFrame | None = None,
    with_sentiment: bool = True,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and save the feature mart and all models from raw tables; return the anomaly scores.

    Independent steps run concurrently, and the text models share a single text-cleaning pass.
    The detector cleans the mart's text separately to avoid joining the two largest tables.
    """
    staged_df = build.write_staged_reviews(
        warehouse, union_incremental_reviews(warehouse, raw_reviews), settings
    )
    label_cols = ("split", "score_10", "review_type_encoded")
    cleaned_df = materialise(
        with_cleaned_text(staged_df).select("review_id", "text_cleaned", *label_cols)
    )
    scored_df = select_scored_reviews(cleaned_df).drop(*label_cols)

    def build_features() -> tuple[BiasScale, DataFrame]:
        _, mart_df = run_concurrently(
            warehouse.spark,
            lambda: train_score(warehouse, cleaned_df),
            lambda: build.write_feature_mart(
                warehouse, staged_df, raw_titles, settings
            ),
        )
        return _compute_bias_features(warehouse, mart_df, text_vectors)

    def fit_text_channel() -> _TextChannelInputs:
        if text_vectors is None:
            return _TextChannelInputs(
                LatentSpace().fit(filter_nonempty_text(scored_df))
            )
        return _fit_vectors(text_vectors)

    def train_and_load_sentiment() -> SentimentModel | None:
        if not with_sentiment:
            return None
        train_sentiment(warehouse, cleaned_df, raw_corpus)
        return load_model(warehouse, SENTIMENT)

    scale_and_features, text_inputs, sentiment_model = run_concurrently(
        warehouse.spark, build_features, fit_text_channel, train_and_load_sentiment
    )
    return _fit_and_save_detector(
        warehouse, *scale_and_features, text_inputs, sentiment_model
    )
