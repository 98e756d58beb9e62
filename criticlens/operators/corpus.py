"""Labelled training data: corpus assembly, train/holdout splits and class weights."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from criticlens.functions import labels
from criticlens.functions.numeric import seeded_hash
from criticlens.functions.scores import score_band
from criticlens.functions.text import clean_multilingual_text, clean_text
from criticlens.operators.joins import join_dimension
from criticlens.operators.ranking import with_rank

HOLDOUT_FRACTION = 0.2


def _select_source(
    df: DataFrame, source: str, text_col: str, label: Column, *extra_cols: Column
) -> DataFrame:
    return df.select(
        col(text_col).alias("review_text"),
        label.alias("label"),
        lit(source).alias("source"),
        *extra_cols
    )


def sentiment_corpus(staged: DataFrame, raw_corpus: DataFrame | None) -> DataFrame:
    """Union the critic reviews that have a verdict with the optional audience corpus.

    Critic reviews keep their `split` and `review_id`. Only they are ever held out, because the
    model runs inference on critic reviews.
    """
    verdict = col("review_type_encoded")
    labelled = staged.where(verdict.isNotNull())
    critic_cols = col("split"), col("review_id")
    critics = _select_source(
        labelled, "critics", "review_text", labels.verdict_label(verdict), *critic_cols
    )
    if raw_corpus is None:
        return critics
    audience = _select_source(
        raw_corpus.where(col("review").isNotNull()),
        "corpus",
        "review",
        labels.audience_label(col("sentiment")),
        lit(labels.TRAIN).alias("split"),
    )
    return critics.unionByName(audience, allowMissingColumns=True)


def merge_corpora(raw_corpus: DataFrame, mirror_reviews: DataFrame) -> DataFrame:
    """Union the audience corpus and the mirror dump, deduplicating by cleaned text.

    `copies` counts each text's occurrences. Conflicts between duplicates are resolved in favour
    of the audience corpus, then the positive label.
    """
    top_critics = mirror_reviews.where(labels.is_truthy(col("is_top_critic")))
    audience = _select_source(
        raw_corpus, "corpus", "review", labels.audience_label(col("sentiment"))
    )
    mirror = _select_source(
        top_critics,
        "mirror",
        "review_text",
        labels.normalize_label(col("review_state")),
    )
    audience_label = F.max(when(col("source") == "corpus", col("label")))
    deduplicated = (
        audience.unionByName(mirror)
        .where(col("label").isNotNull())
        .withColumn("text_cleaned", clean_text(col("review_text")))
        .groupBy("text_cleaned")
        .agg(
            when(audience_label.isNull(), "mirror").otherwise("corpus").alias("source"),
            coalesce(audience_label, F.max("label")).alias("label"),
            count_if(col("text_cleaned") != "").alias("copies"),
        )
    )
    # Filter on the count: a predicate on the text would be pushed down and run the cleaning twice.
    return deduplicated.where(col("copies") > 0)


def labelled_posts(posts: DataFrame) -> DataFrame:
    """Return the clearly positive or negative forum posts, adding `label` and `text_cleaned`."""
    return (
        posts.withColumn("label", labels.forum_label(col("sentiment")))
        .where(col("label").isNotNull())
        .withColumn("text_cleaned", clean_multilingual_text(col("review")))
    )


def with_shuffle_position(df: DataFrame, key: str) -> DataFrame:
    """Add a 1-based `shuffle_position` in seeded random order. `key` must be unique."""
    return with_rank(df, seeded_hash(key), key, name="shuffle_position")


def stratified_split(df: DataFrame, key: str) -> DataFrame:
    """Hold out a seeded random 20% of each label, rounded to the nearest row.

    One distributed sort ranks all labels together; a window partitioned by label would put each
    label, half of the corpus, into a single task.
    """
    ranked = with_rank(df, "label", seeded_hash(lit("split"), key), key)
    first_train_rank = F.min("rank") + F.round(count("*") * HOLDOUT_FRACTION).cast(
        "long"
    )
    bounds = ranked.groupBy("label").agg(first_train_rank.alias("first_trained"))
    split = when(col("rank") < col("first_trained"), labels.HOLDOUT).otherwise(
        labels.TRAIN
    )
    return join_dimension(ranked, bounds, "label").select(
        *df.columns, split.alias("split")
    )


def class_weights(corpus: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute inverse-frequency training weights to balance sentiment classes and score bands."""

    def select_training_classes(
        df: DataFrame, task: str, class_name: Column
    ) -> DataFrame:
        training = df.where(labels.in_training() & class_name.isNotNull())
        return training.select(lit(task).alias("task"), class_name.alias("class_name"))

    counts = (
        select_training_classes(corpus, "sentiment", col("label").cast("string"))
        .unionByName(
            select_training_classes(staged, "score", score_band(col("score_10")))
        )
        .groupBy("task", "class_name")
        .agg(count("*").alias("row_count"))
    )
    mean_class_size = avg("row_count").over(Window.partitionBy("task"))
    total_class_weight = when(col("task") == "sentiment", mean_class_size).otherwise(
        1.0
    )
    return counts.withColumn("weight", total_class_weight / col("row_count"))
