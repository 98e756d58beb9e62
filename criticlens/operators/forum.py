"""Behavioural features for forum authors. Posts have full timestamps and no backfill rule."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    hour,
    inline,
    lit,
    pmod,
    stddev_samp,
    struct,
)

from criticlens.functions.numeric import fill_null, weighted_sum
from criticlens.operators.joins import join_dimension
from criticlens.operators.staging import stage_titles
from criticlens.settings import DEFAULTS, Settings

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_WEEK = 168 * _MICROS_PER_HOUR


def filter_attributed_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with an author and a timestamp, both of which behavioural features require."""
    return posts.where(col("author").isNotNull() & col("posted_at").isNotNull())


def hourly_activity(posts: DataFrame) -> DataFrame:
    """Count posts by author and hour of day, with each hour's share of the author's total."""
    hourly_counts = (
        filter_attributed_posts(posts)
        .groupBy("author", hour("posted_at").alias("hour_of_day"))
        .agg(count("*").alias("posts"))
    )
    author_total = F.sum("posts").over(Window.partitionBy("author"))
    return hourly_counts.withColumn("share", col("posts") / author_total)


def with_running_counts(posts: DataFrame) -> DataFrame:
    """Add the author's rolling 168-hour post count, cumulative post count and their ratio.

    A window partitioned by author would put all posts of a prolific author into one task.
    Instead, the running total is evaluated at each post's timestamp and just before its 168-hour
    window starts; the rolling count is the difference.
    """
    since_epoch = col("posted_at") - lit("1970-01-01").cast("timestamp_ntz")
    epoch_micros = (since_epoch.cast("decimal(19,6)") * 1_000_000).cast("long")
    timestamped = filter_attributed_posts(posts).withColumn("instant", epoch_micros)
    instant = col("instant")
    window_bounds = array(
        struct(instant.alias("read_at"), col("count").alias("posts")),
        struct(
            (instant - _MICROS_PER_WEEK - 1).alias("read_at"),
            lit(0).cast("long").alias("posts"),
        ),
    )
    counts_by_instant = timestamped.groupBy("author", "instant").count()
    running_counts = (
        _with_running_total(
            counts_by_instant.select("author", "instant", inline(window_bounds))
        )
        .groupBy("author", "instant")
        .agg(
            (F.max("total") - F.min("total")).alias("reviews_last_7d"),
            F.max("total").alias("reviews_so_far"),
        )
        .withColumn("running_ratio", col("reviews_last_7d") / col("reviews_so_far"))
    )
    return join_dimension(timestamped, running_counts, "author", "instant").drop(
        "instant"
    )


def _with_running_total(df: DataFrame) -> DataFrame:
    """Add `total`, the author's cumulative post count up to and including `read_at`.

    Prior hours and the current hour are summed separately to keep window partitions small: one
    window has a row per calendar hour, and the other covers a single hour of one author.
    """
    read_at = col("read_at")
    hourly = df.withColumn("hour", read_at - pmod(read_at, lit(_MICROS_PER_HOUR)))
    author_window = Window.partitionBy("author").orderBy("hour")
    prior_totals = (
        hourly.groupBy("author", "hour")
        .agg(F.sum("posts").alias("posts"))
        .select(
            "author",
            "hour",
            (F.sum("posts").over(author_window) - col("posts")).alias("earlier"),
        )
    )
    author_hour_window = Window.partitionBy("author", "hour").orderBy("read_at")
    return hourly.join(prior_totals, ["author", "hour"]).withColumn(
        "total", col("earlier") + F.sum("posts").over(author_hour_window)
    )


def with_behaviour_features(
    posts: DataFrame, raw_titles: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return attributed posts with author features and `rule_score`, a 0-1 weighted risk score."""
    attributed = filter_attributed_posts(posts)
    author_stats = attributed.groupBy("author").agg(
        count("*").alias("author_posts"),
        stddev_samp("rating").alias("author_rating_std"),
        datediff(F.max("posted_at"), F.min("posted_at")).alias("author_days_active"),
    )
    releases = stage_titles(raw_titles).select("title_id", "release_date")
    joined = join_dimension(
        join_dimension(with_running_counts(posts), author_stats, "author"),
        releases,
        "title_id",
    )
    features = joined.withColumns(
        {
            "is_burst": col("reviews_last_7d") > settings.burst_threshold,
            "days_since_release": datediff("posted_at", "release_date"),
            "rating_residual": col("rating") - attributed.agg(avg("rating")).scalar(),
        }
    )
    weighted_rules = (
        (0.3, col("is_burst")),
        (0.2, col("days_since_release") < 0),
        (0.2, F.abs("rating_residual") > 3),
        (0.15, col("helpful_count") < 2),
        (0.15, col("author_posts") < 3),
    )
    score = weighted_sum(
        (weight, fill_null(rule.cast("int"), 0)) for weight, rule in weighted_rules
    )
    return features.withColumn("rule_score", score)
