"""Approximate aggregates from fixed-size sketches, for when exact results need a costly shuffle."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    size,
    split,
    when,
    xxhash64,
)

from criticlens.functions.numeric import fill_null
from criticlens.kernels.terms import term_counts
from criticlens.operators.shapes import unpivot_features, fill_missing_groups
from criticlens.sources.files import materialise

QUANTILE_FEATURES = (
    "word_count",
    "days_since_release",
    "reviewer_reviews_last_7d",
    "reviewer_burst_ratio_7d",
    "z_score_critic",
    "consensus_diff",
    "publisher_z_score",
)
PERCENTS = (5, 25, 50, 75, 95, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# 2^14 HyperLogLog registers give distinct counts a standard error below 1%.
DISTINCT_SKETCH_BITS = 14
# A term is frequent if its share of all term occurrences is at least 1 / FREQUENT_TERM_DIVISOR.
FREQUENT_TERM_DIVISOR = 5000
# A batch emits a term only if its share of that batch exceeds 1 / BATCH_PRUNING_DIVISOR.
BATCH_PRUNING_DIVISOR = 20_000


def approx_distinct_counts(staged_df: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct critics, titles and publishers, per year and overall."""
    distinct_cols = {
        "critics": "critic_name",
        "titles": "title_id",
        "publishers": "publisher_name",
    }

    def build_sketch(column: str) -> Column:
        # Hash first: the sketch skips empty strings, but an empty name counts as a distinct value.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)

    year = fill_null(F.year("review_date").cast("string"), "undated")
    yearly_df = staged_df.groupBy(year.alias("period")).agg(
        count("*").alias("reviews"),
        *(build_sketch(column).alias(name) for name, column in distinct_cols.items()),
    )
    return (
        yearly_df.withColumn("period", explode(array("period", lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("reviews").alias("reviews"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ),
        )
    )


def feature_quantiles(
    df: DataFrame, features: Sequence[str] = QUANTILE_FEATURES
) -> DataFrame:
    """Compute approximate quantiles of each feature in a single scan."""
    estimates = percentile_approx(
        "value", [pct / 100 for pct in PERCENTS], QUANTILE_ACCURACY
    )
    quantiles_df = (
        unpivot_features(df, features)
        .groupBy("feature")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
    )
    return (
        fill_missing_groups(quantiles_df, "feature", features, ["value_count"])
        .select("*", posexplode(lit(list(PERCENTS))).alias("at", "pct"))
        .select(
            "feature", "pct", "value_count", get("estimates", "at").alias("estimate")
        )
    )


def frequent_terms(texts_df: DataFrame, max_ngram: int = 3) -> DataFrame:
    """Find frequent n-grams in `text_cleaned` without shuffling the long tail of rare terms.

    Each batch prunes its locally rare terms, so a term is undercounted by at most
    1 / BATCH_PRUNING_DIVISOR of all occurrences, regardless of batching. The frequency threshold
    is lowered by that error bound, so no frequent term is missed.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_table = term_counts(batch["text_cleaned"], max_ngram).drop_columns(
                "doc_count"
            )
            counts = term_table["term_count"].to_numpy()
            yield from term_table.filter(
                counts * BATCH_PRUNING_DIVISOR > counts.sum()
            ).to_batches()
            yield pa.record_batch([[None], [counts.sum()]], term_table.schema)

    term = col("term")
    estimates_df = (
        texts_df.select("text_cleaned")
        .mapInArrow(count_terms, "term string, term_count bigint")
        .groupBy(term)
        .agg(F.sum("term_count").alias("estimated_count"))
    )
    materialised_df = materialise(estimates_df)
    total = materialised_df.where(term.isNull()).agg(F.sum("estimated_count")).scalar()
    scaled_threshold = col("total_terms") * (
        BATCH_PRUNING_DIVISOR // FREQUENT_TERM_DIVISOR - 1
    )
    return (
        materialised_df.where(term.isNotNull())
        .withColumn("total_terms", total)
        .where(col("estimated_count") * BATCH_PRUNING_DIVISOR >= scaled_threshold)
        .select(
            term,
            size(split(term, " ")).alias("words"),
            "estimated_count",
            "total_terms",
        )
    )
