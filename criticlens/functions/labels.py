"""Label encoding, flag parsing and train/holdout split assignment."""

from pyspark.sql import Column
from pyspark.sql.functions import col, conv, lower, substring, when

from criticlens.functions.text import collapse_separators

POSITIVE, NEGATIVE = 1, -1
TRAIN, HOLDOUT = "train", "holdout"

# Accepted verdict and flag values in inconsistently encoded dumps.
POSITIVE_SPELLINGS = ("fresh", "positive", "pos", "1")
NEGATIVE_SPELLINGS = ("rotten", "negative", "neg", "0")
TRUE_SPELLINGS = ("True", "true", "1")


def encode_verdict(review_type: Column) -> Column:
    """Encode a critic's verdict as 1 ('Fresh') or 0 ('Rotten'). Other values become null."""
    return when(review_type == "Fresh", 1).when(review_type == "Rotten", 0)


def verdict_label(encoded_verdict: Column) -> Column:
    """Map a 1/0 verdict to a sentiment label."""
    return when(encoded_verdict == 1, POSITIVE).when(encoded_verdict == 0, NEGATIVE)


def audience_label(sentiment: Column) -> Column:
    """Map an audience review's sentiment string to a label."""
    return when(sentiment == "positive", POSITIVE).when(
        sentiment == "negative", NEGATIVE
    )


def normalize_label(verdict: Column) -> Column:
    """Map any known verdict spelling to a sentiment label, ignoring case and padding."""
    normalized = collapse_separators(lower(verdict))
    is_positive = normalized.isin(*POSITIVE_SPELLINGS)
    is_negative = normalized.isin(*NEGATIVE_SPELLINGS)
    return when(is_positive, POSITIVE).when(is_negative, NEGATIVE)


def forum_label(sentiment: Column) -> Column:
    """Map a forum post's sentiment code to a label, or null if it is neutral or ambiguous."""
    return when(sentiment == 2, POSITIVE).when(sentiment == 0, NEGATIVE)


def is_truthy(flag: Column) -> Column:
    """Check whether a string, numeric or boolean flag is true."""
    return flag.cast("string").isin(*TRUE_SPELLINGS)


def assign_split(review_id: Column) -> Column:
    """Assign an 80/20 train/holdout split from the hex ID, so it stays stable as data grows."""
    bucket = conv(substring(review_id, 1, 8), 16, 10).cast("long") % 10
    return when(bucket < 8, TRAIN).otherwise(HOLDOUT)


def in_training() -> Column:
    """Check whether a row is in the training split."""
    return col("split") == TRAIN


def in_holdout() -> Column:
    """Check whether a row is in the holdout split."""
    return col("split") == HOLDOUT
