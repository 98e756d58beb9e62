"""Model-free text features: word statistics and sentiment-word shares."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lower, size, when

from criticlens.functions import tokens
from criticlens.functions.numeric import divide_or_zero
from criticlens.functions.text import count_sentence_terminators

# Sentiment lexicons of unambiguously positive and negative words, by language.
POSITIVE_WORDS = {
    "en": "good great excellent amazing wonderful best love brilliant fantastic perfect",
    "pl": (
        "świetny dobry wspaniały genialny rewelacyjny piękny doskonały znakomity cudowny "
        "fantastyczny"
    ),
}
NEGATIVE_WORDS = {
    "en": "bad awful terrible horrible worst",
    "pl": "zły okropny fatalny beznadziejny słaby nudny kiepski marny tragiczny",
}

LOW_DIVERSITY_THRESHOLD = 0.3
EXTREME_POSITIVE_SHARE = 0.15
SHORT_TEXT_WORDS = 50


def with_lexicon_features(df: DataFrame, text: Column, is_polish: Column) -> DataFrame:
    """Add word statistics, sentiment-word shares and the number of sentence terminators."""
    words = col("_words")

    def compute_share(lexicon: dict[str, str]) -> Column:
        def count_matches(language: str) -> Column:
            return size(
                F.filter(words, lambda word: word.isin(lexicon[language].split()))
            )

        match_count = when(is_polish, count_matches("pl")).otherwise(
            count_matches("en")
        )
        return divide_or_zero(match_count, size(words))

    return (
        df.withColumn("_words", tokens.words(lower(text)))
        .withColumns(
            {
                **tokens.word_statistics(words),
                "positive_share": compute_share(POSITIVE_WORDS),
                "negative_share": compute_share(NEGATIVE_WORDS),
                "sentence_marks": count_sentence_terminators(text),
            }
        )
        .withColumn("share_diff", col("positive_share") - col("negative_share"))
        .drop("_words")
    )


def risk_indicators() -> Column:
    """Return an array of risk indicators from the lexicon features, empty if a text has no words."""
    conditions = {
        "low_diversity": col("lexical_diversity") < LOW_DIVERSITY_THRESHOLD,
        "extreme_positive": col("positive_share") > EXTREME_POSITIVE_SHARE,
        "very_short": col("word_count") < SHORT_TEXT_WORDS,
    }
    has_words = col("word_count") > 0
    return array_compact(
        array(
            *(
                when(has_words & condition, name)
                for name, condition in conditions.items()
            )
        )
    )
