"""Text tokenization and word statistics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    size,
)

from criticlens.functions.numeric import divide_or_zero
from criticlens.functions.text import NON_SPACE, null_to_empty


def _matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def words(text: Column) -> Column:
    """Split text on whitespace, leaving punctuation attached to the tokens."""
    return _matches(text, f"{NON_SPACE}+")


def extract_alpha_tokens(text: Column, shortest: int = 2) -> Column:
    """Extract alphabetic tokens of at least `shortest` letters."""
    return _matches(text, rf"\p{{L}}{{{shortest},}}")


def tokenize_with_separators(text: Column) -> Column:
    """Split text losslessly into words (including internal apostrophes) and separators."""
    return _matches(text, r"\p{L}++(?:['\x{2019}]\p{L}++)*+|\P{L}++")


def word_statistics(tokens: Column) -> dict[str, Column]:
    """Compute word_count, avg_word_length and lexical_diversity for a token array (0 if empty)."""
    word_count = size(tokens)
    return {
        "word_count": word_count.cast("long"),
        "avg_word_length": divide_or_zero(length(concat_ws("", tokens)), word_count),
        "lexical_diversity": divide_or_zero(size(array_distinct(tokens)), word_count),
    }
