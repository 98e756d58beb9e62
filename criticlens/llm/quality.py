"""Quality filtering: detect documents that are statistical outliers for their language and source.

There are no per-statistic thresholds. Each group's mean and covariance are estimated robustly, and
documents are rejected by their Mahalanobis distance from that mean. Only DataFrame functions are
used, and the text is read once and never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asin,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    log,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from criticlens.llm.covariance import RobustCovariance, chi_squared_quantile
from criticlens.llm.expressions import let, null_to_empty, total
from criticlens.operators.joins import join_dimension
from criticlens.sources.files import materialise

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
REPEAT_WINDOW = 8
# Count distinct words per window, because the whole-text ratio decreases with text length.
DISTINCT_WINDOW = 20
# Approximate smallest difference in each transformed statistic that can produce an outlier.
_RESOLUTIONS = {
    "word_length": 0.12,
    "symbols": 0.04,
    "capitals": 0.08,
    "non_letters": 0.08,
    "duplicate_lines": 0.14,
    "repeated_words": 0.2,
    "distinct_words": 0.08,
}


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text, treating null as empty.

    `word_chars` counts code points in words. `n_dup_lines` counts non-blank lines that duplicate
    an earlier line. `n_repeat_words` counts words covered by an 8-gram that occurs more than once.
    `n_distinct_words` sums the distinct word counts of non-overlapping 20-word windows.
    """
    text = null_to_empty(text)

    def count_chars(pattern: str) -> Column:
        return length(concat_ws("", regexp_extract_all(text, lit(pattern), 0)))

    def compute_counts(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        counts = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars(SYMBOLS),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
            "n_capitals": count_chars(r"\p{Lu}+"),
            "n_non_letters": count_chars(r"[\p{P}\p{S}\p{N}]+"),
            "n_lines": F.size(lines),
            "n_distinct_words": _distinct_per_window(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(regexp_extract_all(text, lit(WORD), 0), compute_counts)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(array_distinct(values))


def _distinct_per_window(words: Column) -> Column:
    def count_distinct(start: Column) -> Column:
        # Inside a lambda, `slice` would copy the entire word array for each window.
        window = array(
            *(get(words, start + offset) for offset in range(DISTINCT_WINDOW))
        )
        return F.size(array_compact(array_distinct(window)))

    starts = sequence(lit(0), F.size(words), lit(DISTINCT_WINDOW))
    return total(transform(starts, count_distinct))


def _window_hashes(words: Column) -> Column:
    def hash_at(start: Column) -> Column:
        return xxhash64(*(words[start + offset] for offset in range(REPEAT_WINDOW)))

    last = F.size(words) - REPEAT_WINDOW
    return transform(
        when(last >= 0, sequence(lit(0), last)).otherwise(array()), hash_at
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes equal hashes adjacent. Each duplicate window is counted only up to the start of
    the next one in the text, so overlapping words are counted once.
    """

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                *(get(ordered, i + offset)["hash"] for offset in (-1, 1))
            )

        return sort_array(F.filter(ordered, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        size = lit(REPEAT_WINDOW)
        return total(
            transform(starts, lambda pos, i: least(get(starts, i + 1) - pos, size))
        )

    indexed = transform(
        windows, lambda value, i: struct(value.alias("hash"), i.alias("at"))
    )
    count = let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)
    return when(_count_duplicates(windows) > 0, count).otherwise(0)


def _point() -> Column:
    """Build the variance-stabilised feature vector for a document with at least one word."""

    def arcsine_ratio(numerator: str, denominator: Column) -> Column:
        return asin(sqrt(col(numerator) / denominator))

    n_chars = col("word_chars")
    n_words = col("n_words")
    features = {
        "word_length": log(n_chars / n_words),
        "symbols": arcsine_ratio("n_symbols", n_chars),
        "capitals": arcsine_ratio("n_capitals", n_chars),
        "non_letters": arcsine_ratio("n_non_letters", n_chars),
        "duplicate_lines": arcsine_ratio("n_dup_lines", col("n_lines")),
        "repeated_words": arcsine_ratio("n_repeat_words", n_words),
        "distinct_words": arcsine_ratio("n_distinct_words", n_words),
    }
    return array(
        *(features[name] / resolution for name, resolution in _RESOLUTIONS.items())
    )


@dataclass(frozen=True)
class QualityFilter:
    """Rejects short or repetitive documents, and outliers among the rest.

    `false_alarm` is the false positive rate for normally distributed statistics. A source with
    fewer than `min_group` eligible documents in a language uses that language's pooled estimate.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.6
    false_alarm: float = 1e-6
    min_group: int = 50

    def assess(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, lang, source, text statistics and the filter result for each input row.

        `base_failed` marks rows that are too short or too repetitive, including all null and empty
        texts. These rows are excluded from fitting and have a null `distance`. A null language or
        source is treated as a regular group. Duplicate rows are all counted and get the same
        result. Other input columns are ignored, and empty input produces empty output.
        """
        stats = documents.select(
            "doc_id", "lang", "source", inline(array(text_statistics(col("text"))))
        )
        base_failed = (col("n_words") < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * col("n_words")
        )
        stats = stats.withColumn("base_failed", base_failed)
        df = materialise(stats.withColumn("point", when(~base_failed, _point())))

        sizes = df.groupBy("lang", "source").agg(F.count("point").alias("eligible"))
        groups = materialise(
            sizes.withColumn("pooled", col("eligible") < self.min_group)
        )
        df = join_dimension(df, groups, "lang", "source").withColumn(
            "group", _group(col("pooled"))
        )
        eligible = df.where(~col("base_failed"))
        by_source = eligible.where(~col("pooled")).select("group", "point")
        by_language = eligible.select(_group(lit(True)).alias("group"), "point")

        model = RobustCovariance(len(_RESOLUTIONS), self.support)
        joined = join_dimension(
            df, model.fit(materialise(by_source.union(by_language))), "group"
        )
        max_distance = chi_squared_quantile(1 - self.false_alarm, model.width) ** 0.5
        return joined.select(
            *stats.columns, sqrt(model.squared_distance()).alias("distance")
        ).withColumn("kept", coalesce(col("distance") <= max_distance, lit(False)))


def _group(pooled: Column) -> Column:
    source = when(~pooled, col("source"))
    return struct("lang", source.alias("source"), pooled.alias("pooled"))
