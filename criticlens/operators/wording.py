"""Text preprocessing: cleaning, contraction and abbreviation expansion, and stop word removal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    replace,
    size,
    split,
    transform,
    upper,
    when,
    zip_with,
)

from criticlens.functions import text, tokens
from criticlens.operators.dictionary import with_dictionary_entries
from criticlens.sources.tables import create_local_dataframe

# Domain-specific stop words: they appear in nearly every review, so they carry no signal.
FILM_WORDS = ("film", "films", "movie", "movies", "scene", "scenes")


def with_cleaned_text(reviews: DataFrame) -> DataFrame:
    """Add `text_cleaned`, the cleaned `review_text` used by the English models, if missing."""
    if "text_cleaned" in reviews.columns:
        return reviews
    return reviews.withColumn("text_cleaned", text.clean_text(col("review_text")))


def with_word_statistics(df: DataFrame, *stat_names: str) -> DataFrame:
    """Add the word count, mean word length and lexical diversity of `text_cleaned`.

    Pass `stat_names` to add only a subset.
    """
    statistics = tokens.word_statistics(col("_words"))
    tokenized = df.withColumn("_words", array_remove(split("text_cleaned", " "), ""))
    return tokenized.withColumns(
        {name: statistics[name] for name in stat_names or statistics}
    ).drop("_words")


def filter_nonempty_reviews(reviews: DataFrame) -> DataFrame:
    """Add `text_cleaned` and drop reviews that are empty after cleaning."""
    return _clean_and_drop_empty(reviews, text.clean_text(col("review_text")))


def _clean_and_drop_empty(df: DataFrame, cleaned: Column) -> DataFrame:
    """Add `text_cleaned` and drop rows where it is empty.

    Uses `explode` because Spark would push a plain filter down and clean each text twice.
    """
    return df.withColumn("text_cleaned", explode(array_remove(array(cleaned), "")))


def _select_expansions(word_expansions: DataFrame, kind: str) -> DataFrame:
    return word_expansions.where(col("kind") == kind).select("short_form", "expansion")


def _expanded_pieces() -> Column:
    return zip_with(
        "entries", "pieces", lambda expansion, token: coalesce(expansion, token)
    )


def _replacement_count() -> Column:
    return size(array_compact("entries"))


def expand_contractions(staged: DataFrame, word_expansions: DataFrame) -> DataFrame:
    """Expand whole-word contractions, ignoring case and accepting straight or curly apostrophes."""
    tokenized = staged.select(
        "review_id", tokens.tokenize_with_separators(col("review_text")).alias("pieces")
    )
    lookup_keys = transform(
        "pieces", lambda token: lower(replace(token, lit("’"), lit("'")))
    )
    entries_df = with_dictionary_entries(
        tokenized,
        "review_id",
        lookup_keys,
        _select_expansions(word_expansions, "contraction"),
    )
    return entries_df.select(
        "review_id",
        concat_ws("", _expanded_pieces()).alias("text_expanded"),
        _replacement_count().alias("replacements"),
    )


def clean_chat_text(staged: DataFrame, word_expansions: DataFrame) -> DataFrame:
    """Clean informal text: strip markup, links and emoji, expand chat abbreviations, keep digits."""
    words = tokens.words(text.strip_markup_and_emoji(col("review_text")))
    tokenized = staged.select("review_id", words.alias("pieces"))
    lookup_keys = transform("pieces", lambda token: upper(token))
    entries_df = with_dictionary_entries(
        tokenized, "review_id", lookup_keys, _select_expansions(word_expansions, "chat")
    )
    cleaned = text.collapse_separators(
        text.lower_and_strip_punctuation(concat_ws(" ", _expanded_pieces()))
    )
    return _clean_and_drop_empty(entries_df, cleaned).select(
        "review_id", "text_cleaned", _replacement_count().alias("chat_words")
    )


def with_content_words(df: DataFrame, key: str, stop_words: DataFrame) -> DataFrame:
    """Add `tokens`: the words of `text_cleaned` in order, excluding single letters and stop words."""
    tokenized = df.withColumn(
        "tokens", tokens.extract_alpha_tokens(col("text_cleaned"))
    )
    entries_df = with_dictionary_entries(
        tokenized, key, col("tokens"), stop_words.select("word", lit("stop"))
    )
    content_words = zip_with(
        "tokens", "entries", lambda word, stop_flag: when(stop_flag.isNull(), word)
    )
    return entries_df.withColumn("tokens", array_compact(content_words)).drop("entries")


def english_stop_words(stop_words: DataFrame) -> DataFrame:
    """Return the English stop words plus the domain-specific `FILM_WORDS`."""
    english_words = stop_words.where(col("lang") == "en").select("word")
    return english_words.union(
        create_local_dataframe(
            english_words.sparkSession, zip(FILM_WORDS), "word string"
        )
    )


def with_review_tokens(staged: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return reviews with non-empty cleaned text, adding their content words as `tokens`."""
    return with_content_words(
        filter_nonempty_reviews(staged), "review_id", english_stop_words(stop_words)
    )
