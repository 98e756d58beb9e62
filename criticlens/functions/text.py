"""Review text cleaning and inspection. Whitespace, letter and digit matching is Unicode-aware."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    trim,
    when,
)

SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
WORD_CHARACTERS = r"\p{L}\p{N}_"

# Capture and restore a trailing unclosed tag, so the regex does not rescan it from every "<".
_TAG = r"<[^>]++>|(<[^>]*+\z)"
_URL = rf"(?:https?://|www\.){NON_SPACE}+"
_LOOSE_URL = rf"(?:http|www\.){NON_SPACE}+"
_ASCII_PUNCTUATION = r"\p{Punct}"
# Excluding a-z first avoids a Unicode table lookup for most characters.
_SEPARATOR = rf"[[^a-z]&&[{SPACE}\p{{Nd}}]]"
# Match runs of whitespace and digits, skipping the common case of a single ASCII space.
_IRREGULAR_SEPARATOR = rf"{_SEPARATOR}(?:{_SEPARATOR}++|(?<! ))"
# Emoji and other symbols: everything from U+24C2 up, and four code points below it.
_SYMBOLS = r"[\x{24C2}-\x{10FFFF}\x{200D}\x{231A}\x{23CF}\x{23E9}]+"
_FRACTION_SCORE = rf"\p{{Nd}}{SPACE}*+(?:/|out of){SPACE}*+\p{{Nd}}"
_PERCENT_SCORE = rf"(?:\A|[^{WORD_CHARACTERS}])\p{{Nd}}{{1,3}}{SPACE}*+%"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def collapse_separators(text: Column, separator: str = SPACE) -> Column:
    """Replace each run of `separator` characters with a single space and trim the result."""
    return trim(regexp_replace(text, f"{separator}+", " "))


def _may_have_url(text: Column) -> Column:
    return text.contains("http") | text.contains("www.")


def _strip_markup(text: Column, replacement: str, url_pattern: str = _URL) -> Column:
    """Replace tags, then URLs. Most texts have neither, so substring checks skip the regexes."""
    may_have_markup = text.contains("<") | _may_have_url(text)
    stripped = regexp_replace(
        regexp_replace(text, _TAG, f"$1{replacement}"), url_pattern, replacement
    )
    return when(may_have_markup, stripped).otherwise(null_to_empty(text))


def clean_text(text: Column) -> Column:
    """Lowercase and clean text for the English models.

    Removes markup, URLs and ASCII punctuation. Digits are also removed, because a score mentioned
    in the review text would leak the target to the score model.
    """
    stripped = lower_and_strip_punctuation(_strip_markup(text, " "))
    return trim(regexp_replace(stripped, _IRREGULAR_SEPARATOR, " "))


def clean_text_keep_digits(text: Column) -> Column:
    """Normalize text to lowercase words and numbers, which allows score mentions to leak."""
    return collapse_separators(lower(null_to_empty(text)), rf"[^{WORD_CHARACTERS}]")


def clean_multilingual_text(text: Column) -> Column:
    """Lowercase text and remove markup and URLs, preserving punctuation, digits and diacritics."""
    return lower(collapse_separators(_strip_markup(text, "", _LOOSE_URL)))


def strip_markup_and_emoji(text: Column) -> Column:
    """Remove tags, URLs and symbols, in that order, without inserting separators."""
    return regexp_replace(_strip_markup(text, ""), _SYMBOLS, "")


def lower_and_strip_punctuation(text: Column) -> Column:
    """Lowercase the text and remove the 32 ASCII punctuation characters."""
    return regexp_replace(lower(text), _ASCII_PUNCTUATION, "")


def has_content(text: Column) -> Column:
    """Check whether the text contains any character other than an ASCII space."""
    return text.isNotNull() & (trim(text) != "")


def has_markup(text: Column) -> Column:
    """Check whether a '<' is followed by a '>' on the same line."""
    return text.contains("<") & text.rlike(r"<[^<>\n]*+>")


def has_url(text: Column) -> Column:
    """Check whether the text contains a URL."""
    return _may_have_url(text) & text.rlike(_URL)


def mentions_score(text: Column) -> Column:
    """Check whether the text mentions a score, such as '3/5', '7 out of 10' or '85%'."""
    return text.rlike(f"{_FRACTION_SCORE}|{_PERCENT_SCORE}")


def approx_word_count(text: Column) -> Column:
    """Cheaply estimate the word count of raw text as the number of ASCII spaces plus one."""
    space_count = octet_length(text) - octet_length(replace(text, lit(" ")))
    return (space_count + 1).cast("long")


def count_sentence_terminators(text: Column) -> Column:
    """Count full stops, exclamation marks and question marks."""
    return regexp_count(null_to_empty(text), lit("[.!?]"))
