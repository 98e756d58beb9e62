"""Parsing of free-form critic scores, such as 3.5/5, B+, 85% or 7."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    substring_index,
    translate,
    trim,
    try_divide,
    try_element_at,
    when,
)

from criticlens.functions.numeric import clip

# Letter grades on the 0-100 scale.
GRADE_POINTS = {
    "A+": 100,
    "A": 95,
    "A-": 90,
    "B+": 87,
    "B": 83,
    "B-": 80,
    "C+": 77,
    "C": 73,
    "C-": 70,
    "D+": 67,
    "D": 63,
    "D-": 60,
    "F": 50,
}

_NUMBER = r"[0-9]++(?:\.[0-9]++)?"
_NOTATION_PATTERNS = {
    "fraction": rf"\A{_NUMBER}\s*/\s*{_NUMBER}\z",
    "grade": r"\A(?i:[A-D][+-]?|F)\z",
    "percent": rf"\A{_NUMBER}\s*%\z",
    "number": rf"\A{_NUMBER}\z",
}


def score_notation(raw_score: Column) -> Column:
    """Classify a score's notation as 'fraction', 'grade', 'percent', 'number' or 'other'."""
    text = trim(raw_score)
    matches = (
        when(text.rlike(pattern), name) for name, pattern in _NOTATION_PATTERNS.items()
    )
    return coalesce(*matches, lit("other"))


def score_100(raw_score: Column) -> Column:
    """Normalize a score to a 0-100 scale, or null if unparseable. A typo like 35/4 exceeds 100."""
    text = trim(raw_score)
    numerator = substring_index(text, "/", 1).try_cast("double")
    denominator = substring_index(text, "/", -1).try_cast("double")
    return (
        when(
            text.rlike(_NOTATION_PATTERNS["fraction"]),
            try_divide(100 * numerator, denominator),
        )
        .when(text.rlike(_NOTATION_PATTERNS["grade"]), _grade_points(text))
        .when(
            text.rlike(_NOTATION_PATTERNS["percent"]),
            substring_index(text, "%", 1).try_cast("double"),
        )
        .when(
            text.rlike(_NOTATION_PATTERNS["number"]),
            _normalize_bare_score(text.try_cast("double")),
        )
    )


def score_10(score: Column) -> Column:
    """Convert a 0-100 score to an integer from 1 to 10, rounding half up."""
    return F.round(clip(score / 10, 1.0, 10.0)).cast("int")


def score_band(score: Column) -> Column:
    """Bucket a 1-10 score into the bands used to balance the training data."""
    return (
        when(score <= 3, "1-3")
        .when(score <= 5, "4-5")
        .when(score <= 7, "6-7")
        .when(score <= 10, "8-10")
    )


def _grade_points(grade: Column) -> Column:
    grade_map = create_map(
        *(lit(item) for entry in GRADE_POINTS.items() for item in entry)
    )
    return try_element_at(grade_map, translate(grade, "abcdf", "ABCDF")).cast("double")


def _normalize_bare_score(score: Column) -> Column:
    """Rescale a bare number to 0-100, assuming the smallest scale that fits: 5, 10 or 100."""
    return (
        when(score <= 5, score * 20)
        .when(score <= 10, score * 10)
        .when(score <= 100, score)
    )
