"""Strict date parsing."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, lit, weekday, when

from criticlens.settings import DEFAULTS, Settings

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def date_literal(value: date) -> Column:
    """Return a date literal that is independent of the JVM time zone."""
    return lit(value.isoformat()).cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, or return null if invalid. A plain cast is too lenient."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_review_date(text: Column, settings: Settings = DEFAULTS) -> Column:
    """Parse a review date, returning null for malformed, placeholder or future dates."""
    in_range = text.between(
        settings.earliest_date.isoformat(), settings.run_date.isoformat()
    )
    return when(in_range, parse_iso_date(text))


def week_start(date_col: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(date_col, weekday(date_col))
