"""Column expressions for finding regex matches with offsets and replacing spans in text.

Offsets are zero-based code point indices with exclusive ends. No expression here is quadratic in
the text length or the number of matches.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`, so Spark does not recompute it for each array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        last_step = log2(greatest(size(array) - 1, lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as (start, end, value). Matches must be non-empty."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        ends = when(size(matches) > 0, prefix_scan(lengths, lambda a, b: a + b))
        return zip_with(coalesce(ends, F.array()), matches, span_ending_at)

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def span_ending_at(end: Column, value: Column) -> Column:
    """Build the (start, end, value) struct for a substring ending at `end`."""
    start = end - length(value)
    return struct(start.alias("start"), end.alias("end"), value.alias("value"))


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span with `replacement`, merging overlaps. Spans must be sorted by start."""

    def splice(utf32: Column, max_ends: Column) -> Column:
        def slice_utf32(start: Column, end: Column) -> Column:
            return substring(utf32, 4 * start + 1, 4 * (end - start))

        def build_segment(span: Column, i: Column) -> Column:
            start = coalesce(get(max_ends, i - 1), lit(0))
            prefix = _decode_utf32(slice_utf32(start, span["start"]))
            return when(span["start"] >= start, concat(prefix, lit(replacement)))

        suffix = _decode_utf32(slice_utf32(element_at(max_ends, -1), length(text)))
        return concat_ws("", transform(spans, build_segment), suffix)

    # Seeking to an offset in UTF-8 needs a linear scan; fixed-width UTF-32 allows random access.
    spliced = let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            prefix_scan(spans["end"], greatest), lambda ends: splice(utf32, ends)
        ),
    )
    return when(size(spans) > 0, spliced).otherwise(text)


def _decode_utf32(utf32: Column) -> Column:
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    return decode(concat(lit(b"\x00\x00\xfe\xff"), utf32), "UTF-32")


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if that column exists."""
    updated = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return updated
    return updated.withColumn("n_chars", length("text").cast("bigint"))
