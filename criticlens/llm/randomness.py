"""Statistical randomness tests for tokens, implemented as column expressions."""

import string
from collections import Counter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    cbrt,
    coalesce,
    create_map,
    exp,
    get,
    least,
    lit,
    log,
    log1p,
    position,
    regexp_count,
    replace,
    split,
    sqrt,
    transform,
    translate,
    when,
)

from criticlens.llm.expressions import let, total

_LETTERS_AND_DIGITS = string.ascii_uppercase + string.ascii_lowercase + string.digits
# Alphabets used to encode secret keys, smallest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _LETTERS_AND_DIGITS,
    "base64": _LETTERS_AND_DIGITS + "+/",
    "base64url": _LETTERS_AND_DIGITS + "_-",
    "mixed": _LETTERS_AND_DIGITS + "+/_-",
}
SYMBOL = f"[{ENCODINGS['mixed']}]"
_CLASSES = "U" * 26 + "L" * 26 + "D" * 10 + "P" * 4


def infer_encoding(token: Column) -> Column:
    """Return the smallest encoding matching the token. Uppercase alone does not imply base32."""
    matches = {
        name: token.rlike(f"^[{alphabet}]*+$") for name, alphabet in ENCODINGS.items()
    }
    matches["base32"] &= token.rlike("[2-7]")
    return coalesce(*(when(is_match, name) for name, is_match in matches.items()))


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the p-value under the null hypothesis of i.i.d. uniform symbols from the encoding.

    Combines three tests using Fisher's method. P-values are uniform on [0, 1] for random keys and
    near 0 for words, names, paths and numbers.
    """
    alphabet = _lookup_by_encoding(encoding, ENCODINGS)
    half_chi_squared = -(
        _log_tail(uniformity_score(token, alphabet))
        + _log_two_tails(runs_score(token, encoding))
        + _log_two_tails(serial_score(token, alphabet))
    )
    return let(half_chi_squared, lambda x: exp(-x) * (1 + x + x * x / 2))


def uniformity_score(token: Column, alphabet: Column) -> Column:
    """Return Pearson's chi-squared statistic for the symbol counts as a Wilson-Hilferty z-score."""
    length, size = F.length(token), F.length(alphabet)
    counts = transform(
        array_distinct(split(token, "")),
        lambda symbol: (length - F.length(replace(token, symbol))).cast("bigint"),
    )
    chi_squared = (
        total(transform(counts, lambda count: count * count)) / length * size - length
    )
    variance = 2 / (9 * (size - 1))
    return (cbrt(chi_squared / (size - 1)) - 1 + variance) / sqrt(variance)


def runs_score(token: Column, encoding: Column) -> Column:
    """Return the runs test z-score over uppercase, lowercase, digit and punctuation classes."""
    moments = {
        name: _transition_moments(alphabet) for name, alphabet in ENCODINGS.items()
    }
    p_change, covariance = (
        _lookup_by_encoding(encoding, {name: pair[i] for name, pair in moments.items()})
        for i in (0, 1)
    )
    classes = translate(token, ENCODINGS["mixed"], _CLASSES)
    n_changes = regexp_count(classes, lit("U+|L+|D+|P+")) - 1
    n_pairs = F.length(token) - 1
    variance = n_pairs * p_change * (1 - p_change) + 2 * (n_pairs - 1) * covariance
    return (n_changes - n_pairs * p_change) / sqrt(variance)


def _transition_moments(alphabet: str) -> tuple[float, float]:
    """Return the probability and lag-1 covariance of a class change between random symbols."""
    sizes = Counter(_CLASSES[ENCODINGS["mixed"].index(symbol)] for symbol in alphabet)
    class_probs = [size / len(alphabet) for size in sizes.values()]
    p_change = sum(p * (1 - p) for p in class_probs)
    return p_change, sum(p * (1 - p) ** 2 for p in class_probs) - p_change**2


def serial_score(token: Column, alphabet: Column) -> Column:
    """Return the lag-1 serial correlation of the symbol values as a z-score."""

    def compute_z_score(symbols: Column) -> Column:
        size = F.length(symbols)
        centred = transform(
            split(token, ""), lambda s: 2 * position(s, symbols) - size - 1
        )
        products = let(
            centred,
            lambda xs: transform(xs, lambda x, i: x * coalesce(get(xs, i + 1), lit(0))),
        )
        return total(products) / ((size * size - 1) / 3) / sqrt(F.length(token) - 1)

    return let(alphabet, compute_z_score)


def _lookup_by_encoding(encoding: Column, values: dict) -> Column:
    return create_map(*(lit(item) for pair in values.items() for item in pair))[
        encoding
    ]


def _log_tail(z_score: Column) -> Column:
    """Approximate the normal log survival function with the Bowling et al. (2009) logistic fit."""
    clipped = least(z_score, lit(12.0))
    return let(clipped, lambda z: -log1p(exp(1.5976 * z + 0.07056 * z * z * z)))


def _log_two_tails(z_score: Column) -> Column:
    return log(lit(2.0)) + _log_tail(F.abs(z_score))
