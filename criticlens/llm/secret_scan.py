"""Detect and redact secrets, using regexes for known formats and randomness tests for other keys.

Every long token is tested for randomness. Significantly non-random tokens are treated as ordinary
text, and the rest are reported. Significance thresholds come from the Benjamini-Hochberg procedure
over the whole corpus, stratified by encoding and length bucket because test power increases with
length. Thresholds are thus lenient where words are common and strict where most tokens are keys.

Only DataFrame functions are used. The text is read twice and never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log2,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from criticlens.llm.expressions import (
    let,
    find_match_spans,
    null_to_empty,
    replace_spans,
    prefix_scan,
    with_text,
)
from criticlens.llm.randomness import SYMBOL, infer_encoding, randomness_p_value

# Known secret formats: credential assignments, cloud access keys and long hex strings.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARS = 6
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)
_BANDS_PER_DOUBLING = 3
# P-values are binned on a log scale (`step`). The last bin also holds all smaller values.
_STEPS_PER_LOG_UNIT, _LAST_STEP = 8, 320


@dataclass(frozen=True)
class SecretScanner:
    """Scans for secrets, testing tokens of at least `min_length` characters for randomness.

    `false_discovery` bounds the expected fraction of real keys among tokens classified as text.
    """

    min_length: int = 20
    false_discovery: float = 0.05

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add a `secrets` column of (kind, start, end) findings, sorted by start and then kind.

        A regex finding spans the full match. A `random` token is reported unless a regex finding
        already contains it. Null and empty texts have no findings, duplicate rows get the same
        findings, and empty input produces empty output. An existing `secrets` column is replaced.
        """
        return documents.withColumn("secrets", self._findings(documents))

    def redact(self, documents: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
        """Replace each secret with `marker`, preserving all rows, columns and null texts."""
        findings = self._findings(documents)
        text = col("text")
        return with_text(
            documents, let(findings, lambda spans: replace_spans(text, spans, marker))
        )

    def _findings(self, documents: DataFrame) -> Column:
        text = null_to_empty("text")
        thresholds = self._clearing_steps(documents)

        def is_random(token: Column) -> Column:
            return let(
                _score_token(token["value"]),
                lambda score: coalesce(
                    score["step"] < try_element_at(thresholds, score["stratum"]),
                    lit(True),
                ),
            )

        random_tokens = F.filter(find_match_spans(text, self._token_pattern), is_random)
        matches = {
            kind: find_match_spans(text, pattern) for kind, pattern in PATTERNS.items()
        }
        matches["assign"] = F.filter(matches["assign"], _has_min_value_length)
        spans = concat(*(_tag_matches(spans, kind) for kind, spans in matches.items()))
        return _merged(spans, _tag_matches(random_tokens, RANDOM))

    @property
    def _token_pattern(self) -> str:
        return f"(?<!{SYMBOL}){SYMBOL}{{{self.min_length},}}+"

    def _clearing_steps(self, documents: DataFrame) -> Column:
        """Return a map from each stratum to the first p-value bin classified as text, if any.

        Strata are (encoding, length bucket) pairs, so fewer than 1,000 rows are collected.
        """
        tokens = regexp_extract_all("text", lit(self._token_pattern), 0)
        counts = (
            documents.select(explode(tokens).alias("token"))
            .select(inline(array(_score_token(col("token")))))
            .groupBy("stratum", "step")
            .count()
        )
        stratum_window = Window.partitionBy("stratum")
        p_value_rank = F.sum("count").over(stratum_window.orderBy(desc("step")))
        critical_value = (
            self.false_discovery * p_value_rank / F.sum("count").over(stratum_window)
        )
        thresholds = (
            counts.withColumn("allowed", critical_value)
            .where(exp(-col("step") / _STEPS_PER_LOG_UNIT) <= col("allowed"))
            .groupBy("stratum")
            .agg(F.min("step"))
        )
        entries = (lit(value) for row in thresholds.collect() for value in row)
        return create_map(*entries).cast("map<string, bigint>")


def _score_token(token: Column) -> Column:
    """Return a struct of the token's stratum and p-value bin."""

    def compute_score(encoding: Column) -> Column:
        length_bucket = floor(log2(length(token)) * _BANDS_PER_DOUBLING)
        p_value_bin = floor(
            -log(randomness_p_value(token, encoding)) * _STEPS_PER_LOG_UNIT
        )
        return struct(
            concat_ws(":", encoding, length_bucket).alias("stratum"),
            least(p_value_bin, lit(_LAST_STEP)).alias("step"),
        )

    return let(infer_encoding(token), compute_score)


def _has_min_value_length(match: Column) -> Column:
    return (
        length(regexp_extract(match["value"], PATTERNS["assign"], 2))
        >= MIN_ASSIGNED_CHARS
    )


def _tag_matches(matches: Column, kind: str) -> Column:
    rank = lit(KINDS.index(kind)).alias("rank")
    return transform(
        matches,
        lambda m: struct(m["start"].alias("start"), rank, m["end"].alias("end")),
    )


def _merged(matches: Column, tokens: Column) -> Column:
    """Combine and sort all findings, dropping random tokens contained in an earlier finding."""

    def drop_contained(spans: Column) -> Column:
        def filter_spans(running_max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span["rank"] != KINDS.index(RANDOM))
                | (span["end"] > coalesce(get(running_max_ends, i - 1), lit(0))),
            )

        return let(prefix_scan(spans["end"], greatest), filter_spans)

    def to_finding(span: Column) -> Column:
        kind = lit(list(KINDS))[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return transform(
        let(sort_array(concat(matches, tokens)), drop_contained), to_finding
    )
