"""Deduplicate text across a corpus by hashing lines or paragraphs."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    inline_outer,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    xxhash64,
)

from criticlens.llm.batches import map_slices
from criticlens.llm.expressions import find_match_spans, replace_spans, with_text
from criticlens.llm.kernels.pieces import (
    PIECES_TYPE,
    FULLWIDTH_TERMINATORS,
    hashed_pieces,
)
from criticlens.llm.selection import document_key
from criticlens.operators.joins import join_dimension
from criticlens.sources.files import materialise, materialised

# Each unit includes its trailing whitespace. A paragraph ends at a blank line. Sentences are lines
# split at terminators, to catch passages pasted mid-line. A terminator within a few words of the
# previous one does not cause a split, and splits never fall inside an ASCII word.
UNIT_PATTERNS = {
    "paragraph": r"(?s)\S.*?(?:\n[^\S\n]*+\n\s*+|\z)",
    "line": r"[^\n]++\n*+",
    "sentence": r"(?=[^\n])(?:[^.!?\n]{0,23}+[.!?]++)*+[^.!?\n]*[!-~]*\s*",
}
PIECE = "piece"


def normalize_unit(unit: Column) -> Column:
    """Split a unit into lowercase words, dropping whitespace and punctuation."""
    return regexp_extract_all(lower(unit), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


@dataclass(frozen=True)
class PassageDeduplicator:
    """Keeps the earliest occurrence of every unit and removes its duplicates.

    Occurrences are ranked by the `rank_by` columns (nulls last), then by doc_id and offset.
    Adjacent duplicates are merged into one span, which is kept if it has fewer than `min_words`
    words, because short phrases recur by chance.

    The unit is a `paragraph`, `line`, `sentence` or `piece`. Pieces are content-defined chunks of
    a line, up to `piece_words` words long. They detect a duplicate passage at any offset, missing
    at most that many words at either end. In `piece` mode, whole lines are also compared, and
    duplicate lines are removed regardless of length.
    """

    unit: str = "line"
    min_words: int = 1
    rank_by: tuple[str, ...] = ()
    piece_words: int = 15

    def remove(self, documents: DataFrame, flag: str | None = None) -> DataFrame:
        """Remove duplicates from `text` and add their original (start, end) offsets as `removed`.

        All rows are kept, even if their text becomes empty. Null texts stay null, and units without
        a letter or digit are never duplicates. Duplicates within a single text are also removed.
        Rows with the same id and text count as one document and get the same result. An existing
        `removed` column is replaced, and empty input produces empty output.

        `flag` names an optional column marking rows with a duplicate run of at least `min_words`.
        """
        keyed = documents.select(struct("*").alias("row"), document_key())
        spans = coalesce("spans", array())
        joined = join_dimension(
            keyed, self._spans(self._repeats(documents)), "document"
        )
        row = col("row").withField("removed", spans)
        if flag:
            row = row.withField(flag, coalesce("is_long", lit(False)))
        annotated = joined.select(row.alias("row")).select("row.*")
        return with_text(annotated, replace_spans(col("text"), col("removed")))

    def _units(self, documents: DataFrame) -> DataFrame:
        """Return each unit's position and 96-bit digest, so its text is never shuffled."""
        nulls_last = (
            key for name in self.rank_by for key in (col(name).isNull(), name)
        )
        rank = struct(*nulls_last, col("doc_id").isNull()).alias("rank")
        # Use a separate projection, or Spark would rehash the full text for every unit.
        texts = documents.select(document_key(), rank, "text")
        units = self._pieces(texts) if self.unit == PIECE else self._matches(texts)
        position = struct("rank", "document", "start").alias("place")
        return units.select("digest", "check", position, "end", "n_words", "is_line")

    def _pieces(self, texts: DataFrame) -> DataFrame:
        chunker = partial(hashed_pieces, most_words=self.piece_words, with_lines=True)
        pieces = texts.withColumn(
            "pieces", map_slices(col("text"), chunker, PIECES_TYPE)
        )
        return pieces.select("document", "rank", inline("pieces"))

    def _matches(self, texts: DataFrame) -> DataFrame:
        text, words = col("text"), col("words")
        # Replacing these is several times faster than matching them, and preserves offsets.
        for terminator in FULLWIDTH_TERMINATORS:
            text = replace(text, lit(terminator), lit("."))
        matches = inline_outer(find_match_spans(text, UNIT_PATTERNS[self.unit]))
        unit_cols = {
            "digest": xxhash64(words),
            "check": F.hash(words),
            "n_words": size(words),
        }
        return (
            texts.select("document", "rank", matches)
            .withColumn("words", explode(array(normalize_unit(col("value")))))
            .where(size(words) > 0)
            .withColumns({**unit_cols, "is_line": lit(False)})
        )

    def _repeats(self, documents: DataFrame) -> DataFrame:
        """Return all occurrences after the first. Aggregations and joins tolerate digest skew."""
        with materialised(self._units(documents)) as units:
            counts = units.groupBy("digest").count()
            duplicate_digests = materialise(counts.where("count > 1").select("digest"))
            occurrences = materialise(
                units.join(duplicate_digests, "digest", "left_semi")
            )
        first_positions = occurrences.groupBy("digest", "check").agg(
            F.min("place").alias("first")
        )
        return (
            join_dimension(occurrences, first_positions, "digest", "check", how="inner")
            .where("place.document != first.document OR place.start != first.start")
            .select("place.document", "place.start", "end", "n_words", "is_line")
            .distinct()
        )

    def _spans(self, duplicates: DataFrame) -> DataFrame:
        is_long = (F.sum("n_words") >= self.min_words).alias("is_long")
        any_long = bool_or("is_long").alias("is_long")
        # Lines overlap their own pieces, so sum their word counts separately.
        runs = _merge_spans(
            duplicates.repartition("document"), ["document", "is_line"], is_long
        )
        return (
            _merge_spans(runs.where("is_long OR is_line"), ["document"], any_long)
            .groupBy("document")
            .agg(
                sort_array(collect_list(struct("start", "end"))).alias("spans"),
                any_long,
            )
        )


def _merge_spans(spans: DataFrame, keys: list[str], agg_expr: Column) -> DataFrame:
    """Merge adjacent or overlapping spans per key, and compute `agg_expr` for each merged span."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("begins", col("start") > prev_max_end)
        .withColumn("run", count_if("begins").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), agg_expr)
    )
