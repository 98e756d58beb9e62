"""Detect exact and edited copies of benchmark items in training documents.

As in seed-and-extend sequence search, exact seeds locate candidates and alignment verifies them:

1. Scan the corpus once for word n-grams that occur in the benchmark. Tasks receive only a Bloom
   filter of bounded size, and only the hits are shuffled.
2. Join the hits to the benchmark items that contain the same n-grams.
3. Where two hits fall on nearby diagonals, align the passage with the item using Smith-Waterman.

Case and punctuation are ignored throughout.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    shiftright,
    size,
    struct,
    xxhash64,
)

from criticlens.llm.batches import map_slices
from criticlens.llm.kernels.alignment import MATCH, align
from criticlens.llm.kernels.ragged import Ragged
from criticlens.llm.kernels.words import ngram_hashes, word_hashes
from criticlens.llm.selection import document_key, filter_by_keys
from criticlens.operators.joins import join_dimension
from criticlens.sources.files import materialise

_FILTER_BITS_PER_GRAM = 64
_MOST_FILTER_BITS = 1 << 28
_FILTER_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class Decontaminator:
    """Check (doc_id, text) documents for overlap with an (item_id, text) benchmark.

    Every n-gram of `seed_words` words in an item is a seed, regardless of frequency, because widely
    leaked items produce the most frequent n-grams. Each document's result is therefore independent
    of the other documents. Common phrases are aligned too, but score below the threshold. Use
    longer seeds for large benchmarks. Two hits trigger an alignment if the net number of words
    inserted or deleted between them is at most `drift`.

    An alignment scores +2 per matching word and -1 per edit. A match must score at least as high as
    an exact copy of `min_share` of the item, with a floor of `min_words` and a cap of `enough_words`
    or the item length, whichever is smaller. Items of `seed_words` words or fewer never match.
    """

    seed_words: int = 3
    drift: int = 6
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def assess(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `contaminated`, `n_items` and the best match, if any, per input row.

        The best match is reported as `item_id`, `score` (1 for an exact copy, 0 for no match) and
        the document offsets `first_word` and `end_word`. Ties go to the lowest item id. Null and
        empty texts are clean, as are all documents if the benchmark is empty. Null ids are treated
        like any other id, duplicate rows get the same result, and duplicate items count once. No
        other columns are read.
        """
        details = struct("item_id", "score", "first_word", "end_word")
        best_match = min_by(details, struct(-col("score"), "item_id", "first_word"))
        match_summary = (
            self.matches(documents, benchmark)
            .groupBy("document")
            .agg(count("*").alias("n_items"), best_match.alias("best"))
        )
        return join_dimension(
            documents.select(document_key()), match_summary, "document"
        ).select(
            "document.doc_id",
            col("best").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            coalesce("best.score", lit(0.0)).alias("score"),
            "best.first_word",
            "best.end_word",
        )

    def keep_clean(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that match no benchmark item, unchanged."""
        matched_keys = materialise(
            self.matches(documents, benchmark).select("document").distinct()
        )
        return filter_by_keys(document_key(), documents, matched_keys, "left_anti")

    def matches(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best alignment for each matching (document, item) pair."""
        texts = benchmark.select("item_id", "text").distinct()
        items = materialise(
            texts.select(
                xxhash64("*").alias("item"), "item_id", _word_hashes_column(col("text"))
            )
        )
        # Materialise, or tokenization and alignment would share a stage and each use a Python worker.
        passages = materialise(
            self._passages(documents, self._windows(documents, items))
        )
        pair = struct("words", "passage")
        return_type = "points int, first int, end int"
        aligned = join_dimension(passages, items, "item", how="inner").select(
            "document",
            "item",
            "item_id",
            "start",
            size("words").alias("length"),
            map_slices(pair, _align, return_type).alias("found"),
        )
        length = col("length")
        raw_score = col("found.points")
        required_words = greatest(length * self.min_share, lit(self.min_words))
        details = struct(
            (raw_score / (MATCH * length)).alias("score"),
            (col("start") + col("found.first")).alias("first_word"),
            (col("start") + col("found.end")).alias("end_word"),
        )
        return (
            aligned.where(
                raw_score
                >= MATCH * least(required_words, length, lit(self.enough_words))
            )
            .groupBy("document", "item", "item_id")
            .agg(min_by(details, struct(-raw_score, "start")).alias("best"))
            .select("document", "item_id", "best.*")
        )

    def _windows(self, documents: DataFrame, items: DataFrame) -> DataFrame:
        """Find the candidate word ranges in each document to align with benchmark items."""
        n = self.seed_words
        item_ngrams = map_slices(col("words"), partial(_ngrams, n=n), "array<long>")
        seeds = materialise(
            items.where(size("words") > n)
            .select("item", size("words").alias("length"), item_ngrams.alias("grams"))
            .select("item", "length", posexplode("grams").alias("at", "gram"))
        )
        hits = self._hits(documents, _bloom_filter(seeds))

        # A hit's diagonal is its item's implied start offset. Hits from one copy have close diagonals.
        # Repetitive texts have many hits per diagonal, so these are aggregated before the shuffle.
        diagonal, length = col("place"), col("length")
        next_diagonal = lead(diagonal).over(
            Window.partitionBy("document", "item").orderBy(diagonal)
        )
        start = greatest(floor(diagonal / length) * length - floor(length / 2), lit(0))
        window = struct(
            "item", start.cast("int").alias("start"), (3 * length).alias("size")
        )
        return materialise(
            hits.join(seeds, "gram")
            .groupBy(
                "document",
                "item",
                "length",
                (col("position") - col("at")).alias("place"),
            )
            .agg((F.min("at") < F.max("at")).alias("several"))
            .withColumn(
                "in_step", col("several") | (next_diagonal - diagonal <= self.drift)
            )
            .where("in_step")
            .groupBy("document")
            .agg(collect_set(window).alias("windows"))
        )

    def _hits(self, documents: DataFrame, bloom: np.ndarray) -> DataFrame:
        """Return the document n-grams that pass the Bloom filter, with their positions."""
        n = self.seed_words

        def probe(texts: pa.Array) -> pa.Array:
            ngrams = ngram_hashes(_hash_words(texts), n)
            indices = np.arange(len(ngrams.values))
            hashes = ngrams.values
            for shift in _FILTER_SHIFTS:
                bits = (hashes >> shift) & (64 * len(bloom) - 1)
                is_set = ((bloom[bits >> 6] >> (bits & 63)) & 1).astype(bool)
                indices, hashes = indices[is_set], hashes[is_set]
            hits_by_text = Ragged(indices, np.searchsorted(indices, ngrams.offsets))
            positions = (indices - ngrams.offsets[hits_by_text.rows]).astype(np.int32)
            hits = pa.StructArray.from_arrays([positions, hashes], ["position", "gram"])
            return pa.ListArray.from_arrays(hits_by_text.offsets.astype(np.int32), hits)

        hits = map_slices(col("text"), probe, "array<struct<position:int, gram:long>>")
        return documents.select(document_key(), hits.alias("hits")).select(
            "document", inline("hits")
        )

    def _passages(self, documents: DataFrame, windows: DataFrame) -> DataFrame:
        """Extract each window's words. Only documents with a window are shuffled and retokenized."""
        candidates = filter_by_keys(
            document_key(), documents, windows.select("document"), "left_semi"
        )
        texts = (
            candidates.select(document_key(), "text")
            .distinct()
            .join(windows, "document")
        )
        passage = F.slice("words", col("start") + 1, col("size"))
        return (
            texts.select("document", "windows", _word_hashes_column(col("text")))
            .select("document", "words", inline("windows"))
            .select("document", "item", "start", passage.alias("passage"))
        )


def _hash_words(texts: pa.Array) -> Ragged:
    return word_hashes(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pM\pN ]+", " "))
    )


def _word_hashes_column(text: Column) -> Column:
    return map_slices(
        text, lambda texts: _hash_words(texts).to_arrow(), "array<long>"
    ).alias("words")


def _ngrams(words: pa.Array, n: int) -> pa.Array:
    return ngram_hashes(Ragged.from_arrow(words), n).to_arrow()


def _align(pairs: pa.StructArray) -> pa.Array:
    alignments = align(*map(Ragged.from_arrow, pairs.flatten()))
    return pa.StructArray.from_arrays(list(alignments), ["points", "first", "end"])


def _bloom_filter(ngrams: DataFrame) -> np.ndarray:
    """Build an n-gram Bloom filter of at most 32 MiB. Saturation only adds false positives."""
    n_bits = min(
        64 << (ngrams.count() * _FILTER_BITS_PER_GRAM // 64).bit_length(),
        _MOST_FILTER_BITS,
    )
    bits = array(
        *(shiftright("gram", shift).bitwiseAND(n_bits - 1) for shift in _FILTER_SHIFTS)
    )
    bitmasks = (
        ngrams.select(explode(bits).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom
