"""Compression-based language identification.

Each language has a zstandard dictionary of raw text in that language. A document is compressed with
every dictionary and assigned the language that gives the smallest output.
"""

import re
from dataclasses import dataclass, replace
from functools import partial
from itertools import zip_longest

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    create_map,
    desc,
    greatest,
    length,
    lit,
    lower,
    regexp_replace,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from criticlens.errors import JobError, NotFittedError
from criticlens.llm.batches import map_slices

UNDETERMINED = "und"
# Compress in chunks so that long texts match against the dictionary rather than themselves.
_CHUNK_BYTES = 2048
# Without compressible padding, zstandard stores short chunks raw regardless of the dictionary.
_PADDING = bytes(32)
_EXCERPT_CHARS = 2048
_WORD_GROUP = re.compile(r"(?: [^ ]+){1,3}")


def normalize_letters(text: Column) -> Column:
    """Return the lowercased letter sequences surrounded by spaces, or null if there are none."""
    padded = concat(lit(" "), text, lit(" "))
    return when(
        text.rlike(r"\p{L}"), lower(regexp_replace(padded, r"[^\p{L}\p{M}]+", " "))
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier for up to `max_languages`, each trained on at most `sample_documents` documents.

    A prediction is rejected if the best language's size reduction, as a fraction of the runner-up's
    compressed size, is below `min_margin`.
    """

    sample_documents: int = 512
    max_languages: int = 200
    dictionary_bytes: int = 1 << 17
    min_margin: float = 0.01
    dictionaries: dict[str, bytes] | None = None

    def fit(self, documents: DataFrame) -> "LanguageIdentifier":
        """Fit on the doc_id, text and lang columns, skipping rows with no label or no letters."""
        labelled_df = documents.where(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        sample_key = xxhash64("doc_id", "text") / 2.0**64
        keyed_df = labelled_df.select("lang", "text", sample_key.alias("draw"))
        stats_df = keyed_df.groupBy("lang").agg(count("*").alias("n"), F.min("draw"))
        languages = stats_df.orderBy(desc("n"), "lang").take(self.max_languages + 1)
        if len(languages) > self.max_languages:
            raise JobError(
                f"There are more than {self.max_languages} languages to learn."
            )
        cutoffs = {
            lang: min_key + 2 * self.sample_documents / n
            for lang, n, min_key in languages
        }
        excerpts = dict(self._excerpts(keyed_df, cutoffs).collect()) if cutoffs else {}
        return replace(
            self, dictionaries={x: self._dictionary(excerpts[x]) for x in cutoffs}
        )

    def _excerpts(self, keyed_df: DataFrame, cutoffs: dict[str, float]) -> DataFrame:
        """Collect middle excerpts from the documents with the lowest sample keys per language.

        Filtering on `cutoffs` limits the shuffle to about twice the required sample size.
        """
        cutoff = create_map(*(lit(x) for pair in cutoffs.items() for x in pair))[
            col("lang")
        ]
        start = greatest((length("text") - _EXCERPT_CHARS) / 2, lit(0)).cast("int") + 1
        excerpt = normalize_letters(substring("text", start, _EXCERPT_CHARS)).alias(
            "excerpt"
        )
        sorted_excerpts = sort_array(collect_list(struct("draw", "excerpt")))["excerpt"]
        sample = F.slice(
            array_distinct(array_compact(sorted_excerpts)), 1, self.sample_documents
        )
        sampled_df = (
            keyed_df.where(col("draw") <= cutoff)
            .select("lang", "draw", excerpt)
            .distinct()
        )
        return sampled_df.groupBy("lang").agg(sample)

    def _dictionary(self, excerpts: list[str]) -> bytes:
        """Build a dictionary by interleaving short word groups from the excerpts, round-robin.

        This stops any one document from dominating and breaks up boilerplate, which would otherwise
        bias every text containing it towards this language.
        """
        word_groups = (_WORD_GROUP.findall(excerpt) for excerpt in excerpts)
        content = "".join(
            "".join(groups) for groups in zip_longest(*word_groups, fillvalue="")
        )
        return content.encode()[: self.dictionary_bytes] + _PADDING

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add a `language` struct of `label`, `margin` (0 to 1) and `accepted`, using only `text`.

        The full text is scored. If it is null or has no letters, or the model has no languages, the
        label is `und` and the margin is 0. Ties have margin 0 and resolve to the language with more
        training documents. All rows are preserved, and any existing `language` column is replaced.
        """
        return documents.withColumn("language", self.identify(col("text")))

    def keep_identified(self, documents: DataFrame) -> DataFrame:
        """Filter to rows with an accepted prediction and set `lang` to the predicted label."""
        scored_df = documents.select(
            struct("*").alias("row"), self.identify(col("text")).alias("x")
        )
        relabelled = col("row").withField("lang", col("x.label"))
        return (
            scored_df.where("x.accepted")
            .select(relabelled.alias("row"))
            .select("row.*")
        )

    def identify(self, text: Column) -> Column:
        """Return the prediction struct column described in `predict`."""
        if self.dictionaries is None:
            raise NotFittedError("Fit the language identifier before using it.")
        schema = "label string, margin double, accepted boolean"
        classify = partial(_classify, self.dictionaries, self.min_margin)
        return map_slices(
            normalize_letters(text), classify, schema, most_bytes=16 << 20
        )


def _classify(
    dictionaries: dict[str, bytes], min_margin: float, texts: pa.Array
) -> list[tuple]:
    labels = list(dictionaries)
    # With only one language, use compression without a dictionary as the baseline.
    contents = [*dictionaries.values(), _PADDING][: max(len(labels), 2)]
    compressors = [_compressor(content) for content in contents]

    def classify_text(text: bytes | None) -> tuple:
        if text is None or not labels:
            return UNDETERMINED, 0.0, False
        starts = range(0, len(text), _CHUNK_BYTES)
        chunks = [text[start : start + _CHUNK_BYTES] + _PADDING for start in starts]
        sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in compressors
        ]
        best_idx = min(range(len(labels)), key=sizes.__getitem__)
        margin = max(1 - sizes.pop(best_idx) / min(sizes), 0.0)
        return labels[best_idx], margin, margin >= min_margin

    return [classify_text(text) for text in texts.cast(pa.binary()).to_pylist()]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a greedy compressor with a four-byte minimum match and a minimal frame header."""
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=max(len(content), 1 << 14).bit_length(),
        hash_log=18,
        chain_log=17,
        search_log=2,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
