"""N-gram vocabulary fitting and count or TF-IDF vectorisation of documents."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, desc_nulls_first

from criticlens.errors import NotFittedError
from criticlens.kernels.sparse import TermEncoder
from criticlens.kernels.terms import index_terms, term_counts
from criticlens.operators.ranking import top_k


@dataclass(frozen=True, eq=False)
class Vectoriser:
    """Vectorises a `text_cleaned` column using its most frequent terms.

    Attributes:
        max_terms: Maximum vocabulary size, which bounds all data collected or broadcast.
        longest: Maximum n-gram length, in tokens.
        min_documents: Minimum document frequency for a term to be included.
        use_idf: Whether to encode documents as L2-normalised TF-IDF vectors instead of counts.
        sublinear: Whether TF-IDF replaces a term frequency tf with 1 + ln(tf).
    """

    max_terms: int
    longest: int = 2
    min_documents: int = 2
    use_idf: bool = True
    sublinear: bool = False
    terms: tuple[str, ...] | None = None
    doc_counts: np.ndarray | None = None
    documents: int = 0

    def choose_terms(self, documents: DataFrame) -> DataFrame:
        """Return the top terms with their counts, ranked by frequency with ties broken by term."""
        terms = self._counts(documents).where(col("term").isNotNull())
        return top_k(terms, self.max_terms, desc("term_count"), "term")

    def _counts(self, documents: DataFrame) -> DataFrame:
        """Count terms that meet `min_documents`. A null-term row holds the total document count."""
        max_ngram = self.longest

        # Documents never span batches, so both counts are additive without a shuffle by document.
        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch_counts = term_counts(batch["text_cleaned"], max_ngram)
                yield from batch_counts.to_batches()
                yield pa.RecordBatch.from_pylist(
                    [{"doc_count": len(batch)}], batch_counts.schema
                )

        return (
            documents.select("text_cleaned")
            .mapInArrow(count_terms, "term string, term_count bigint, doc_count bigint")
            .groupBy("term")
            .agg(
                F.sum("term_count").alias("term_count"),
                F.sum("doc_count").alias("doc_count"),
            )
            .where(col("term").isNull() | (col("doc_count") >= self.min_documents))
        )

    def fit(self, documents: DataFrame) -> "Vectoriser":
        """Learn the vocabulary and its document frequencies in one pass over the documents."""
        counts = self._counts(documents)
        sort_order = (desc_nulls_first("term_count"), "term")
        ranked = (
            top_k(counts, self.max_terms + 1, *sort_order).toArrow().sort_by("rank")
        )
        total_row, vocabulary = ranked[:1], ranked[1:]
        return replace(
            self,
            terms=tuple(vocabulary["term"].to_pylist()),
            doc_counts=vocabulary["doc_count"].to_numpy(),
            documents=sum(total_row["doc_count"].to_pylist()),
        )

    def term_array(self) -> pa.Array:
        """Return the vocabulary terms in matrix column order."""
        if self.terms is None:
            raise NotFittedError("The vocabulary has not been fitted.")
        return pa.array(self.terms, pa.string())

    def encoder(self) -> TermEncoder:
        """Build the encoder that executors use to convert texts to sparse matrix rows."""
        vocabulary = index_terms(self.term_array(), self.longest)
        idf = (
            np.log((1 + self.documents) / (1 + self.doc_counts)) + 1
            if self.use_idf
            else None
        )
        return TermEncoder(vocabulary, len(self.terms), idf, self.sublinear)

    def weights(self) -> Column:
        """Return the vocabulary terms in `text_cleaned`, each with its count and weight."""
        encoder, terms = self.encoder(), self.term_array()

        @arrow_udf("array<struct<term: string, occurrences: int, weight: double>>")
        def term_weights(texts: pa.Array) -> pa.Array:
            counts = encoder.counts(texts)
            fields = {
                "term": terms.take(counts.columns),
                "occurrences": counts.values.astype(np.int32),
                "weight": encoder.weigh(counts).values,
            }
            entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            offsets = np.r_[0, counts.lengths.cumsum()].astype(np.int32)
            return pa.ListArray.from_arrays(offsets, entries)

        return term_weights("text_cleaned")
