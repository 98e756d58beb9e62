"""Near-duplicate clustering by Jaccard similarity of word shingles.

1. Compute a MinHash signature per text and deduplicate texts with identical shingle sets.
2. Generate candidate pairs with an LSH forest (`forest.py`) and verify them on their full sets.
3. Run an exact search for edges that dense regions of the forest may have missed (`crowds.py`).
4. Group matching documents into connected components (`components.py`).
"""

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode,
    size,
    xxhash64,
)

from criticlens.llm.batches import map_slices
from criticlens.llm.components import connected_components, relabel_with_roots
from criticlens.llm.crowds import find_cross_component_edges
from criticlens.llm.forest import LSHForest
from criticlens.llm.kernels.minhash import shingle_sets, signatures
from criticlens.llm.selection import broadcast_if_small, document_key, filter_by_keys
from criticlens.operators.joins import join_dimension
from criticlens.sources.files import materialise


@dataclass(frozen=True)
class NearDuplicateFinder:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `min_percent` percent.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words`
    words forms a single shingle. There are no false positives, and a pair exactly at the threshold
    is missed with probability at most `miss_chance`.
    """

    min_percent: int = 80
    shingle_words: int = 5
    miss_chance: float = 1e-6

    def group(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, n_shingles, component_id and kept for each input row.

        `component_id` is the smallest doc_id in the connected component, and that document is kept.
        Texts that are null or have no words have no shingles or matches. Duplicate rows get the
        same result. A row with a null id only matches a text with an identical shingle set;
        otherwise it is kept with a null component. Other columns are ignored, and empty input
        returns no rows.
        """
        return self._grouped(documents).drop("document")

    def keep_one(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicates and repeated (doc_id, text) rows, leaving the rest unchanged."""
        counts_df = self._grouped(documents).groupBy("document", "kept").count()
        duplicates_df = materialise(counts_df.where("NOT kept OR count > 1"))
        unique_df = filter_by_keys(
            document_key(), documents, duplicates_df.select("document"), "left_anti"
        )
        repeated_keys_df = duplicates_df.where("kept").select("document")
        if repeated_keys_df.isEmpty():
            return unique_df
        repeated_df = filter_by_keys(
            document_key(), documents, repeated_keys_df, "left_semi"
        )
        return unique_df.union(repeated_df.dropDuplicates(["doc_id", "text"]))

    def _grouped(self, documents: DataFrame) -> DataFrame:
        forest = LSHForest(self.min_percent / 100, self.miss_chance)
        signatures_df = materialise(
            self._signed(documents, forest.trees * forest.depth)
        )
        canonical_df = materialise(
            signatures_df.where("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        leaves_df = forest.plant(canonical_df)
        candidates_df = materialise(forest.candidates(leaves_df))
        dense_ids_df = leaves_df.where("crowded").select("doc_id")
        candidate_ids_df = candidates_df.select(
            explode(array("doc_id", "other_id"))
        ).union(dense_ids_df)
        shingles_df = materialise(
            self._sets(documents, materialise(candidate_ids_df.distinct()))
        )
        lsh_components = connected_components(
            self._confirmed(candidates_df, shingles_df)
        )

        dense_df = shingles_df.join(
            dense_ids_df, "doc_id", "left_semi"
        ).withColumnRenamed("doc_id", "component")
        dense_df = materialise(
            relabel_with_roots(dense_df, "component", lsh_components)
        )
        merged_components = connected_components(
            find_cross_component_edges(dense_df, self.min_percent)
        )

        labels_df = canonical_df.select("digest", col("doc_id").alias("component"))
        labels_df = relabel_with_roots(
            relabel_with_roots(labels_df, "component", lsh_components),
            "component",
            merged_components,
        )
        component = coalesce("component", "doc_id")
        return join_dimension(signatures_df, labels_df, "digest").select(
            "document",
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("doc_id")).alias("kept"),
        )

    def _signed(self, documents: DataFrame, num_hashes: int) -> DataFrame:
        shingle_size = self.shingle_words

        def compute_sketches(texts: pa.Array) -> list[tuple]:
            sets = shingle_sets(texts, shingle_size)
            return [
                (len(sets[row]), xxhash.xxh3_128_digest(sets[row]), signature.tobytes())
                for row, signature in enumerate(signatures(sets, num_hashes))
            ]

        sketch = map_slices(
            col("text"),
            compute_sketches,
            "n_shingles long, digest binary, signature binary",
        )
        sketches_df = documents.select(document_key(), "doc_id", sketch.alias("sketch"))
        return sketches_df.select("document", col("doc_id").cast("bigint"), "sketch.*")

    def _sets(self, documents: DataFrame, ids_df: DataFrame) -> DataFrame:
        """Recompute full shingle sets for the given ids, which is cheaper than storing them all."""
        selected_df = filter_by_keys(col("doc_id"), documents, ids_df, "left_semi")
        shingle_size = self.shingle_words
        shingles = map_slices(
            col("text"),
            lambda texts: shingle_sets(texts, shingle_size).to_arrow(),
            "array<long>",
        )
        return (
            selected_df.select(col("doc_id").cast("bigint"), "text")
            .distinct()
            .select("doc_id", xxhash64("*").alias("set_id"), shingles.alias("shingles"))
            .withColumn("size", size("shingles").cast("bigint"))
        )

    def _confirmed(self, candidates_df: DataFrame, shingles_df: DataFrame) -> DataFrame:
        other_df = shingles_df.selectExpr(
            "doc_id AS other_id", "shingles AS others", "size AS other_size"
        )
        overlap = size(array_intersect("shingles", "others")).cast("bigint")
        total_size = col("size") + col("other_size")
        return (
            broadcast_if_small(candidates_df)
            .join(shingles_df, "doc_id")
            .join(other_df, "other_id")
            .where((100 + self.min_percent) * overlap >= self.min_percent * total_size)
            .select("doc_id", "other_id")
        )
