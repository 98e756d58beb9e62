"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a sort order over MinHash labels, so documents with long common prefixes are adjacent.
A region is an LSH bucket: the range of a tree whose labels share a minimum-length prefix.

In a sparse region that prefix is selective enough, and a document's few neighbours are its
candidates. In a dense region the depth is adaptive: a document is paired only with the neighbour
sharing the longest prefix and with the region's representative. This keeps the number of candidates
linear in the number of documents.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from criticlens.operators.joins import join_dimension
from criticlens.sources.files import materialise

_VALUE_BYTES = 2
# Dense regions are salted into window partitions of about this many documents before sorting.
_LANE_SIZE = 256


@dataclass(frozen=True)
class LSHForest:
    """LSH forest sized so a pair at `similarity` shares no region with probability <= `miss_chance`.

    A label has `depth` hash values, and labels in a region share the first `min_depth`. A region is
    dense (`crowded`) if it contains more than `leaf_size` documents.
    """

    similarity: float
    miss_chance: float = 1e-6
    min_depth: int = 5
    depth: int = 10
    leaf_size: int = 8

    @property
    def trees(self) -> int:
        tree_miss_prob = max(1 - self.similarity**self.min_depth, self.miss_chance)
        return math.ceil(math.log(self.miss_chance, tree_miss_prob))

    def plant(self, signatures: DataFrame) -> DataFrame:
        """Index (doc_id, n_shingles, signature) rows and return the leaves that share a region.

        A document's `weight` is the total size of its dense regions, which is highest for the
        original text that its near-duplicates were derived from.
        """
        label_bytes = _VALUE_BYTES * self.depth
        label = substring("signature", col("tree") * label_bytes + 1, label_bytes)
        leaves = signatures.withColumn(
            "tree", explode(lit(list(range(self.trees))))
        ).select(
            xxhash64("tree", _prefix(label, self.min_depth)).alias("region"),
            substring(label, _VALUE_BYTES * self.min_depth + 1, label_bytes).alias(
                "branch"
            ),
            "doc_id",
            "n_shingles",
        )
        shared_regions = leaves.groupBy("region").count().where("count > 1")
        dense_size = when(col("count") > self.leaf_size, col("count")).otherwise(0)
        return materialise(
            join_dimension(leaves, shared_regions, "region", how="inner")
            .withColumn("crowded", dense_size > 0)
            .withColumn("weight", F.sum(dense_size).over(Window.partitionBy("doc_id")))
        )

    def candidates(self, leaves: DataFrame) -> DataFrame:
        """Return distinct (doc_id, other_id) pairs that pass the size filter for `similarity`.

        Every such pair sharing a region is included, unless both documents have a nonzero weight.
        """
        leaves = leaves.withColumn(
            "own", struct("weight", "doc_id", "n_shingles", "branch")
        )
        doc, other = col("own"), col("other")
        salt = pmod(xxhash64("region", "doc_id"), ceil(col("count") / _LANE_SIZE))
        window = Window.partitionBy("region", when(col("crowded"), salt)).orderBy(
            "branch", doc
        )
        following = collect_list(doc).over(window.rowsBetween(1, self.leaf_size - 1))
        neighbours = leaves.withColumn("following", following)

        sparse = neighbours.where("NOT crowded").select(
            doc, explode("following").alias("other")
        )
        sparse = sparse.where("own.weight = 0 OR other.weight = 0")
        adjacent = neighbours.where("crowded").select(
            doc, get("following", 0).alias("other")
        )
        common_prefix_length = sum(
            (_prefix(doc["branch"], n) == _prefix(other["branch"], n)).cast("int")
            for n in range(1, self.depth - self.min_depth + 1)
        )
        nearest = adjacent.groupBy("own.doc_id").agg(
            F.max(struct(common_prefix_length, other, doc)).alias("best")
        )
        dense = leaves.where("crowded")
        representatives = join_dimension(
            dense, dense.groupBy("region").agg(F.max(doc).alias("other")), "region"
        )

        pairs = sparse.union(nearest.select("best.own", "best.other"))
        pairs = pairs.union(representatives.select(doc, other))
        sizes = (doc["n_shingles"], other["n_shingles"])
        return (
            pairs.where(doc["doc_id"] != other["doc_id"])
            .where(least(*sizes) + 1 > self.similarity * greatest(*sizes))
            .select(
                least(doc, other)["doc_id"].alias("doc_id"),
                greatest(doc, other)["doc_id"].alias("other_id"),
            )
            .distinct()
        )


def _prefix(label: Column, n_values: int) -> Column:
    return substring(label, 1, _VALUE_BYTES * n_values)
