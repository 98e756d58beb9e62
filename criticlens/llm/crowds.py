"""Exact similarity join to find edges that LSH candidate pairs miss in dense regions.

Prefix filtering requires similar sets to share one of their rarest shingles (Xiao et al., 2008).
Most documents in a dense region are pruned by this filter or are already connected. The rest are
compared in block pairs of bounded size, each emitting only enough edges to connect its matches.
The cost is quadratic only when many texts share their rarest shingles but remain unconnected.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from criticlens.llm.kernels.minhash import component_labels, similar_pairs
from criticlens.llm.kernels.ragged import Ragged
from criticlens.operators.joins import join_dimension
from criticlens.sources.files import materialise

# Approximate limits on sets and shingles per block. Blocks are compared two at a time.
BLOCK_SETS, BLOCK_SHINGLES = 256, 1 << 18


def find_cross_component_edges(members: DataFrame, min_percent: int) -> DataFrame:
    """Find edges between components from materialised (set_id, component, size, shingles) rows."""

    def find_edges(table: pa.Table) -> pa.Table:
        sets = Ragged.from_arrow(table["shingles"].combine_chunks())
        labels = component_labels(similar_pairs(sets, min_percent))
        return pa.table(
            {"component": table["component"], "other": table["component"].take(labels)}
        )

    block_pairs = _block_pairs(materialise(_candidate_groups(members, min_percent)))
    return (
        block_pairs.join(members.select("set_id", "component", "shingles"), "set_id")
        .groupBy("group", "low", "high")
        .applyInArrow(find_edges, "component long, other long")
    )


def _candidate_groups(members: DataFrame, min_percent: int) -> DataFrame:
    """Group sets so that any two similar sets from different components share a group."""
    postings = members.select(
        "set_id", "component", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = postings.groupBy("shingle").count().where("count > 1")
    # Upper bound on the overlap of two sets if this is the rarest shingle they share.
    max_overlap = row_number().over(
        Window.partitionBy("set_id").orderBy(desc("count"), "shingle")
    )
    prefixes = materialise(
        join_dimension(postings, shared_shingles, "shingle", how="inner")
        .withColumn("most", max_overlap)
        .where(100 * col("most") >= min_percent * col("size"))
    )
    min_sizes = prefixes.groupBy("shingle").agg(F.min("size").alias("smallest"))
    candidates = join_dimension(prefixes, min_sizes, "shingle").where(
        (100 + min_percent) * col("most")
        >= min_percent * (col("size") + col("smallest"))
    )
    shingle_groups = candidates.groupBy("shingle").agg(
        F.min("set_id").alias("group"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    grouped = join_dimension(
        candidates, shingle_groups.where("mixed"), "shingle", how="inner"
    )
    return grouped.select("group", "set_id", "component", "size").distinct()


def _block_pairs(groups: DataFrame) -> DataFrame:
    """Split each group into blocks and pair them, skipping pairs within its largest component."""
    load = F.sum(greatest(col("size") / BLOCK_SHINGLES, lit(1 / BLOCK_SETS)))
    block_counts = (
        groups.groupBy("group", "component")
        .agg(load.alias("load"))
        .groupBy("group")
        .agg(
            F.max(struct("load", "component"))["component"].alias("largest"),
            ceil(F.max("load")).alias("settled"),
            ceil(F.sum("load") - F.max("load")).alias("open"),
        )
    )
    not_in_largest = expr("component != largest")
    n_other = col("open")
    n_largest = col("settled")
    block_in_largest = n_other + pmod("set_id", n_largest)
    block = when(not_in_largest, pmod("set_id", n_other)).otherwise(block_in_largest)
    last_partner = when(not_in_largest, n_other + n_largest).otherwise(n_other) - 1
    return (
        join_dimension(groups, block_counts, "group")
        .withColumn("partner", explode(sequence(lit(0), last_partner)))
        .select(
            "group",
            "set_id",
            least(block, "partner").alias("low"),
            greatest(block, "partner").alias("high"),
        )
    )
