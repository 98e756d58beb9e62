"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
)

from criticlens.operators.joins import join_dimension
from criticlens.sources.files import materialise


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to `root`, its component's minimum id.

    Each iteration uses only aggregations and joins, so no task holds a full adjacency list. The
    iteration count is logarithmic in component size, and each is materialised to truncate lineage.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    while True:
        edges = materialise(edges.where("node != root").distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_stars(_large_stars(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n"), bool_or("points").alias("points")
    )
    return degrees.where("points AND n > 1").count() == 0


def _large_stars(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return join_dimension(edges, min_roots, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return join_dimension(edges, _min_root_per_node(edges), "node").select(
        explode(array("node", "root")).alias("node"), col("lowest").alias("root")
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def relabel_with_roots(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each id in `column` with the root of its component."""
    joined = join_dimension(df, components.withColumnRenamed("node", column), column)
    return joined.withColumn(column, coalesce("root", column)).drop("root")
