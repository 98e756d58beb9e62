"""Pearson correlations between columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from criticlens.functions.numeric import clip
from criticlens.sources.tables import create_local_dataframe


def compute_correlations(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Compute Pearson correlations in a single scan, returning one row per column pair.

    Each pair uses the `pair_count` rows where both columns are non-null. The correlation is null
    if either column is constant over those rows.
    """
    requested_pairs = list(pairs)
    unique_pairs = list(dict.fromkeys(tuple(sorted(pair)) for pair in requested_pairs))
    indexed_pairs = [
        (unique_pairs.index(tuple(sorted(pair))), *pair) for pair in requested_pairs
    ]
    pair_values = array(
        *(
            struct(col(a).cast("double").alias("a"), col(b).cast("double").alias("b"))
            for a, b in unique_pairs
        )
    )
    # Compare min and max, since floating-point error can give a constant column a tiny variance.
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), sqrt(var_pop("a") * var_pop("b")))
    correlations = (
        df.select(posexplode(pair_values).alias("pair", "sides"))
        .select("pair", "sides.*")
        .dropna()
        .groupBy("pair")
        .agg(
            count("*").alias("pair_count"),
            when(both_vary, clip(pearson, -1.0, 1.0)).alias("correlation"),
        )
    )
    schema = "pair int, feature_a string, feature_b string"
    pairs_df = create_local_dataframe(df.sparkSession, indexed_pairs, schema)
    return (
        pairs_df.join(correlations, "pair", "left")
        .drop("pair")
        .fillna(0, ["pair_count"])
    )
