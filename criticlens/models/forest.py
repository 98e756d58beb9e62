"""Isolation forest with distributed sampling, tree training and scoring on Spark."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    explode_outer,
    lit,
    pmod,
    sequence,
    size,
    transform,
)

from criticlens.errors import NotFittedError
from criticlens.functions.numeric import seeded_hash
from criticlens.kernels.arrays import to_matrix
from criticlens.kernels.trees import Tree, expected_path_length, grow_tree, path_lengths
from criticlens.settings import SEED

_TREE_SCHEMA = "tree bigint, features array<bigint>, cuts array<double>, path_lengths array<double>"


@dataclass(frozen=True, eq=False)
class IsolationForest:
    """Ensemble of random trees, each fitted on `sample_size` rows. Anomalies have shorter paths."""

    trees: int = 200
    sample_size: int = 256
    seed: int = SEED
    usual_length: float = 0.0
    features: np.ndarray | None = None
    cuts: np.ndarray | None = None
    path_lengths: np.ndarray | None = None

    def fit(
        self, df: DataFrame, key: str, vector: Column, n_rows: int
    ) -> "IsolationForest":
        """Fit the trees on the feature `vector` of `n_rows` rows. `key` must be unique."""
        sample_size = min(self.sample_size, n_rows)
        seed = self.seed
        max_depth = math.ceil(math.log2(max(sample_size, 2)))

        def fit_tree(group_key: tuple[pa.Scalar], candidates: pa.Table) -> pa.Table:
            tree_id = group_key[0].as_py()
            sample_indices = np.argsort(candidates["draw"].to_numpy())[:sample_size]
            sample = to_matrix(candidates["point"])[sample_indices]
            tree = grow_tree(sample, max_depth, np.random.default_rng([seed, tree_id]))
            return pa.table(
                {"tree": [tree_id], **{k: [v] for k, v in tree._asdict().items()}}
            )

        trees = (
            self._candidates(df, key, vector, n_rows)
            .groupBy("tree")
            .applyInArrow(fit_tree, _TREE_SCHEMA)
            .toArrow()
            .sort_by("tree")
        )
        arrays = {
            n: to_matrix(trees[n]) if n_rows else np.zeros((0, 0)) for n in Tree._fields
        }
        return replace(self, usual_length=expected_path_length(sample_size), **arrays)

    def _candidates(
        self, df: DataFrame, key: str, vector: Column, n_rows: int
    ) -> DataFrame:
        """Oversample rows for each tree, with a `draw` sort key for selecting the final sample.

        Rows are hashed by key into evenly sized buckets. Each bucket is a uniform sample, and each
        tree uses one. Small inputs are hashed in several rounds. Regardless of input size, only a
        few hundred rows per tree are shuffled, and only their feature vectors are computed.
        """
        # Target eight standard deviations above the sample size so that no bucket is too small.
        bucket_size = (4 + math.sqrt(16 + self.sample_size)) ** 2
        n_buckets = max(1, int(n_rows / bucket_size))
        rounds = sequence(lit(0), lit(math.ceil(self.trees / n_buckets) - 1))
        bucket_ids = transform(
            rounds,
            lambda i: i * n_buckets
            + pmod(seeded_hash(i, key, seed=self.seed), n_buckets),
        )
        return (
            df.withColumn(
                "trees", F.filter(bucket_ids, lambda tree_id: tree_id < self.trees)
            )
            .where(size("trees") > 0)
            .select(key, "trees", vector.alias("point"))
            .withColumn("tree", explode_outer("trees"))
            .select(
                "tree", "point", seeded_hash(key, "tree", seed=self.seed).alias("draw")
            )
        )

    def normality(self, vector: Column) -> Column:
        """Score a feature vector from -1 (most anomalous) to 0. Inliers score near -0.5."""
        return self.normality_of(to_matrix, vector)

    def normality_of(
        self, featurise: Callable[..., np.ndarray], *columns: Column | str
    ) -> Column:
        """Compute `normality` on the features that `featurise` builds per batch of `columns`."""
        if self.features is None:
            raise NotFittedError("The forest has not been fitted.")
        if not self.usual_length:
            return lit(-0.5)
        trees = Tree(self.features, self.cuts, self.path_lengths)
        expected_len = self.usual_length

        @arrow_udf("double")
        def isolation_score(*arrays: pa.Array) -> pa.Array:
            total_len = path_lengths(trees, featurise(*arrays))
            return pa.array(-np.exp2(-total_len / (len(trees.cuts) * expected_len)))

        return isolation_score(*columns)
