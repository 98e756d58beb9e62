"""A pretrained sentence encoder loaded from tables: subword vectors and one transformer layer."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, size

from criticlens.errors import JobError
from criticlens.kernels.arrays import to_list_array, normalize_rows
from criticlens.kernels.transformer import UNKNOWN, encode_subwords, sum_pool_outputs

# Limit the model size, because the whole model is sent to every task.
MAX_WEIGHTS = 30_000_000


@dataclass(frozen=True, eq=False)
class SentenceEncoder:
    """Single-layer transformer encoder. `pieces` maps each subword to its row in `vectors`.

    In `weights`, P holds the positional embeddings for a window, Q, K and V are the attention
    projections, and A and B are the feed-forward matrices.
    """

    pieces: dict[str, int]
    vectors: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def load(
        cls, encoder_pieces: DataFrame, encoder_matrices: DataFrame
    ) -> "SentenceEncoder":
        """Load a model, validating that its weights are complete, correctly shaped and finite."""
        sizes = encoder_pieces.select(size("vector").alias("n"))
        total = (
            sizes.union(encoder_matrices.select(size("weights")))
            .agg(F.sum("n"))
            .first()[0]
        )
        _require((total or 0) <= MAX_WEIGHTS, f"has more than {MAX_WEIGHTS} weights")

        subwords, rows = (
            column.to_numpy() for column in encoder_pieces.toArrow().columns
        )
        _require(UNKNOWN in subwords, f"lacks the piece {UNKNOWN}")
        dim = np.size(rows[0])
        _require(
            all(np.shape(row) == (dim,) for row in rows),
            "has vectors of unequal length",
        )
        weights, matrices = {}, encoder_matrices.toArrow()
        for name, n_cols, values in zip(
            *(column.to_numpy() for column in matrices.columns)
        ):
            _require(
                n_cols > 0 and np.size(values) % n_cols == 0,
                f"has a ragged matrix {name}",
            )
            weights[name] = np.array(values, float).reshape(-1, n_cols)
        for name in "PQKVAB":
            _require(np.size(weights.get(name, [])) > 0, f"lacks the matrix {name}")

        ffn_dim = weights["A"].shape[1]
        shapes = {
            "P": (len(weights["P"]), dim),
            "A": (dim, ffn_dim),
            "B": (ffn_dim, dim),
        }
        for name in "PQKVAB":
            has_valid_shape = weights[name].shape == shapes.get(name, (dim, dim))
            _require(has_valid_shape, f"has a matrix {name} of the wrong shape")
        vectors = np.stack(rows).astype(float)
        is_finite = all(
            np.isfinite(values).all() for values in (vectors, *weights.values())
        )
        _require(is_finite, "has weights that are not finite")
        return cls({subword: i for i, subword in enumerate(subwords)}, vectors, weights)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `piece_count` and a unit-length `embedding`, computed over the full `text_cleaned`.

        Texts without words get a zero vector. No shuffle is required.
        """
        pieces = self.pieces
        vectors = self.vectors
        weights = self.weights

        @arrow_udf("piece_count int, embedding array<double>")
        def embed_texts(texts: pa.Array) -> pa.Array:
            ids = encode_subwords(texts, pieces)
            embeddings = to_list_array(
                normalize_rows(sum_pool_outputs(ids, vectors, weights))
            )
            field_names = ["piece_count", "embedding"]
            return pa.StructArray.from_arrays(
                [ids.value_lengths(), embeddings], field_names
            )

        encoded = df.withColumn("encoded", embed_texts("text_cleaned"))
        return encoded.select("*", "encoded.*").drop("encoded")


def _require(condition: bool, reason: str) -> None:
    if not condition:
        raise JobError(f"The sentence model {reason}.")
