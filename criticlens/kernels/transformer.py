"""WordPiece tokenisation and a single transformer layer for a batch of texts."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UNKNOWN, CONTINUATION = "[UNK]", "##"
# Maximum number of subwords per forward pass.
_SUBWORDS_PER_BATCH = 8192


def encode_subwords(texts: pa.Array, vocabulary: Mapping[str, int]) -> pa.ListArray:
    """Encode each text as subword ids, tokenising each distinct word once per batch."""
    max_length = max(map(len, vocabulary))

    def encode_word(word: str) -> list[int]:
        ids, start = [], 0
        while start < len(word):
            prefix, ends = CONTINUATION if start else "", range(
                start + max_length, start, -1
            )
            end = next(
                (end for end in ends if prefix + word[start:end] in vocabulary), None
            )
            if end is None:
                return [vocabulary[UNKNOWN]]
            ids.append(vocabulary[prefix + word[start:end]])
            start = end
        return ids

    words = pc.split_pattern(texts.fill_null(""), " ")
    encoded = words.flatten().dictionary_encode()
    ids_by_word = pa.array(
        map(encode_word, encoded.dictionary.to_pylist()), pa.list_(pa.int32())
    )
    subword_ids = ids_by_word.take(encoded.indices)
    return pa.ListArray.from_arrays(
        subword_ids.offsets.take(words.offsets), subword_ids.flatten()
    )


def sum_pool_outputs(
    sequences: pa.ListArray, embeddings: np.ndarray, weights: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Sum-pool the layer's token outputs across all windows of each subword sequence."""
    ids = sequences.flatten().to_numpy()
    offsets = sequences.offsets.to_numpy()
    window_size = len(weights["P"])
    row_indices = np.arange(len(sequences)).repeat(np.diff(offsets))
    starts = np.flatnonzero(
        (np.arange(len(ids)) - offsets[row_indices]) % window_size == 0
    )
    lengths = np.diff(starts, append=len(ids))
    sums = np.zeros((len(sequences), embeddings.shape[1]))
    # Bucket windows by length so they can be stacked without padding or an attention mask.
    for length in np.unique(lengths):
        bucket_starts = starts[lengths == length]
        for batch_starts in np.array_split(
            bucket_starts, len(bucket_starts) * length // _SUBWORDS_PER_BATCH + 1
        ):
            inputs = (
                embeddings[ids[batch_starts[:, None] + np.arange(length)]]
                + weights["P"][:length]
            )
            np.add.at(
                sums, row_indices[batch_starts], _layer(inputs, weights).sum(axis=1)
            )
    return sums


def _layer(inputs: np.ndarray, weights: Mapping[str, np.ndarray]) -> np.ndarray:
    queries, keys, values = (inputs @ weights[name] for name in "QKV")
    scores = queries @ keys.swapaxes(1, 2) / np.sqrt(inputs.shape[2])
    attention = np.exp(scores - scores.max(axis=2, keepdims=True))
    hidden = inputs + attention / attention.sum(axis=2, keepdims=True) @ values
    return hidden + np.maximum(hidden @ weights["A"], 0) @ weights["B"]
