"""Vectorised 64-bit hashing of words and word n-grams for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from criticlens.llm.kernels.ragged import Ragged

# Fibonacci hashing constant (2**64 / golden ratio): an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace and hash its words. Null texts yield no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten().dictionary_encode()
    unique_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    codes = Ragged(words.indices.to_numpy(), word_lists.offsets.to_numpy())
    codes = codes.where(codes.values != words.dictionary.index("").as_py())
    return Ragged(hashes.view(np.int64)[codes.values], codes.offsets)


def ngram_hashes(words: Ragged, n: int, keep_short: bool = False) -> Ragged:
    """Hash each text's word n-grams. With `keep_short`, shorter non-empty texts yield one hash."""
    hashes = words.values.view(np.uint64)
    lengths = words.lengths
    remaining = np.repeat(words.offsets[1:], lengths) - np.arange(len(hashes))
    ngrams = hashes.copy()
    for step in range(1, n):
        ngrams *= HASH_MULTIPLIER
        ngrams ^= ngrams >> np.uint64(32)
        ngrams[:-step] += hashes[step:] * (remaining[:-step] > step)
    is_valid = remaining >= n
    if keep_short:
        is_valid[words.offsets[:-1][lengths > 0]] = True
    return Ragged(ngrams.view(np.int64), words.offsets).where(is_valid)
