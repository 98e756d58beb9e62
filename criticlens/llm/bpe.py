"""BPE encoding and decoding that matches the output of the `tokenizers` library.

Rows are processed within their partition, with no shuffle. Each task deduplicates the words in a
few megabytes of text and applies BPE merges to them as a batch; see `kernels/merges.py`.

Null or empty text encodes to an empty array, and a null id array decodes to an empty string.
Encoding is deterministic and does not truncate, pad or add special tokens.
"""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column

from criticlens.errors import MissingInputError
from criticlens.llm.batches import map_slices
from criticlens.llm.kernels.ragged import Ragged
from criticlens.llm.kernels.vocabulary import Vocabulary

# Larger slices have a higher share of duplicate words, which skip the BPE merge step.
_SLICE_BYTES = 3 << 20


def load_vocabulary(file_name: str, directory: str | None = None) -> Vocabulary:
    """Load a tokenizer file from `directory` (default: the TOKENIZER_DIR environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {file_name}."
        )
    return Vocabulary.load(Path(directory) / file_name)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids. Special token strings in the text map to their own ids."""
    return map_slices(
        text,
        lambda texts: vocabulary.encode(texts).to_arrow(),
        "array<int>",
        _SLICE_BYTES,
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens. Null and unknown ids are skipped."""
    return map_slices(
        ids, lambda id_lists: vocabulary.decode(Ragged.from_arrow(id_lists)), "string"
    )


def encode_and_decode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode and decode text in one pass, returning a struct of `ids`, `ids_sha256` and `decoded`.

    The checksum is computed over the ids serialised as little-endian unsigned 32-bit integers.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        checksums = [
            hashlib.sha256(ids[row].astype("<u4")).hexdigest()
            for row in range(len(ids))
        ]
        columns = [
            ids.to_arrow(),
            pa.array(checksums),
            pa.array(vocabulary.decode(ids)),
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "ids_sha256", "decoded"])

    return_type = "ids array<int>, ids_sha256 string, decoded string"
    return map_slices(text, round_trip, return_type, _SLICE_BYTES)
