"""A byte-level BPE vocabulary, read from a tokenizer file in the `tokenizers` JSON format."""

import json
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from criticlens.llm.kernels.merges import MergeTable
from criticlens.llm.kernels.ragged import Ragged

# Default word pattern for byte-level pre-tokenizers that don't specify one.
_BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class PreTokenizer:
    """Normalises text and splits it into words that BPE encodes independently.

    Python and the `tokenizers` library use different Unicode versions, but agree on all Unicode 3.2
    characters. Text containing newer characters falls back to the slower library implementation.
    """

    def __init__(self, config: dict):
        self._normalisers = _steps(config["normalizer"], "normalizers")
        *splits, byte_level = _steps(config["pre_tokenizer"], "pretokenizers") or [{}]
        match splits, byte_level:
            case [], {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }:
                self._word = regex.compile(_BYTE_LEVEL_WORDS)
            case (
                [
                    {
                        "type": "Split",
                        "behavior": "Removed",
                        "invert": True,
                        "pattern": pattern,
                    }
                ],
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ):
                self._word = regex.compile(pattern["Regex"])
            case _:
                raise ValueError(
                    "Only byte-level pre-tokenisers with one pattern are supported."
                )
        self.keeps_all = not self._normalisers and not splits
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = Tokenizer.from_str(json.dumps(config | empty_model))

    def words(self, text: str) -> list[str]:
        if text.isascii() or "Cn" not in map(unicodedata.ucd_3_2_0.category, set(text)):
            return self._word.findall(self._normalised(text))
        if self._normalisers:
            text = self._library.normalizer.normalize_str(text)
        return [
            text[a:b]
            for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _normalised(self, raw_text: str) -> str:
        text = raw_text
        for step in self._normalisers:
            match step:
                case {"type": "NFC"}:
                    text = unicodedata.normalize("NFC", text)
                case {"type": "Lowercase"}:
                    # Match per-character lowercasing, which never produces a word-final sigma.
                    text = text.replace("Σ", "σ").lower()
                case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
                    text = regex.sub(r"\s{2,}|[^\S ]", " ", text)
                case _:
                    return self._library.normalizer.normalize_str(raw_text)
        return text


def _steps(config: dict | None, key: str) -> list[dict]:
    return config.get(key, [config]) if config else []


def _byte_characters() -> list[str]:
    """Map bytes to token characters: visible Latin-1 is unchanged, and the rest start at U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE encoder and decoder.

    `byte_ids[0]` maps a word's non-final bytes to symbol ids, and `byte_ids[1]` its final byte.
    Decoding looks up each id in `spellings` and joins the results with `separator`.
    """

    splitter: PreTokenizer
    byte_ids: np.ndarray
    merges: MergeTable
    special: dict[str, int]
    spellings: pa.Array
    separator: bytes

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file. Raise ValueError on unsupported settings that affect token ids."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            model["type"] != "BPE"
            or decoder not in (None, "ByteLevel")
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            or any(token[flag] for token in added_tokens for flag in unsupported_flags)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

        ids = model["vocab"]
        byte_chars = _byte_characters()
        suffixes = ("", model.get("end_of_word_suffix") or "")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            token_id: (
                token.translate(char_to_byte).encode("latin-1")
                if decoder
                else token.encode()
            )
            for token, token_id in ids.items()
            if token not in special_tokens
        } | {token_id: token.encode() for token, token_id in special_tokens.items()}
        return cls(
            PreTokenizer(config),
            np.array(
                [[ids[char + suffix] for char in byte_chars] for suffix in suffixes],
                np.int32,
            ),
            MergeTable.of(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
            ),
            special_tokens,
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ]
            ),
            b"" if decoder else b" ",
        )

    def __len__(self) -> int:
        return len(self.spellings)

    @property
    def is_lossless(self) -> bool:
        """Whether every text round-trips exactly through encoding and decoding."""
        return (
            self.splitter.keeps_all
            and not self.separator
            and np.array_equal(*self.byte_ids)
        )

    def with_reserved(self, tokens: Sequence[str]) -> "Vocabulary":
        """Append reserved tokens, whose ids can be decoded but are never produced by encoding."""
        reserved = pa.array([token.encode() for token in tokens])
        return replace(self, spellings=pa.concat_arrays([self.spellings, reserved]))

    def encode(self, texts: pa.Array, match_special: bool = True) -> Ragged:
        """Encode texts as token ids, running BPE once per distinct word. Nulls yield no tokens."""
        special_tokens = self.special if match_special else {}
        longest_first = sorted(special_tokens, key=len, reverse=True)
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first))})"
        )
        words, text_offsets = [], [0]
        for text in texts.fill_null("").to_pylist():
            for i, part in enumerate(
                special_pattern.split(text) if special_tokens else [text]
            ):
                words += [part] if i % 2 else self.splitter.words(part)
            text_offsets.append(len(words))
        dict_encoded = pa.array(words, pa.string()).dictionary_encode()
        merged = self.merges.merge(
            self._symbols(dict_encoded.dictionary, special_tokens)
        )
        ids = merged.take(dict_encoded.indices.to_numpy())
        return Ragged(ids.values, ids.offsets[text_offsets])

    def _symbols(self, words: pa.Array, special_tokens: dict[str, int]) -> Ragged:
        """Return each word's base symbols: one per byte, or a single id for a special token."""
        word_bytes = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode(), np.uint8
        )
        symbols = Ragged.of_lengths(
            self.byte_ids[0, word_bytes], pc.binary_length(words).to_numpy()
        )
        last_byte_idx = symbols.offsets[1:] - 1
        symbols.values[last_byte_idx] = self.byte_ids[1, word_bytes[last_byte_idx]]
        for token, token_id in special_tokens.items():
            if (row := words.index(token).as_py()) >= 0:
                symbols[row][:] = -1
                symbols[row][0] = token_id
        return symbols.where(symbols.values >= 0)

    def decode(self, ids: Ragged) -> list[str]:
        """Decode ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(self)))
        tokens = self.spellings.take(valid_ids.values.astype(np.int32))
        token_lists = pa.ListArray.from_arrays(
            valid_ids.offsets.astype(np.int32), tokens
        )
        joined = pc.binary_join(token_lists, self.separator).to_pylist()
        return [text_bytes.decode(errors="replace") for text_bytes in joined]
