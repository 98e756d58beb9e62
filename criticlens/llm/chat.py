"""Format conversations as token ids with a loss mask.

Roles and texts are tokenized separately, with reserved token ids inserted between them. This
prevents text from injecting a turn boundary and ensures that no token spans a mask boundary.
"""

import re
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
)

from criticlens.llm.batches import map_slices
from criticlens.llm.expressions import null_to_empty
from criticlens.llm.kernels.ragged import Ragged
from criticlens.llm.kernels.vocabulary import Vocabulary

# A turn has six segments: two markers, the role, a marker, the text and a marker.
_SEGMENTS, _TEXT = 6, 4


@dataclass(frozen=True)
class Template:
    """Control strings that delimit a turn, by default `<s>[INST]role[/INST]text</s>`."""

    turn_start: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self):
        if any(len(marker) < 2 or "\\" in marker for marker in astuple(self)):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each control string."""
        patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in astuple(self)
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes added by `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


@dataclass(frozen=True)
class ChatFormatter:
    """Convert (conv_id, turn, role, text) rows into training sequences.

    The loss mask covers the texts of `trained_role`, plus their end markers if `train_on_end` is set.
    """

    vocabulary: Vocabulary
    template: Template = Template()
    trained_role: str = "assistant"
    train_on_end: bool = False
    turns_per_part: int = 256

    def __post_init__(self):
        if not self.vocabulary.is_lossless:
            raise ValueError(
                "Chat formatting needs a vocabulary that decodes texts exactly."
            )

    def format(self, turns: DataFrame) -> DataFrame:
        """Return (conv_id, part, ids, loss_mask) rows with at most `turns_per_part` turns each.

        Concatenating the parts in order gives the full conversation. Turns are bucketed by turn
        number, and buckets that overflow due to repeated numbers are split further, so even a very
        long conversation is distributed across tasks.

        Turns are sorted by number (nulls last), then by role and text. Duplicate rows are kept as
        separate turns. A null role or text is treated as empty, and null ids form one conversation.
        Texts are never truncated, other columns are ignored, and empty input produces no rows.
        """
        part_size = self.turns_per_part
        turn = struct(
            coalesce("turn", lit(2**63 - 1)).alias("number"),
            null_to_empty("role").alias("role"),
            null_to_empty("text").alias("text"),
        )
        bucket = floor(turn["number"] / part_size).alias("stretch")
        row_index = (
            row_number().over(Window.partitionBy("conv_id", "stretch").orderBy("turn"))
            - 1
        )
        parts = (
            turns.select("conv_id", bucket, turn.alias("turn"))
            .withColumn("piece", floor(row_index / part_size))
            .groupBy("conv_id", "stretch", "piece")
            .agg(sort_array(collect_list("turn")).alias("turns"))
            .withColumn("part", struct("stretch", "piece"))
        )

        def escape_turn(turn: Column) -> Column:
            return struct(
                self.template.escape(turn["role"]).alias("role"),
                self.template.escape(turn["text"]).alias("text"),
                (turn["role"] == self.trained_role).alias("trained"),
            )

        return_type = "ids array<int>, loss_mask array<boolean>"
        sequence = map_slices(
            transform("turns", escape_turn), self._assemble, return_type
        )
        return parts.withColumn("sequence", sequence).select(
            "conv_id", "part", "sequence.*"
        )

    def read_back(self, sequences: DataFrame) -> DataFrame:
        """Decode `turns`, `loss_text` and `formatted` using only the token ids and loss mask."""
        return_type = "turns array<struct<role:string, text:string>>, loss string, formatted string"
        parsed = map_slices(struct("ids", "loss_mask"), self._parse, return_type)

        def unescape_turn(turn: Column) -> Column:
            return struct(
                *(self.template.unescape(turn[k]).alias(k) for k in ("role", "text"))
            )

        return sequences.withColumn("parsed", parsed).select(
            "conv_id",
            "part",
            transform("parsed.turns", unescape_turn).alias("turns"),
            self.template.unescape(col("parsed.loss")).alias("loss_text"),
            "parsed.formatted",
        )

    def _assemble(self, parts: pa.ListArray) -> pa.Array:
        turns = parts.flatten()
        roles, texts, is_trained = turns.flatten()
        encoded = self.vocabulary.encode(
            pa.concat_arrays([roles, texts]), match_special=False
        )
        marker_ids = np.arange(4, dtype=np.int32) + len(self.vocabulary)
        # Segment layout: the four markers, then all roles, then all texts.
        segments = Ragged.of_lengths(
            np.r_[marker_ids, encoded.values], np.r_[[1] * 4, encoded.lengths]
        )
        role_idx = 4 + np.arange(len(turns))
        order = np.stack(
            np.broadcast_arrays(0, 1, role_idx, 2, role_idx + len(turns), 3), axis=1
        )
        tokens = segments.take(order.ravel())

        loss_segments = (
            np.flatnonzero(is_trained.to_numpy(zero_copy_only=False)) * _SEGMENTS
            + _TEXT
        )
        mask_deltas = np.zeros(len(tokens.values) + 1, np.int8)
        mask_deltas[tokens.offsets[loss_segments]] += 1
        mask_deltas[tokens.offsets[loss_segments + 1 + self.train_on_end]] -= 1
        mask = np.cumsum(mask_deltas[:-1]) > 0

        offsets = tokens.offsets[
            np.r_[0, np.cumsum(parts.value_lengths().to_numpy())] * _SEGMENTS
        ]
        columns = [
            Ragged(values, offsets).to_arrow() for values in (tokens.values, mask)
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "loss_mask"])

    def _parse(self, sequences: pa.StructArray) -> pa.Array:
        ids, mask = map(Ragged.from_arrow, sequences.flatten())
        decode = self.vocabulary.with_reserved(astuple(self.template)).decode
        is_marker = ids.values >= len(self.vocabulary)
        marker_idx = np.flatnonzero(is_marker)
        segments = decode(
            Ragged(ids.values, np.r_[marker_idx, len(ids.values)]).where(~is_marker)
        )
        turns = pa.StructArray.from_arrays(
            [segments[1::4], segments[2::4]], ["role", "text"]
        )
        turn_offsets = (np.searchsorted(marker_idx, ids.offsets) // 4).astype(np.int32)
        columns = [
            pa.ListArray.from_arrays(turn_offsets, turns),
            decode(ids.where(mask.values)),
            decode(ids),
        ]
        return pa.StructArray.from_arrays(columns, ["turns", "loss", "formatted"])
