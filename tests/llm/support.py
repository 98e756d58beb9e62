"""Synthetic documents for testing the corpus operators."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from criticlens.llm.tables import SCHEMAS
from criticlens.sources.tables import create_local_dataframe

SYLLABLES = {
    "aa": "ka ri to mu sen lo pa ne vi du gar ho".split(),
    "bb": "sch wel ück str ach ig öm pf zy qua bex jü".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\none\n\n",
    "😴 İstanbul ΟΔΟΣ é ﬁ no break\x85\x1c ﻿\x00   IT'S 42",
    "#*$%&|<> \\ $1 \\\\",
    "x" * 30_000,
    "again and " * 20_000,
]


def generate_prose(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate sentences in a synthetic language."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        f"{' '.join(words[i : i + 9]).capitalize()}." for i in range(0, num_words, 9)
    )


def replace_words(text: str, positions, seed: int = 0) -> str:
    """Replace the words at the given positions with new ones."""
    return " ".join(
        f"new{seed}x{i}" if i in positions else w for i, w in enumerate(text.split())
    )


def table(spark, name: str, rows) -> DataFrame:
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def documents(
    spark, texts, lang: str | None = "aa", source: str | None = "web"
) -> DataFrame:
    """Build a documents DataFrame from texts (numbered from 0) or (doc_id, text) pairs."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return table(spark, "documents", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    names = (
        "row document key _key count n x start end value words spans first cell hashed group point "
        "part turns rank digest size item kept draw wanted token tokens step component"
    )
    return df.withColumns(
        {name: lit("extra") for name in [*names.split(), "dotted.name"]}
    )
