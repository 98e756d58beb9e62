"""Dictionary lookups for arrays of words."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from criticlens.operators.joins import join_dimension

# Dictionaries up to this size are inlined as a literal in the query plan; larger ones are joined.
MAX_INLINE_ENTRIES = 1000


def with_dictionary_entries(
    df: DataFrame,
    key: str,
    words: Column,
    dictionary: DataFrame,
    max_inline_entries: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Add `entries`: the dictionary entry for each element of `words`, or null if it has none.

    Args:
        df: One row per text.
        key: The column that uniquely identifies a row.
        words: An array of the strings to look up.
        dictionary: Two string columns, the word and its entry. May contain duplicate rows.
        max_inline_entries: The maximum dictionary size to inline, which avoids a shuffle.
    """
    lookup_df = dictionary.toDF("word", "entry").distinct()
    entry_by_word = dict(lookup_df.limit(max_inline_entries + 1).collect())
    if len(entry_by_word) > max_inline_entries:
        return _join_dictionary_entries(df, key, words, lookup_df)
    lookup_map = from_json(lit(json.dumps(entry_by_word)), "map<string,string>")
    # Check membership first: Spark scans a map linearly, but uses a hash set for a long IN list.
    entries = transform(
        words, lambda word: when(word.isin(list(entry_by_word)), lookup_map[word])
    )
    return df.withColumn("entries", entries)


def _join_dictionary_entries(
    df: DataFrame, key: str, words: Column, dictionary: DataFrame
) -> DataFrame:
    occurrences = df.select(key, posexplode(words).alias("position", "word"))
    ordered_entries = sort_array(collect_list(struct("position", "entry")))["entry"]
    entries_df = (
        join_dimension(occurrences, dictionary, "word")
        .groupBy(key)
        .agg(ordered_entries.alias("entries"))
    )
    return df.join(entries_df, key, "left").withColumn(
        "entries", coalesce("entries", array())
    )
