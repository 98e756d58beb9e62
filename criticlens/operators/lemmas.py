"""Dictionary-based lemmatisation of English text.

The dictionary lists headwords and irregular forms. Regular inflections are generated from the
headwords by rule, so every lemma comes from the dictionary; out-of-vocabulary words are left
unchanged. Ambiguous forms are resolved by using the preceding word as a part-of-speech (POS) cue:
'they are ending' yields the verb 'end', while 'the ending' keeps the noun. Otherwise, the most
frequent candidate is used. Each review is lemmatised independently.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    length,
    lit,
    map_from_arrays,
    min_by,
    posexplode_outer,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from criticlens.functions import tokens
from criticlens.functions.numeric import fill_null
from criticlens.operators.joins import join_dimension
from criticlens.operators.wording import english_stop_words, filter_nonempty_reviews
from criticlens.sources.files import materialise

# A lexicon up to this size is broadcast; a larger one is joined to the exploded tokens.
MAX_BROADCAST_WORDS = 500_000
_SHORT_SYLLABLE_PATTERN = "(?:[^aeiou]|qu)[aeiou]([^aeiouwxy])"


def _vowel_suffix_rules(suffix: str) -> dict[str, str]:
    """Return the spelling rules for a suffix that starts with a vowel.

    A word of one short syllable doubles its final consonant. In longer words doubling depends on
    stress, so both spellings are generated.
    """
    return {
        "(.+)e": f"$1{suffix}",
        f"[^aeiou]*{_SHORT_SYLLABLE_PATTERN}": f"$0$1{suffix}",
        ".+ic": f"$0k{suffix}",
        f".+{_SHORT_SYLLABLE_PATTERN}": f"$0$1{suffix} $0{suffix}",
        ".+": f"$0{suffix}",
    }


def _e_suffix_rules(suffix: str) -> dict[str, str]:
    return {"(.*[^aeiou])y": f"$1i{suffix}", **_vowel_suffix_rules(suffix)}


_S_SUFFIX_RULES = {
    "(.*[^aeiou])y": "$1ies",
    ".+(?:[sxz]|[cs]h)": "$0es",
    ".+o": "$0s $0es",
    ".+": "$0s",
}
_PLURAL_RULES = {
    "(.+)sis": "$1ses",
    "(.*)man": "$1men $0s",
    "(.+(?:l|ea|i))fe?": "$1ves $0s",
    **_S_SUFFIX_RULES,
}
_ING_SUFFIX_RULES = {
    "(.+)ie": "$1ying",
    ".+[eoy]e": "$0ing",
    **_vowel_suffix_rules("ing"),
}
# Inflection rules by part of speech. In each rule set, the first pattern matching a headword applies.
_INFLECTIONS = {
    "noun": [_PLURAL_RULES],
    "verb": [_S_SUFFIX_RULES, _e_suffix_rules("ed"), _ING_SUFFIX_RULES],
    "adjective": [_e_suffix_rules("er"), _e_suffix_rules("est")],
}
# Words that indicate the part of speech of the next word.
_POS_CUES = {
    "determiner": (
        "a an the my your his her its our their whose every no very too so more most rather quite "
        "feel feels felt seem seems seemed"
    ),
    "subject": "i you he she it we they who has have had",
    "copula": "am is are was were be been being",
}


def lemmatise(
    reviews_df: DataFrame,
    stop_words_df: DataFrame,
    word_forms_df: DataFrame,
    sent_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return the content words (`tokens`) and their `lemmas` for each review with cleaned text.

    The lexicon is broadcast if it has at most `sent_words` entries, and joined otherwise.
    """
    stop_flags_df = (
        english_stop_words(stop_words_df).distinct().withColumn("is_stop", lit(True))
    )
    lexicon_df = materialise(
        _build_lemma_lookup(word_forms_df).join(stop_flags_df, "word", "full")
    )
    words = tokens.extract_alpha_tokens(col("text_cleaned"), shortest=1).alias("words")
    tokenised_df = filter_nonempty_reviews(reviews_df).select("review_id", words)
    if lexicon_df.count() > sent_words:
        return _lemmatise_by_join(tokenised_df, lexicon_df)
    return tokenised_df.withColumn("kept", _lemmatise_by_lookup(lexicon_df)).select(
        "review_id", "kept.*"
    )


def _lemmatise_by_lookup(lexicon_df: DataFrame) -> Column:
    """Return a struct of `tokens` and `lemmas` for the `words` column, using a broadcast lexicon.

    Each distinct word is looked up once per batch.
    """
    cue_names = [*_POS_CUES, "none"]
    cue_id_by_word = {
        word: i
        for i, cue_words in enumerate(_POS_CUES.values())
        for word in cue_words.split()
    }
    lookup_df = lexicon_df.select(
        "word", "is_stop", *(col("lemmas")[cue].alias(cue) for cue in cue_names)
    )
    broadcast_lookup = lexicon_df.sparkSession.sparkContext.broadcast(
        lookup_df.toArrow()
    )

    @arrow_udf("struct<tokens: array<string>, lemmas: array<string>>")
    def lemmatise_batch(batch: pa.Array) -> pa.Array:
        encoded_words = batch.flatten().dictionary_encode()
        vocab = encoded_words.dictionary
        word_ids = encoded_words.indices.to_numpy()
        entries = broadcast_lookup.value.take(
            pc.index_in(vocab, broadcast_lookup.value["word"])
        )
        is_content = pc.and_(
            entries["is_stop"].is_null(), pc.greater(pc.utf8_length(vocab), 1)
        )
        content_mask = is_content.to_numpy()[word_ids]
        input_offsets = np.r_[0, batch.value_lengths().to_numpy().cumsum()]
        no_cue_id = len(cue_names) - 1
        vocab_cue_ids = np.array(
            [cue_id_by_word.get(word, no_cue_id) for word in vocab.to_pylist()], int
        )
        cue_ids = np.r_[no_cue_id, vocab_cue_ids[word_ids]]
        cue_ids[input_offsets] = no_cue_id
        lemmas_by_cue = [
            pc.coalesce(entries[cue].combine_chunks(), vocab) for cue in cue_names
        ]
        lemmas = pa.concat_arrays(lemmas_by_cue).take(
            (cue_ids[:-1] * len(vocab) + word_ids)[content_mask]
        )
        offsets = np.r_[0, content_mask.cumsum()][input_offsets].astype(np.int32)
        arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (vocab.take(word_ids[content_mask]), lemmas)
        ]
        return pa.StructArray.from_arrays(arrays, ["tokens", "lemmas"])

    return lemmatise_batch("words")


def _lemmatise_by_join(tokenised_df: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    previous_word = get("words", col("position") - 1)
    cue_exprs = (
        when(previous_word.isin(cue_words.split()), cue)
        for cue, cue_words in _POS_CUES.items()
    )
    exploded_df = (
        materialise(tokenised_df)
        .select("*", posexplode_outer("words").alias("position", "word"))
        .select(
            "review_id",
            "position",
            "word",
            coalesce(*cue_exprs, lit("none")).alias("cue"),
        )
    )
    is_content = col("is_stop").isNull() & (length("word") > 1)
    lemma = coalesce(col("lemmas")[col("cue")], "word").alias("lemma")
    token_struct = when(is_content, struct("position", "word", lemma))
    # Always keep each review's first row, so a review with no content words still gets empty arrays.
    return (
        join_dimension(exploded_df, lexicon_df, "word")
        .where(is_content | (fill_null("position", 0) == 0))
        .groupBy("review_id")
        .agg(sort_array(collect_list(token_struct)).alias("kept"))
        .selectExpr("review_id", "kept.word AS tokens", "kept.lemma AS lemmas")
    )


def _build_lemma_lookup(word_forms_df: DataFrame) -> DataFrame:
    """Return one row per known `word`, with a map from the preceding POS cue to its lemma."""
    is_verb = col("pos") == "verb"
    is_noun = col("pos") == "noun"
    penalty_by_cue = {
        "determiner": is_verb,
        "subject": ~is_verb,
        "copula": when(col("form").endswith("s"), is_verb).otherwise(is_noun),
        "none": lit(False),
    }
    tie_breakers = ("by_rule", -col("frequency"), "lemma")
    best_lemmas = (
        min_by("lemma", struct(penalty, *tie_breakers))
        for penalty in penalty_by_cue.values()
    )
    candidates_df = word_forms_df.withColumn("by_rule", lit(False)).union(
        _generate_regular_forms(word_forms_df)
    )
    lemma_map = map_from_arrays(lit(list(penalty_by_cue)), array(*best_lemmas)).alias(
        "lemmas"
    )
    return (
        candidates_df.groupBy("form").agg(lemma_map).withColumnRenamed("form", "word")
    )


def _generate_regular_forms(word_forms_df: DataFrame) -> DataFrame:
    def inflect(rules: dict[str, str]) -> Column:
        rule_exprs = (
            when(
                col("lemma").rlike(f"^{pattern}$"),
                regexp_replace("lemma", f"^{pattern}$", replacement),
            )
            for pattern, replacement in rules.items()
        )
        return coalesce(*rule_exprs)

    form_exprs = (
        when(col("pos") == pos, inflect(rules))
        for pos, inflections in _INFLECTIONS.items()
        for rules in inflections
    )
    headwords_df = word_forms_df.where("form = lemma").withColumn("by_rule", lit(True))
    return headwords_df.withColumn(
        "form", explode(tokens.words(concat_ws(" ", *form_exprs)))
    )
