-- uses: clean_review_text
WITH ignored AS (
    SELECT list_concat(list(word), ['film', 'films', 'movie', 'movies', 'scene', 'scenes']) AS words
    FROM stop_words
    WHERE lang = 'en'
), kept AS (
    SELECT review_id,
        [w FOR w IN regexp_extract_all(text_cleaned, '\pL{2,}') IF NOT list_contains(words, w)]
            AS tokens
    FROM clean_review_text, ignored
    WHERE text_cleaned <> ''
)
SELECT *, len(tokens)::INT AS token_count, len(list_distinct(tokens))::INT AS unique_tokens,
    coalesce(array_to_string(tokens, ' '), '') AS tokens_text
FROM kept
