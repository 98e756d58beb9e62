-- uses: stage_reviews
WITH split AS (
    SELECT review_id,
        review_text
            .regexp_replace('<[^>]+>', ' ', 'g')
            .regexp_replace('(https?://|www\.)[^\t-\r\x{85}\pZ]+', ' ', 'g')
            .lower()
            .regexp_replace('[[:punct:]]', '', 'g')
            .regexp_extract_all('[^\t-\r\x{85}\pZ\p{Nd}]+') AS words
    FROM stage_reviews
)
SELECT review_id, coalesce(array_to_string(words, ' '), '') AS text_cleaned,
    len(words) AS word_count,
    if(word_count = 0, 0, length(array_to_string(words, '')) / word_count) AS avg_word_length,
    if(word_count = 0, 0, len(list_distinct(words)) / word_count) AS lexical_diversity
FROM split
