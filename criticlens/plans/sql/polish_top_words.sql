-- uses: clean_polish_reviews
WITH words AS (
    SELECT label, unnest(regexp_extract_all(text_cleaned, '\pL{2,}')) AS word
    FROM clean_polish_reviews
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, word)::INT AS rank,
    word, count(*) AS occurrences
FROM words ANTI JOIN stop_words USING (word)
GROUP BY label, word
QUALIFY rank <= 100
