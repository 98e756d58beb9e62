-- uses: clean_review_text
WITH texts AS (
    SELECT review_id, split, regexp_extract_all(text_cleaned, '[\pL\pN_]{2,}') AS tokens
    FROM stage_reviews JOIN clean_review_text USING (review_id)
    WHERE score_10 IS NOT NULL
), terms AS (
    SELECT review_id, split,
        unnest(tokens || [tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))]) AS term
    FROM texts
), vocabulary AS (
    SELECT term,
        1 + ln(
            (SELECT 1 + count(*) FROM texts WHERE split = 'train') / (1 + count(DISTINCT review_id))
        ) AS idf
    FROM terms
    WHERE split = 'train'
    GROUP BY term
    HAVING count(DISTINCT review_id) >= 2
    ORDER BY count(*) DESC, term
    LIMIT 30000
), cells AS (
    SELECT review_id, term, count(*)::INT AS occurrences, count(*) * idf AS raw
    FROM terms JOIN vocabulary USING (term)
    GROUP BY review_id, term, idf
)
SELECT review_id, term, occurrences,
    raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight
FROM cells
