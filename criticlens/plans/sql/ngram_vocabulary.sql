-- uses: stage_sentiment_corpus
WITH texts AS (
    SELECT row_number() OVER () AS document,
        review_text
            .regexp_replace('<[^>]+>', ' ', 'g')
            .regexp_replace('(https?://|www\.)[^\t-\r\x{85}\pZ]+', ' ', 'g')
            .lower()
            .regexp_replace('[[:punct:]]', '', 'g')
            .regexp_extract_all('[\pL\p{Nl}\p{No}]{2,}') AS tokens
    FROM stage_sentiment_corpus
    WHERE split = 'train' AND label IS NOT NULL
), terms AS (
    SELECT document,
        unnest(tokens || [tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))]) AS term
    FROM texts
)
SELECT term, count(*) AS term_count, count(DISTINCT document) AS doc_count,
    row_number() OVER (ORDER BY count(*) DESC, term)::INT AS rank
FROM terms
GROUP BY term
HAVING doc_count >= 2
QUALIFY rank <= 10000
