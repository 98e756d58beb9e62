-- uses: stage_reviews
WITH split AS (
    SELECT review_id,
        review_text
            .regexp_replace('<[^>]+>', '', 'g')
            .regexp_replace('(https?://|www\.)[^\t-\r\x{85}\pZ]+', '', 'g')
            .regexp_replace('[\x{24C2}-\x{10FFFF}\x{200D}\x{231A}\x{23CF}\x{23E9}]', '', 'g')
            .regexp_extract_all('[^\t-\r\x{85}\pZ]+') AS pieces
    FROM stage_reviews
), pieces AS (
    SELECT review_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM split
), spelled AS (
    SELECT review_id, string_agg(coalesce(expansion, piece), ' ' ORDER BY place) AS prose,
        count(expansion)::INT AS chat_words
    FROM pieces LEFT JOIN (SELECT DISTINCT * FROM word_expansions WHERE kind = 'chat')
        ON short_form = upper(piece)
    GROUP BY review_id
)
SELECT review_id,
    prose.lower().regexp_replace('[[:punct:]]', '', 'g').regexp_replace(' +', ' ', 'g').trim(' ')
        AS text_cleaned,
    chat_words
FROM spelled
WHERE text_cleaned <> ''
