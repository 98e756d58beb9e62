-- uses: stage_reviews
WITH split AS (
    SELECT review_id, regexp_extract_all(review_text, '\pL+([''’]\pL+)*|\PL+') AS pieces
    FROM stage_reviews
), pieces AS (
    SELECT review_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM split
)
SELECT review_id, string_agg(coalesce(expansion, piece), '' ORDER BY place) AS text_expanded,
    count(expansion)::INT AS replacements
FROM pieces LEFT JOIN (SELECT DISTINCT * FROM word_expansions WHERE kind = 'contraction')
    ON short_form = replace(lower(piece), '’', '''')
GROUP BY review_id
