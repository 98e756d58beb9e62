-- uses: stage_reviews
SELECT review_id, split,
    regexp_matches(review_text, '\p{Nd}[\t-\r\x{85}\pZ]*(/|out of)[\t-\r\x{85}\pZ]*\p{Nd}')
        OR regexp_matches(review_text, '(^|[^\pL\pN_])\p{Nd}{1,3}[\t-\r\x{85}\pZ]*%')
        AS states_score_in_text,
    trim(regexp_replace(lower(review_text), '[^\pL\pN_]+', ' ', 'g'), ' ') AS text_with_digits
FROM stage_reviews
WHERE score_10 IS NOT NULL
