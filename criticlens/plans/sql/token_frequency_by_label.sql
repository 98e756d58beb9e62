-- uses: review_tokens
SELECT token, count(*) FILTER (review_type_encoded = 1) AS positive_count,
    count(*) FILTER (review_type_encoded = 0) AS negative_count,
    positive_count > 0 AND negative_count > 0 AS is_shared
FROM (SELECT review_id, unnest(tokens) AS token FROM review_tokens)
JOIN stage_reviews USING (review_id)
WHERE review_type_encoded IS NOT NULL
GROUP BY token
