-- uses: parse_review_scores
SELECT r.*, s.score_100, s.score_10,
    md5(concat_ws('|', title_id, critic_name, review_date, review_content)) AS review_id,
    CASE review_type WHEN 'Fresh' THEN 1 WHEN 'Rotten' THEN 0 END AS review_type_encoded,
    CASE
        WHEN regexp_full_match(review_date, '\d{4}-\d{2}-\d{2}')
            AND try_cast(review_date AS DATE) BETWEEN DATE '1900-01-01' AND DATE '2025-12-31'
        THEN try_cast(review_date AS DATE)
    END AS staged_date
FROM raw_reviews r LEFT JOIN parse_review_scores s USING (review_score)
WHERE top_critic AND trim(critic_name, ' ') <> '' AND trim(review_content, ' ') <> ''
