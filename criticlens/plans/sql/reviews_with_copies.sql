-- uses: stage_reviews
SELECT review_id, title_id, critic_name, publisher_name, review_date, review_type_encoded,
    score_100, score_10, split, copies
FROM stage_reviews
JOIN (SELECT review_id, count(*) AS copies FROM eligible_rows GROUP BY ALL) USING (review_id)
