-- uses: burst_activity
SELECT threshold, count(review_id) AS reviews_flagged,
    100 * count(review_id) / nullif((SELECT count(*) FROM stage_reviews), 0) AS pct_of_reviews,
    count(DISTINCT critic_name) AS critics_flagged
FROM (SELECT unnest([5, 8, 10, 15, 20, 30, 50]) AS threshold)
LEFT JOIN (stage_reviews JOIN burst_activity USING (review_id))
    ON reviewer_reviews_last_7d > threshold
GROUP BY threshold
