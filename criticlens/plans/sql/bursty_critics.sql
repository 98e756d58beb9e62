-- uses: burst_activity
SELECT critic_name, count(*) AS burst_reviews, max(reviewer_reviews_last_7d) AS max_burst_7d,
    max(reviewer_burst_ratio_7d) AS max_burst_ratio, min(review_date) AS first_burst_review,
    max(review_date) AS last_burst_review,
    row_number() OVER (ORDER BY max_burst_7d DESC, critic_name) AS rank
FROM stage_reviews JOIN burst_activity USING (review_id)
WHERE is_reviewer_burst_any
GROUP BY critic_name
