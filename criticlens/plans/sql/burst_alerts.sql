-- uses: critic_days
SELECT critic_name, review_date, reviews_same_day, reviewer_reviews_last_7d
FROM critic_days
WHERE is_reviewer_burst_7d
