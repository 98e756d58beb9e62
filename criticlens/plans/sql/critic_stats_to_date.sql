-- uses: critic_stats
SELECT c.*, max(review_date) AS last_review
FROM critic_stats c JOIN stage_reviews USING (critic_name)
GROUP BY ALL
