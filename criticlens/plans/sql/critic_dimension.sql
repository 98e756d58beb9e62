-- uses: critic_stats, critic_days
WITH summed AS (
    SELECT c.*,
        sum(if(is_reviewer_burst_any, reviews_same_day, 0))::BIGINT AS burst_review_count,
        greatest(max(reviewer_reviews_last_7d), 0) AS max_reviews_in_7d
    FROM critic_stats c LEFT JOIN critic_days USING (critic_name)
    GROUP BY ALL
)
SELECT *, burst_review_count / review_count AS burst_share FROM summed
