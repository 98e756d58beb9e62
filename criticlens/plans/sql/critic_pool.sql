-- uses: critic_suspicion_scores
SELECT critic_name, review_count, suspicious_score, coalesce(critic_std_score_10, 0) AS rating_std,
    min(review_date) AS first_review, max(review_date) AS last_review,
    coalesce(max(review_date) - min(review_date), 0)::INT AS days_active,
    max(reviewer_reviews_last_7d) AS max_burst_7d, max(reviewer_burst_ratio_7d) AS max_burst_ratio,
    sum(if(is_reviewer_burst_any, reviews_same_day, 0))::BIGINT AS total_burst_reviews
FROM critic_suspicion_scores LEFT JOIN critic_days USING (critic_name)
GROUP BY ALL
