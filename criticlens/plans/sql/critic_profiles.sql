-- uses: critic_stats, clean_review_text
WITH lengths AS (
    SELECT critic_name, avg(length(text_cleaned)) AS mean_text_length
    FROM stage_reviews JOIN clean_review_text USING (review_id)
    GROUP BY critic_name
)
SELECT critic_name, review_count, positive_ratio, unique_movies, days_active, mean_text_length,
    abs(critic_mean_score_10 - (SELECT avg(score_10) FROM stage_reviews)) AS deviation_from_mean,
    (review_count < 5 OR positive_ratio > 0.95 OR positive_ratio < 0.05 OR days_active < 30) IS TRUE
        AS is_suspicious
FROM critic_stats JOIN lengths USING (critic_name)
