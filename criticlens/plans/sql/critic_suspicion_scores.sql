-- uses: critic_stats, burst_activity, enrich_reviews
WITH habits AS (
    SELECT critic_name, count(*) FILTER (is_reviewer_burst_7d) AS burst_count,
        avg(days_since_release) AS avg_days_since_release
    FROM stage_reviews
    JOIN enrich_reviews USING (review_id)
    LEFT JOIN burst_activity USING (review_id)
    GROUP BY critic_name
)
SELECT critic_name, review_count, positive_ratio, critic_std_score_10, burst_count,
    avg_days_since_release,
    CASE WHEN positive_ratio + critic_std_score_10 + avg_days_since_release IS NOT NULL THEN
        1 + 9 * (
            0.30 * least(burst_count / 5, 1)
            + 0.15 * least(greatest((review_count - 10) / 100, 0), 1)
            + 0.25 * (2 * abs(positive_ratio - 0.5))
            + 0.20 * greatest(1 - critic_std_score_10 / 2.5, 0)
            + 0.10 * least(greatest((7 - avg_days_since_release) / 7, 0), 1)
        )
    END AS suspicious_score
FROM critic_stats JOIN habits USING (critic_name)
