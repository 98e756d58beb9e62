-- uses: enrich_reviews, burst_activity, critic_stats, publisher_stats
SELECT review_id, s.title_id, title, critic_name, publisher_name, studio, s.review_date, split,
    review_text, word_count, review_type_encoded, score_100, score_10, consensus_rating,
    days_since_release, is_early_review, reviews_same_day, is_backfill_batch,
    reviewer_reviews_last_7d, reviewer_burst_ratio_7d, is_reviewer_burst_any, review_count,
    positive_ratio, critic_mean_score_10,
    greatest(c.critic_std_score_10, 0.5) AS critic_std_score_10, unique_movies, days_active,
    publisher_mean_score_10, greatest(p.publisher_std_score_10, 0.5) AS publisher_std_score_10,
    (score_10 - critic_mean_score_10) / greatest(c.critic_std_score_10, 0.5) AS z_score_critic,
    least(greatest(consensus_rating / 10, 0), 10) AS consensus_score_10,
    abs(score_10 - consensus_score_10) AS consensus_diff,
    abs(score_10 - publisher_mean_score_10) / greatest(p.publisher_std_score_10, 0.5)
        AS publisher_z_score
FROM stage_reviews s
JOIN enrich_reviews USING (review_id)
JOIN critic_stats c USING (critic_name)
LEFT JOIN burst_activity USING (review_id)
LEFT JOIN publisher_stats p USING (publisher_name)
