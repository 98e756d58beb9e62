-- uses: review_feature_mart
WITH scored AS (
    SELECT review_id, reviewer_reviews_last_7d, reviewer_burst_ratio_7d, positive_ratio,
        critic_std_score_10, days_since_release, word_count, z_score_critic, consensus_diff,
        publisher_z_score, is_reviewer_burst_any,
        coalesce(days_active, median(days_active) OVER ()) AS days_active
    FROM review_feature_mart
    WHERE score_10 IS NOT NULL
), filled AS (
    SELECT review_id, coalesce(COLUMNS(* EXCLUDE (review_id))::DOUBLE, 0) FROM scored
)
SELECT review_id,
    coalesce(round(
        (COLUMNS(* EXCLUDE (review_id)) - avg(COLUMNS(* EXCLUDE (review_id))) OVER ())
            / nullif(stddev_pop(COLUMNS(* EXCLUDE (review_id))) OVER (), 0),
        9
    ), 0)
FROM filled
