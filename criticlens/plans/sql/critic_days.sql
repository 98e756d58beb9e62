-- uses: stage_reviews
WITH days AS (
    SELECT critic_name, review_date, count(*) AS reviews_same_day, count(*) > 8 AS is_backfill_batch
    FROM stage_reviews
    WHERE review_date IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT d.*,
        sum(o.reviews_same_day) FILTER (
            d.review_date - o.review_date BETWEEN 0 AND 7
        )::BIGINT AS reviewer_reviews_last_7d,
        sum(o.reviews_same_day) AS career
    FROM days d LEFT JOIN days o
        ON o.critic_name = d.critic_name AND NOT o.is_backfill_batch AND NOT d.is_backfill_batch
    GROUP BY ALL
)
SELECT * EXCLUDE (career), reviewer_reviews_last_7d / career AS reviewer_burst_ratio_7d,
    reviewer_reviews_last_7d > 10 AS is_reviewer_burst_7d,
    reviewer_burst_ratio_7d > 0.3 AS is_reviewer_burst_normalized,
    (is_reviewer_burst_7d OR is_reviewer_burst_normalized) IS TRUE AS is_reviewer_burst_any
FROM weeks
