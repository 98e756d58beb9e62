-- uses: critic_suspicion_scores
WITH titles AS (
    SELECT title, count(*) FILTER (round(suspicious_score, 9) >= 7) AS suspicious_reviews,
        count(*) AS total_reviews, suspicious_reviews / total_reviews AS suspicious_ratio,
        count(DISTINCT critic_name) FILTER (round(suspicious_score, 9) >= 7) AS suspicious_reviewers
    FROM stage_reviews
    JOIN enrich_reviews USING (review_id)
    JOIN critic_suspicion_scores USING (critic_name)
    WHERE title IS NOT NULL
    GROUP BY title
    HAVING count(*) >= 10
)
SELECT *,
    row_number() OVER (
        ORDER BY suspicious_reviews DESC, suspicious_ratio DESC, total_reviews DESC, title
    ) AS rank
FROM titles
