-- uses: eligible_rows
WITH loaded AS (
    SELECT date_trunc('week', loaded_at)::DATE AS week_start, count(*) AS raw_rows
    FROM raw_reviews
    GROUP BY ALL
)
SELECT week_start, raw_rows, count(review_id) AS eligible_rows,
    count(review_id) - count(staged_date) AS undated_rows,
    count(review_id) - count(score_100) AS unscored_rows,
    count(*) FILTER (loaded_at::DATE - staged_date > 30) AS late_rows
FROM loaded LEFT JOIN eligible_rows ON date_trunc('week', loaded_at)::DATE = week_start
GROUP BY week_start, raw_rows
