-- uses: enrich_reviews
WITH timed AS (
    SELECT review_id, title_id, title, release_date, review_date, days_since_release
    FROM enrich_reviews
    WHERE days_since_release IS NOT NULL
)
SELECT 'earliest' AS list_name,
    row_number() OVER (ORDER BY days_since_release, review_id)::INT AS rank, *
FROM timed
QUALIFY rank <= 5
UNION ALL
(SELECT 'newest_title', 1, * FROM timed ORDER BY release_date DESC, review_date, review_id LIMIT 1)
