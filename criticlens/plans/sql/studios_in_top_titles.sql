-- uses: title_suspicion
WITH pairs AS (
    SELECT * FROM title_suspicion JOIN (SELECT DISTINCT title, studio FROM raw_titles) USING (title)
    ORDER BY rank, studio NULLS LAST
    LIMIT 200
), studios AS (
    SELECT studio, count(*) AS titles_in_top,
        sum(suspicious_reviews)::BIGINT AS suspicious_reviews_in_top
    FROM pairs
    GROUP BY studio
)
SELECT
    row_number() OVER (
        ORDER BY titles_in_top DESC, suspicious_reviews_in_top DESC, studio NULLS LAST
    )::INT AS rank,
    *
FROM studios
