-- uses: title_suspicion
WITH studios AS (
    SELECT studio, sum(suspicious_reviews)::BIGINT AS suspicious_reviews,
        sum(total_reviews)::BIGINT AS total_reviews, avg(suspicious_ratio) AS mean_suspicious_ratio,
        count(*) AS titles
    FROM title_suspicion JOIN (SELECT DISTINCT title, studio FROM raw_titles) USING (title)
    GROUP BY studio
)
SELECT row_number() OVER (ORDER BY suspicious_reviews DESC, titles DESC, studio NULLS LAST) AS rank,
    *
FROM studios
