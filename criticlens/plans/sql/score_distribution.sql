-- uses: stage_reviews
WITH scored AS (
    SELECT score_10, avg(score_10) OVER () AS mean_score
    FROM stage_reviews
    WHERE score_10 IS NOT NULL
)
SELECT score_10, count(*) AS reviews, count(*) / (SELECT count(*) FROM scored) AS share,
    mean_score, (SELECT avg(abs(score_10 - mean_score)) FROM scored) AS baseline_mae
FROM scored
GROUP BY score_10, mean_score
