-- uses: stage_sentiment_corpus
SELECT 'sentiment' AS task, label::VARCHAR AS class_name, count(*) AS row_count,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM stage_sentiment_corpus
WHERE split = 'train' AND label IS NOT NULL
GROUP BY label
UNION ALL
SELECT 'score',
    CASE WHEN score_10 > 7 THEN '8-10' WHEN score_10 > 5 THEN '6-7' WHEN score_10 > 3 THEN '4-5'
        ELSE '1-3' END AS band,
    count(*), 1 / count(*)
FROM stage_reviews
WHERE split = 'train' AND score_10 IS NOT NULL
GROUP BY band
