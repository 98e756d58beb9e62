WITH spellings AS (
    SELECT review_score, count(*) AS row_count, trim(review_score, ' ') AS s
    FROM raw_reviews
    WHERE review_score IS NOT NULL
    GROUP BY review_score
), grades (grade, points) AS (
    VALUES ('A+', 100), ('A', 95), ('A-', 90), ('B+', 87), ('B', 83), ('B-', 80), ('C+', 77),
        ('C', 73), ('C-', 70), ('D+', 67), ('D', 63), ('D-', 60), ('F', 50)
), classified AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(s, '\d+(\.\d+)?[[:space:]]*%') THEN 'percent'
            WHEN regexp_full_match(s, '\d+(\.\d+)?[[:space:]]*/[[:space:]]*\d+(\.\d+)?')
                THEN 'fraction'
            WHEN regexp_full_match(s, '\d+(\.\d+)?') THEN 'number'
            WHEN points IS NOT NULL THEN 'grade'
            ELSE 'other'
        END AS notation,
        try_cast(regexp_extract(s, '^[\d.]+') AS DOUBLE) AS a,
        try_cast(regexp_extract(s, '[\d.]+$') AS DOUBLE) AS b
    FROM spellings LEFT JOIN grades ON upper(s) = grade
), converted AS (
    SELECT review_score, row_count, notation,
        CASE notation
            WHEN 'percent' THEN a
            WHEN 'fraction' THEN 100 * a / nullif(b, 0)
            WHEN 'grade' THEN points
            WHEN 'number' THEN
                CASE WHEN a <= 5 THEN a * 20 WHEN a <= 10 THEN a * 10 WHEN a <= 100 THEN a END
        END AS score_100
    FROM classified
)
SELECT *,
    if(score_100 IS NULL, NULL, least(greatest(round(score_100 / 10), 1), 10))::INT AS score_10
FROM converted
