-- uses: review_feature_mart
WITH gaps AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM review_feature_mart)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT *, 100 * null_count / (SELECT count(*) FROM review_feature_mart) AS null_pct,
    row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS rank
FROM gaps
WHERE null_count > 0
