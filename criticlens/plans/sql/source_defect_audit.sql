-- uses: eligible_rows
WITH copies AS (
    SELECT review_id, count(*) AS copies,
        count(DISTINCT [publisher_name, review_type, review_score]) AS variants
    FROM eligible_rows
    GROUP BY review_id
), findings AS (
    SELECT review_id, unnest([
        if(copies > 1, 'repeated', NULL),
        if(variants > 1, 'conflicting_copies', NULL),
        if(review_type IS NULL, 'missing_label', NULL),
        if(review_type NOT IN ('Fresh', 'Rotten'), 'unknown_label', NULL),
        if(review_date IS NULL, 'missing_date', NULL),
        if(review_date IS NOT NULL AND staged_date IS NULL, 'implausible_date', NULL),
        if(review_score IS NOT NULL AND score_100 IS NULL, 'unparsed_score', NULL),
        if(score_100 > 100, 'score_above_100', NULL),
        if(title_id NOT IN (SELECT title_id FROM raw_titles), 'unknown_title', NULL)
    ]) AS defect
    FROM eligible_rows JOIN copies USING (review_id)
)
SELECT review_id, defect, count(*) AS row_count FROM findings WHERE defect IS NOT NULL GROUP BY ALL
