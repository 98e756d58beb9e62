-- uses: stage_reviews
WITH counts (step, stage, row_count) AS (
    SELECT 1, 'raw_rows', count(*) FROM raw_reviews
    UNION ALL
    SELECT 2, 'after_top_critic_filter', count(*) FROM raw_reviews
    WHERE top_critic AND trim(review_content, ' ') <> ''
    UNION ALL
    SELECT 3, 'after_attribution_filter', count(*) FROM eligible_rows
    UNION ALL
    SELECT 4, 'after_deduplication', count(*) FROM stage_reviews
)
SELECT *, coalesce(lag(row_count) OVER (ORDER BY step) - row_count, 0) AS removed FROM counts
