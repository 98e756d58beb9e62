-- uses: running_burst_ratio, stage_titles
WITH measured AS (
    SELECT post_id, reviews_last_7d, count(*) OVER (PARTITION BY author) AS author_posts,
        (posted_at::DATE - release_date)::INT AS days_since_release,
        rating - avg(rating) OVER () AS rating_residual, helpful_count
    FROM running_burst_ratio
    JOIN polish_reviews USING (post_id, author)
    LEFT JOIN stage_titles USING (title_id)
)
SELECT * EXCLUDE (helpful_count),
    if(reviews_last_7d > 10, 0.3, 0)::DOUBLE + if(days_since_release < 0, 0.2, 0)
        + if(abs(rating_residual) > 3, 0.2, 0) + if(helpful_count < 2, 0.15, 0)
        + if(author_posts < 3, 0.15, 0) AS rule_score
FROM measured
