-- uses: critic_dimension
WITH imports AS (
    SELECT critic_name, count(*) AS backfill_batches,
        sum(reviews_same_day)::BIGINT AS backfill_reviews, max(reviews_same_day) AS largest_batch,
        first(review_date ORDER BY reviews_same_day DESC, review_date) AS largest_batch_date
    FROM critic_days
    WHERE is_backfill_batch
    GROUP BY critic_name
), weeks AS (
    SELECT d.critic_name, sum(o.reviews_same_day)::BIGINT AS reviews
    FROM critic_days d JOIN critic_days o
        ON o.critic_name = d.critic_name AND d.review_date - o.review_date BETWEEN 0 AND 7
    GROUP BY d.critic_name, d.review_date
)
SELECT imports.*, max(reviews) AS naive_max_7d, max_reviews_in_7d
FROM imports JOIN weeks USING (critic_name) JOIN critic_dimension USING (critic_name)
GROUP BY ALL
