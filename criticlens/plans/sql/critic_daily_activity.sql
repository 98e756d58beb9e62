-- uses: bursty_critics
SELECT critic_name, review_date, reviews_same_day AS reviews, is_backfill_batch,
    reviewer_reviews_last_7d, is_reviewer_burst_any
FROM critic_days SEMI JOIN bursty_critics USING (critic_name)
