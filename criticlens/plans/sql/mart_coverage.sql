-- uses: review_feature_mart
SELECT count(*) AS reviews, count(DISTINCT critic_name) AS critics,
    count(DISTINCT title_id) AS titles, min(review_date) AS first_review,
    max(review_date) AS last_review, count(review_date) AS with_usable_date,
    count(*) FILTER (is_backfill_batch) AS in_archive_backfill,
    count(reviewer_reviews_last_7d) AS with_burst_features, count(score_100) AS parsed_scores,
    reviews - parsed_scores AS unparsed, 100 * parsed_scores / nullif(reviews, 0) AS parsed_pct,
    count(review_type_encoded) AS labelled, avg(is_early_review::INT) AS early_share,
    avg(is_reviewer_burst_any::INT) AS burst_share
FROM review_feature_mart
