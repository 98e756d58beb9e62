-- uses: review_feature_mart
WITH features AS (
    SELECT unnest([
        'score_100', 'score_10', 'word_count', 'days_since_release', 'reviewer_reviews_last_7d',
        'z_score_critic', 'consensus_diff', 'publisher_z_score'
    ]) AS feature
), cells AS (
    UNPIVOT review_feature_mart
    ON score_100, score_10, word_count, days_since_release, reviewer_reviews_last_7d,
        z_score_critic, consensus_diff, publisher_z_score
    INTO NAME feature VALUE x
)
SELECT feature, count(x) AS value_count, round(avg(x), 9) AS mean_value,
    round(stddev(x), 9) AS std_value, round(min(x), 9) AS min_value,
    round(quantile_cont(x, 0.25), 9) AS p25, round(quantile_cont(x, 0.5), 9) AS p50,
    round(quantile_cont(x, 0.75), 9) AS p75, round(quantile_cont(x, 0.95), 9) AS p95,
    round(max(x), 9) AS max_value
FROM features LEFT JOIN cells USING (feature)
GROUP BY feature
