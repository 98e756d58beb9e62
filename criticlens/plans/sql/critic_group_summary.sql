-- uses: critic_profiles
SELECT critic_group, count(critic_name) AS critics,
    critics / nullif((SELECT count(*) FROM critic_profiles), 0) AS critic_share,
    avg(review_count) AS avg_reviews, median(review_count) AS median_reviews,
    avg(positive_ratio) AS avg_positive_ratio, avg(days_active) AS avg_days_active,
    avg(unique_movies) AS avg_unique_movies, avg(deviation_from_mean) AS avg_deviation
FROM (SELECT unnest(['suspicious', 'normal', 'all']) AS critic_group)
LEFT JOIN critic_profiles ON critic_group IN ('all', if(is_suspicious, 'suspicious', 'normal'))
GROUP BY critic_group
