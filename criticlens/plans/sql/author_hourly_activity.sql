SELECT author, hour(posted_at)::INT AS hour_of_day, count(*) AS posts,
    count(*) / sum(count(*)) OVER (PARTITION BY author) AS share
FROM polish_reviews
WHERE author IS NOT NULL AND posted_at IS NOT NULL
GROUP BY author, hour_of_day
