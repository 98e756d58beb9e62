SELECT p.post_id, p.author,
    count(*) FILTER (o.posted_at >= p.posted_at - INTERVAL 168 HOURS) AS reviews_last_7d,
    count(*) AS reviews_so_far, reviews_last_7d / reviews_so_far AS running_ratio
FROM polish_reviews p JOIN polish_reviews o ON o.author = p.author AND o.posted_at <= p.posted_at
GROUP BY p.post_id, p.author
