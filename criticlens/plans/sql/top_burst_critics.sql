-- uses: critic_dimension
SELECT row_number() OVER (ORDER BY max_reviews_in_7d DESC, critic_name)::INT AS rank, critic_name,
    review_count, max_reviews_in_7d, burst_share, positive_ratio
FROM critic_dimension
QUALIFY rank <= 10
