SELECT count(*) AS row_count, count(*) - count(review_content) AS null_texts,
    count(*) FILTER (regexp_matches(review_content, '<[^\n]*>')) AS with_html,
    count(*) FILTER (
        regexp_matches(review_content, '(https?://|www\.)[^\t-\r\x{85}\pZ]')
    ) AS with_url,
    avg(length(review_content)) AS mean_length, median(length(review_content)) AS median_length,
    min(length(review_content))::INT AS min_length, max(length(review_content))::INT AS max_length
FROM raw_reviews
WHERE top_critic
