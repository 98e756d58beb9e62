SELECT post_id, sentiment - 1 AS label,
    (coalesce(review, ''))
        .regexp_replace('<[^>]+>', '', 'g')
        .regexp_replace('(http|www\.)[^\t-\r\x{85}\pZ]+', '', 'g')
        .regexp_replace('[\t-\r\x{85}\pZ]+', ' ', 'g')
        .trim(' ')
        .lower() AS text_cleaned
FROM polish_reviews
WHERE sentiment IN (0, 2)
