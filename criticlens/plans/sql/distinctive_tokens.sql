-- uses: token_frequency_by_label
WITH exclusive AS (
    SELECT if(positive_count > 0, 'positive', 'negative') AS sentiment, token,
        positive_count + negative_count AS occurrences
    FROM token_frequency_by_label
    WHERE NOT is_shared
)
SELECT sentiment,
    row_number() OVER (PARTITION BY sentiment ORDER BY occurrences DESC, token)::INT AS rank,
    token, occurrences
FROM exclusive
QUALIFY rank <= 100
