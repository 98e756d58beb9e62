-- uses: eligible_rows
SELECT review_id, title_id, critic_name, publisher_name, staged_date AS review_date,
    review_content AS review_text, len(string_split(review_content, ' ')) AS word_count,
    review_type_encoded, score_100,
    if(('0x' || review_id[:8])::BIGINT % 10 < 8, 'train', 'holdout') AS split, score_10
FROM eligible_rows
QUALIFY 1 = row_number() OVER (
    PARTITION BY review_id
    ORDER BY score_100 DESC NULLS LAST, publisher_name NULLS LAST,
        review_type_encoded DESC NULLS LAST
)
