WITH requests AS (
    SELECT DISTINCT request_id, coalesce(review_text, '') AS body,
        regexp_extract_all(lower(body), '[^\t-\r\x{85}\pZ]+') AS words,
        if(lang = 'pl',
            ['świetny', 'dobry', 'wspaniały', 'genialny', 'rewelacyjny', 'piękny', 'doskonały',
                'znakomity', 'cudowny', 'fantastyczny'],
            ['good', 'great', 'excellent', 'amazing', 'wonderful', 'best', 'love', 'brilliant',
                'fantastic', 'perfect']) AS praise,
        if(lang = 'pl',
            ['zły', 'okropny', 'fatalny', 'beznadziejny', 'słaby', 'nudny', 'kiepski', 'marny',
                'tragiczny'],
            ['bad', 'awful', 'terrible', 'horrible', 'worst']) AS blame
    FROM score_requests
), measured AS (
    SELECT request_id, len(words) AS word_count,
        len(list_distinct(words)) / greatest(word_count, 1) AS lexical_diversity,
        coalesce(list_avg([length(w) FOR w IN words]), 0) AS avg_word_length,
        len([w FOR w IN words IF list_contains(praise, w)]) / greatest(word_count, 1)
            AS positive_share,
        len([w FOR w IN words IF list_contains(blame, w)]) / greatest(word_count, 1)
            AS negative_share,
        positive_share - negative_share AS share_diff,
        len(regexp_extract_all(body, '[.!?]'))::INT AS sentence_marks
    FROM requests
)
SELECT *,
    [risk FOR risk IN [
        if(lexical_diversity < 0.3, 'low_diversity', NULL),
        if(positive_share > 0.15, 'extreme_positive', NULL),
        if(word_count < 50, 'very_short', NULL)
    ] IF risk IS NOT NULL AND word_count > 0] AS risks
FROM measured
