-- uses: critic_profiles, critic_suspicion_scores
WITH seasoned AS (
    SELECT * FROM critic_profiles WHERE review_count >= 10
), entries (board, critic_name, board_value, review_count) AS (
    SELECT 'most_active', critic_name, review_count::DOUBLE, review_count FROM critic_profiles
    UNION ALL
    SELECT 'most_positive', critic_name, positive_ratio, review_count FROM seasoned
    UNION ALL
    SELECT 'most_negative', critic_name, positive_ratio, review_count FROM seasoned
    UNION ALL
    SELECT 'most_deviant', critic_name, deviation_from_mean, review_count FROM seasoned
    UNION ALL
    SELECT 'most_suspicious', critic_name, suspicious_score, review_count
    FROM critic_suspicion_scores
)
SELECT board,
    row_number() OVER (
        PARTITION BY board
        ORDER BY round(board_value, 9) * if(board = 'most_negative', 1, -1), critic_name
    )::INT AS rank,
    critic_name, board_value, review_count
FROM entries
WHERE board_value IS NOT NULL
QUALIFY rank <= 20
