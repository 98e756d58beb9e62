-- uses: stage_sentiment_corpus
SELECT source, split, count(*) AS row_count FROM stage_sentiment_corpus GROUP BY ALL
