SELECT hour_start::DATE AS date, hour(hour_start)::INTEGER AS hour, count(*) AS total_ai_articles,
       count(*) FILTER (contains(lower(headline), 'anthropic')) AS anthropic_mentions,
       count(*) FILTER (contains(lower(headline), 'openai')) AS openai_mentions,
       count(*) FILTER (contains(lower(headline), 'nvidia')) AS nvidia_mentions,
       count(*) FILTER (contains(lower(headline), 'chatgpt')) AS chatgpt_mentions,
       avg(polarity) AS avg_ai_sentiment, avg(sentiment_score) AS avg_confidence
FROM sector_news
GROUP BY ALL
