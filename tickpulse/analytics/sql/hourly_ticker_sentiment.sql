SELECT ticker, hour_start::DATE AS news_date, hour(hour_start)::INTEGER AS news_hour,
       avg(polarity) AS avg_sentiment, avg(sentiment_score) AS avg_sentiment_score,
       count(*) FILTER (sentiment = 'positive') AS positive_count,
       count(*) FILTER (sentiment = 'negative') AS negative_count,
       count(*) FILTER (sentiment = 'neutral') AS neutral_count,
       count(*) AS total_articles, count(DISTINCT article_id) AS distinct_articles
FROM news
GROUP BY ALL
