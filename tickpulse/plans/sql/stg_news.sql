SELECT article_id, ticker, headline, source AS news_source, sentiment, sentiment_score, published_at, ingested_at,
       hour_start::DATE AS news_date, hour(hour_start)::INTEGER AS news_hour, polarity AS sentiment_numeric
FROM news
