SELECT ticker, hour_start::DATE AS price_date, hour(hour_start)::INTEGER AS price_hour,
       open AS hour_open, high AS hour_high, low AS hour_low, close AS hour_close, hour_volume,
       moods.* EXCLUDE (ticker, hour_start), volume_spike,
       coalesce(ticker IN ('NVDA', 'MSFT', 'GOOGL', 'AMZN', 'META'), false) AS is_ai_stock
FROM judged_hours
LEFT JOIN (
    SELECT ticker, hour_start, avg(polarity) AS avg_sentiment, avg(sentiment_score) AS avg_sentiment_score,
           count(*) FILTER (sentiment = 'positive') AS positive_count,
           count(*) FILTER (sentiment = 'negative') AS negative_count,
           count(*) FILTER (sentiment = 'neutral') AS neutral_count,
           count(*) AS total_articles
    FROM news
    GROUP BY ALL
) moods USING (ticker, hour_start)
