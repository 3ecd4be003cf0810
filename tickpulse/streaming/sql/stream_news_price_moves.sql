SELECT DISTINCT article_id, ticker, published_at, sentiment, base AS price_at_news, later AS price_1hr_later,
       change AS pct_change_1hr, coalesce(sentiment = fitting_sentiment, false) AS sentiment_correct_1hr
FROM news JOIN moves USING (ticker, minute_start)
WHERE horizon_minutes = 60 AND sentiment IS NOT NULL
