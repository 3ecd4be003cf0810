-- Without ingested_at, the time of the write.
SELECT article_id, ticker, headline, source, published_at, sentiment, sentiment_score
FROM (FROM landings ANTI JOIN scored_news USING (article_id))
JOIN table_tickers USING (headline)
JOIN verdicts USING (headline)
