SELECT article_id, ingested_at, upper(stored_news.ticker) AS old_ticker, table_tickers.ticker AS new_ticker, rule_id
FROM stored_news JOIN table_tickers USING (headline)
WHERE old_ticker IS DISTINCT FROM new_ticker
