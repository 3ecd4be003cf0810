PIVOT (SELECT hour_start::DATE AS date, hour(hour_start)::INTEGER AS hour, lower(ticker) AS symbol, close FROM bars)
ON symbol IN ('nvda', 'msft', 'googl', 'amzn', 'meta', 'spy') USING max(close) AS close
