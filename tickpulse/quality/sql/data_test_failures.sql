WITH cells AS (
    SELECT 'stg_trades' AS model, unnest(['trade_id', 'ticker', 'action', 'price', 'trader_type']) AS column_name,
           unnest([trade_id, ticker, action, price::VARCHAR, trader_type]) AS bad_value
    FROM trades
    UNION ALL
    SELECT 'stg_news', unnest(['article_id', 'sentiment', 'sentiment_score']),
           unnest([article_id, sentiment, sentiment_score::VARCHAR])
    FROM news
    UNION ALL
    SELECT 'stg_prices', unnest(['ticker', 'vwap']), unnest([ticker, vwap::VARCHAR]) FROM bars
)
SELECT model, column_name, CASE
           WHEN bad_value IS NULL THEN if(column_name IN ('action', 'trader_type', 'sentiment'), NULL, 'not_null')
           WHEN column_name IN ('trade_id', 'article_id') THEN if(count(*) > 1, 'unique', NULL)
           WHEN model <> 'stg_prices' AND NOT list_contains(MAP {
               'ticker': ['AAPL', 'TSLA', 'MSFT', 'GOOGL', 'AMZN', 'NVDA', 'SPY', 'META'],
               'action': ['buy', 'sell'],
               'trader_type': ['retail', 'institutional', 'algo'],
               'sentiment': ['positive', 'negative', 'neutral']
           }[column_name], bad_value) THEN 'accepted_values'
       END AS test, bad_value, count(*) AS row_count
FROM cells
GROUP BY model, column_name, bad_value
HAVING test IS NOT NULL
