SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'stg_trades' AS model, 'trade_id' AS column_name, 'not_null' AS test,
           count(*) AS failures, count(*) AS failing_rows FROM trades WHERE trade_id IS NULL
    UNION ALL SELECT 'stg_trades', 'ticker', 'not_null', count(*), count(*) FROM trades WHERE ticker IS NULL
    UNION ALL SELECT 'stg_trades', 'price', 'not_null', count(*), count(*) FROM trades WHERE price IS NULL
    UNION ALL SELECT 'stg_news', 'article_id', 'not_null', count(*), count(*) FROM news WHERE article_id IS NULL
    UNION ALL SELECT 'stg_news', 'sentiment_score', 'not_null', count(*), count(*) FROM news WHERE sentiment_score IS NULL
    UNION ALL SELECT 'stg_prices', 'ticker', 'not_null', count(*), count(*) FROM bars WHERE ticker IS NULL
    UNION ALL SELECT 'stg_prices', 'vwap', 'not_null', count(*), count(*) FROM bars WHERE vwap IS NULL
    UNION ALL SELECT 'stg_trades', 'trade_id', 'unique', count(DISTINCT trade_id), count(*)
        FROM (FROM trades QUALIFY count(*) OVER (PARTITION BY trade_id) > 1)
    UNION ALL SELECT 'stg_news', 'article_id', 'unique', count(DISTINCT article_id), count(*)
        FROM (FROM news QUALIFY count(*) OVER (PARTITION BY article_id) > 1)
    UNION ALL SELECT 'stg_trades', 'ticker', 'accepted_values', count(DISTINCT ticker), count(*)
        FROM trades WHERE ticker NOT IN ('AAPL', 'TSLA', 'MSFT', 'GOOGL', 'AMZN', 'NVDA', 'SPY', 'META')
    UNION ALL SELECT 'stg_trades', 'action', 'accepted_values', count(DISTINCT action), count(*)
        FROM trades WHERE action NOT IN ('buy', 'sell')
    UNION ALL SELECT 'stg_trades', 'trader_type', 'accepted_values', count(DISTINCT trader_type), count(*)
        FROM trades WHERE trader_type NOT IN ('retail', 'institutional', 'algo')
    UNION ALL SELECT 'stg_news', 'sentiment', 'accepted_values', count(DISTINCT sentiment), count(*)
        FROM news WHERE sentiment NOT IN ('positive', 'negative', 'neutral')
)
