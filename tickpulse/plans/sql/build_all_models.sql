SELECT model, if(model LIKE 'stg%', 'staging', 'marts') AS schema_name,
       if(model LIKE 'stg%', 'view', 'table') AS materialization, row_count
FROM (
    SELECT 'stg_trades' AS model, count(*) AS row_count FROM trades
    UNION ALL SELECT 'stg_news', count(*) FROM news
    UNION ALL SELECT 'stg_prices', count(*) FROM bars
    UNION ALL SELECT 'mart_trade_activity', count(*) FROM (SELECT DISTINCT ticker, hour_start FROM trades)
    UNION ALL SELECT 'mart_stock_sentiment', count(*) FROM news
    UNION ALL SELECT 'mart_ticker_health', count(*) FROM hours
    UNION ALL SELECT 'mart_ai_sector_pulse', count(*)
        FROM (SELECT DISTINCT hour_start FROM sector_news)
        FULL JOIN (SELECT DISTINCT hour_start FROM bars) USING (hour_start)
)
