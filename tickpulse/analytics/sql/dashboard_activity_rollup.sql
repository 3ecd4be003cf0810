SELECT grouping(ticker, trade_date, trader_type)::INTEGER AS grouping_level, ticker, trade_date, trader_type,
       count(*) AS total_trades, sum(volume)::BIGINT AS total_volume, sum(price * volume) AS total_trade_value,
       count(DISTINCT trader_id) AS distinct_traders
FROM trades
GROUP BY CUBE (ticker, trade_date, trader_type)
HAVING count(*) > 0
