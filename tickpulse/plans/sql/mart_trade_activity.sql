SELECT ticker, trade_date, hour(hour_start)::INTEGER AS trade_hour,
       count(*) AS total_trades, sum(volume)::BIGINT AS total_volume, total_volume / total_trades AS avg_trade_size,
       max(volume) AS max_trade_size, sum(price * volume) AS total_trade_value,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price, max_price - min_price AS price_range,
       total_trade_value / total_volume AS vwap,
       100 * count(*) FILTER (trader_type = 'retail') / total_trades AS retail_pct,
       100 * count(*) FILTER (trader_type = 'institutional') / total_trades AS institutional_pct,
       100 * count(*) FILTER (trader_type = 'algo') / total_trades AS algo_pct,
       100 * count(*) FILTER (order_type = 'market') / total_trades AS market_order_pct,
       100 * count(*) FILTER (order_type = 'limit') / total_trades AS limit_order_pct,
       100 * count(*) FILTER (order_type = 'stop') / total_trades AS stop_order_pct,
       sum(greatest(signed_volume, 0))::BIGINT AS buy_volume,
       sum(greatest(-signed_volume, 0))::BIGINT AS sell_volume,
       if(sell_volume = 0, 0, buy_volume / sell_volume) AS buy_sell_ratio,
       avg(execution_latency_ms) AS avg_latency_ms, quantile_cont(execution_latency_ms, 0.95) AS p95_latency_ms
FROM trades
GROUP BY ticker, trade_date, hour_start
