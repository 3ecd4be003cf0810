SELECT ticker, hour_start, count(*) AS total_trades, sum(volume)::BIGINT AS total_volume,
       sum(greatest(signed_volume, 0))::BIGINT AS buy_volume, sum(greatest(-signed_volume, 0))::BIGINT AS sell_volume,
       if(sell_volume = 0, 0, buy_volume / sell_volume) AS buy_sell_ratio,
       100 * count(*) FILTER (trader_type = 'algo') / count(*) AS algo_pct,
       avg(execution_latency_ms) AS avg_latency_ms
FROM timed_trades
GROUP BY ticker, hour_start
