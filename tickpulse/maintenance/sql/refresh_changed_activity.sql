SELECT ticker, trade_date, hour(hour_start)::INTEGER AS trade_hour, count(*) AS total_trades,
       sum(volume)::BIGINT AS total_volume, sum(price * volume) / sum(volume) AS vwap,
       quantile_cont(execution_latency_ms, 0.95) AS p95_latency_ms, count(*) FILTER (is_new) AS new_trades
FROM (SELECT *, ingested_at > (SELECT max(ingested_at) FROM stored_trades) - INTERVAL 1 HOUR AS is_new FROM timed_trades)
GROUP BY ticker, trade_date, hour_start
QUALIFY sum(new_trades) OVER (PARTITION BY trade_date) > 0
