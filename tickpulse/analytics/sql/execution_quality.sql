SELECT ticker, trader_type, order_type, count(*) AS trades, count(*) FILTER (bid > ask) AS crossed_quotes,
       count(mid) AS quoted_trades, avg(10000 * (ask - bid) / mid) AS avg_spread_bps,
       avg(20000 * abs(price - mid) / mid) AS avg_effective_spread_bps,
       quantile_cont(execution_latency_ms, 0.5) AS p50_latency_ms, quantile_cont(execution_latency_ms, 0.99) AS p99_latency_ms
FROM (SELECT *, if(bid > 0 AND ask >= bid, (bid + ask) / 2, NULL) AS mid FROM trades)
GROUP BY ALL
