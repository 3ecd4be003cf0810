SELECT ticker, count(*) AS total_trades, count(*) FILTER (trader_type = 'algo') AS algo_trades,
       count(*) FILTER (trader_type = 'retail') AS retail_trades,
       count(*) FILTER (trader_type = 'institutional') AS institutional_trades,
       total_trades - algo_trades - retail_trades - institutional_trades AS other_trades,
       100 * algo_trades / total_trades AS algo_pct, 100 * retail_trades / total_trades AS retail_pct,
       100 * institutional_trades / total_trades AS institutional_pct,
       if(retail_trades = 0, 0, algo_trades / retail_trades) AS algo_retail_ratio
FROM trades
GROUP BY ticker
