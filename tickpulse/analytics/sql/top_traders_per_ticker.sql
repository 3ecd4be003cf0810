SELECT ticker, trade_date,
       (row_number() OVER (PARTITION BY ticker, trade_date ORDER BY sum(volume) DESC, trader_id))::INTEGER AS trader_rank,
       trader_id, count(*) AS trades, sum(volume)::BIGINT AS total_volume, sum(signed_volume)::BIGINT AS net_volume,
       100 * sum(volume) / sum(sum(volume)) OVER (PARTITION BY ticker, trade_date) AS volume_pct
FROM timed_trades
WHERE trader_id IS NOT NULL
GROUP BY ticker, trade_date, trader_id
QUALIFY trader_rank <= 5
