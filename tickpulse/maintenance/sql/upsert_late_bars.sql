SELECT bars.ticker, bars.minute_start AS bar_timestamp, if(old_trades > 0, 'updated', 'inserted') AS change_type,
       trade_count - old_trades AS new_trades, open, high, low, close, total_volume, vwap, trade_count
FROM bars
JOIN (
    SELECT ticker, minute_start,
           count(*) FILTER (ingested_at::DATE < (SELECT max(ingested_at)::DATE FROM stored_trades)) AS old_trades
    FROM priced
    GROUP BY ticker, minute_start
) counts ON bars.ticker IS NOT DISTINCT FROM counts.ticker AND bars.minute_start IS NOT DISTINCT FROM counts.minute_start
WHERE old_trades < trade_count
