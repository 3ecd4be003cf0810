SELECT b.ticker, b.hour_start, b.trades AS bar_trades, coalesce(a.trades, 0) AS activity_trades,
       b.shares AS bar_volume, coalesce(a.shares, 0) AS activity_volume, bar_volume - activity_volume AS volume_gap
FROM (SELECT ticker, hour_start, count(*) AS trades, sum(volume)::BIGINT AS shares FROM priced GROUP BY ALL) b
LEFT JOIN (SELECT ticker, hour_start, count(*) AS trades, sum(volume)::BIGINT AS shares FROM trades GROUP BY ALL) a
  ON a.ticker = b.ticker AND a.hour_start IS NOT DISTINCT FROM b.hour_start
WHERE bar_trades <> activity_trades
