SELECT ticker, minute_start AS bar_timestamp, open, high, low, close, total_volume, vwap, trade_count
FROM bars
WHERE minute_start IS NOT NULL
