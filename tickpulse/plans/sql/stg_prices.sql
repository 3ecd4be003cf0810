SELECT ticker, minute_start AS bar_timestamp, hour_start::DATE AS price_date, hour(hour_start)::INTEGER AS price_hour,
       open, high, low, close, total_volume, vwap, trade_count
FROM bars
