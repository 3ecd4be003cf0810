SELECT ticker, time_bucket(INTERVAL 5 MINUTE, event_timestamp) - to_minutes(earlier) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end, sum(price * volume) / sum(volume) AS vwap,
       max(price) AS high, min(price) AS low, sum(volume)::BIGINT AS total_volume, count(*) AS trade_count
FROM (SELECT *, unnest([0, 5, 10]) AS earlier FROM ticks)
GROUP BY ticker, window_start
