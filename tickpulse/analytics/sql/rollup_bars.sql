SELECT width_minutes, ticker, time_bucket(to_minutes(width_minutes), event_timestamp) AS bar_start,
       first(price ORDER BY event_timestamp, trade_id NULLS FIRST, price) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY event_timestamp, trade_id NULLS FIRST, price) AS close,
       sum(volume)::BIGINT AS total_volume, sum(price * volume) / sum(volume) AS vwap, count(*) AS trade_count,
       count(DISTINCT minute_start) AS minute_bars
FROM (SELECT *, unnest([5, 60, 1440]) AS width_minutes FROM ticks)
GROUP BY ALL
