SELECT ticker, minute_start AS bar_timestamp,
       first(price ORDER BY event_timestamp, trade_id NULLS FIRST, price) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY event_timestamp, trade_id NULLS FIRST, price) AS close,
       sum(volume)::BIGINT AS total_volume, sum(price * volume) / sum(volume) AS vwap, count(*) AS trade_count
FROM (SELECT *, minute_start + INTERVAL 11 MINUTE AS deadline FROM ticks)
WHERE ingested_at < deadline AND deadline <= (SELECT max(ingested_at) FROM stored_trades)
GROUP BY ALL
