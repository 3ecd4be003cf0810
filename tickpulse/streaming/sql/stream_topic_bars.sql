WITH distinct_ticks AS (
    SELECT DISTINCT upper(ticker) AS ticker, event_timestamp, trade_id, price, volume
    FROM sent_trades
    WHERE price > 0 AND volume > 0 AND ticker IS NOT NULL
      AND appended_at < date_trunc('minute', event_timestamp) + INTERVAL 11 MINUTE
),
clocks AS (SELECT max(appended_at AT TIME ZONE 'UTC') AS clock FROM trade_messages GROUP BY log_partition)
SELECT ticker, date_trunc('minute', event_timestamp) AS bar_timestamp,
       first(price ORDER BY event_timestamp, trade_id NULLS FIRST, price) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY event_timestamp, trade_id NULLS FIRST, price) AS close,
       sum(volume)::BIGINT AS total_volume, sum(price * volume) / sum(volume) AS vwap, count(*) AS trade_count
FROM distinct_ticks
WHERE bar_timestamp + INTERVAL 11 MINUTE <= (SELECT greatest(min(clock), max(clock) - INTERVAL 1 DAY) FROM clocks)
GROUP BY ALL
