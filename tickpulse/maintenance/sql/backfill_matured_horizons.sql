WITH cutoff AS (SELECT max(ingested_at) - INTERVAL 4 HOUR FROM stored_trades),
old_bars AS (
    SELECT ticker, minute_start, last(price ORDER BY event_timestamp, trade_id NULLS FIRST, price) AS old_price
    FROM ticks
    WHERE ingested_at < (FROM cutoff)
    GROUP BY ALL
),
lookups AS (
    SELECT DISTINCT article_id, ticker, published_at, horizon_hours, minute_start + to_hours(horizon_hours) AS minute_start
    FROM (SELECT *, unnest([0, 1, 4]) AS horizon_hours FROM news WHERE ingested_at < (FROM cutoff))
)
SELECT article_id, ticker, published_at, horizon_hours, old_price, close AS new_price,
       if(old_price IS NULL, 'filled', 'corrected') AS change_type
FROM lookups JOIN bars USING (ticker, minute_start) LEFT JOIN old_bars USING (ticker, minute_start)
WHERE old_price IS DISTINCT FROM close
