SELECT trade_id, ticker, event_timestamp, price, median(price) OVER that_hour AS median_price,
       price / median_price AS price_ratio
FROM timed_trades
WINDOW that_hour AS (PARTITION BY ticker, hour_start)
QUALIFY count(*) OVER that_hour >= 5 AND price_ratio NOT BETWEEN 0.9 AND 1.1
