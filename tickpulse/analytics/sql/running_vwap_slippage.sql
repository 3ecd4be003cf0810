SELECT trade_id, ticker, event_timestamp, action, price, (sum(volume) OVER so_far)::BIGINT AS running_volume,
       sum(price * volume) OVER so_far / running_volume AS running_vwap, price / running_vwap AS price_to_vwap
FROM timed_trades
WINDOW so_far AS (PARTITION BY ticker, trade_date ORDER BY event_timestamp)
