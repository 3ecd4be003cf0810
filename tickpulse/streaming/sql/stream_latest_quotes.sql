SELECT ticker, event_timestamp AS last_trade_at, trade_id, price, bid, ask,
       max(price) OVER that_day AS day_high, min(price) OVER that_day AS day_low,
       (sum(volume) OVER that_day)::BIGINT AS day_volume
FROM timed_trades
WINDOW that_day AS (PARTITION BY ticker, trade_date)
QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY event_timestamp DESC, trade_id DESC, price DESC, bid DESC NULLS LAST, ask DESC NULLS LAST
) = 1
