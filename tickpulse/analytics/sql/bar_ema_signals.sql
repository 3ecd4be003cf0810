SELECT *, uptrend <> lag(uptrend, 1, uptrend) OVER (PARTITION BY ticker ORDER BY bar_timestamp) AS trend_changed
FROM (
    SELECT ticker, minute_start AS bar_timestamp, close,
           list_reduce(closes, lambda average, price: 2 / 13 * price + (1 - 2 / 13) * average) AS ema_fast,
           list_reduce(closes, lambda average, price: 2 / 27 * price + (1 - 2 / 27) * average) AS ema_slow,
           ema_fast > 1.0001 * ema_slow AS uptrend
    FROM (SELECT *, list(close) OVER (PARTITION BY ticker ORDER BY minute_start) AS closes FROM timed_bars)
)
