SELECT ticker, minute_start::DATE AS price_date, count(*) AS bars, sqrt(sum(log_return ** 2)) AS realized_volatility,
       100 * (arg_max(close, minute_start) - arg_min(close, minute_start)) / arg_min(close, minute_start) AS return_pct,
       max(100 * (peak - close) / peak) AS max_drawdown_pct
FROM (
    SELECT *, ln(close / lag(close) OVER that_day) AS log_return, max(close) OVER that_day AS peak
    FROM timed_bars
    WINDOW that_day AS (PARTITION BY ticker, minute_start::DATE ORDER BY minute_start)
)
GROUP BY ALL
