SELECT grid.ticker, bar_timestamp, close, if(minute_start = bar_timestamp, total_volume, 0) AS total_volume,
       minute_start < bar_timestamp AS is_filled, date_diff('minute', minute_start, bar_timestamp)::INTEGER AS minutes_stale
FROM (
    SELECT ticker, unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS bar_timestamp
    FROM timed_bars
    GROUP BY ticker, minute_start::DATE
) grid
ASOF JOIN timed_bars ON timed_bars.ticker = grid.ticker AND minute_start <= bar_timestamp
