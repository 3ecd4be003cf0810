SELECT source_name, date_trunc('hour', ingested_at) AS load_hour, count(*) AS loaded_rows,
       count(*) - count(delay) AS undated_rows, count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (delay > warn_after) AS late_rows, quantile_cont(delay, 0.5) AS p50_lag_seconds,
       quantile_cont(delay, 0.95) AS p95_lag_seconds, max(delay) AS max_lag_seconds
FROM (
    SELECT 'trades' AS source_name, 60 AS warn_after, ingested_at,
           date_diff('microsecond', event_timestamp, ingested_at) / 1e6 AS delay
    FROM stored_trades
    UNION ALL SELECT 'news', 3600, ingested_at, date_diff('microsecond', published_at, ingested_at) / 1e6 FROM stored_news
)
GROUP BY ALL
